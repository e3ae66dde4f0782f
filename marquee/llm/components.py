"""Connected components of a table of links, without gathering links or components anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import StageFolder


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns a and b): the smallest node that it can reach.

    In each round, every node points to its smallest neighbour, pointers are
    followed to their ends by doubling, and the links are drawn between the ends.
    At least half of the linked nodes vanish in a round, so rounds and
    doublings grow with the logarithm of the graph, also for long chains.
    """
    stages, round_, labels = StageFolder(links.sparkSession, "components"), 0, None
    while True:
        links = stages.keep(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                            .distinct(), f"links-{round_}")
        if round_ and links.isEmpty():
            return labels
        both = links.union(links.select("b", "a"))
        up = stages.keep(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
                         .select("node", F.least("node", "b").alias("up")), f"up-{round_}-0")
        step, moved = 0, True
        while moved:
            step += 1
            ends = up.select(F.col("node").alias("up"), F.col("up").alias("_end"))
            jumped = stages.keep(up.join(ends, "up").select(
                "node", F.col("_end").alias("up"), (F.col("_end") != F.col("up")).alias("moved")), f"up-{round_}-{step}")
            moved = not jumped.where("moved").isEmpty()
            up = jumped.select("node", "up")
        if labels is None:
            labels = up.withColumnRenamed("up", "component")
        else:
            labels = labels.join(up.withColumnRenamed("node", "component"), "component", "left").select(
                "node", F.coalesce("up", "component").alias("component"))
        labels = stages.keep(labels, f"labels-{round_}")
        ends = [up.select(F.col("node").alias(c), F.col("up").alias(f"_{c}")) for c in "ab"]
        links = links.join(ends[0], "a").join(ends[1], "b").select(F.col("_a").alias("a"), F.col("_b").alias("b"))
        round_ += 1
