"""Distributed global positions (1-based rank in a total order).

``row_number()`` over a window without ``partitionBy`` moves every row into
one task.  Here the rows are range-partitioned and sorted by Spark, each row
gets its within-partition offset from ``monotonically_increasing_id`` (which
increases along a sorted partition), and a tiny table of per-partition counts
turns that into a global position.  The sorted, numbered rows are
checkpointed first so both uses see the same partitioning even if a stage is
recomputed after an executor loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _ensure_checkpoint_dir(spark) -> None:
    from marquee.plans.store import work_root
    work_root(spark)


def global_positions(df: DataFrame, order: list[Column], out: str = "position",
                     partition: str | None = None) -> DataFrame:
    """Add ``out`` = 1-based position of each row in ``order`` (restarting per ``partition``)."""
    keys = [F.col(partition).asc_nulls_first()] if partition else []
    numbered = (df.orderBy(*keys, *order)
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_mid", F.monotonically_increasing_id()))
    _ensure_checkpoint_dir(df.sparkSession)
    numbered = numbered.checkpoint(eager=True)
    # One row per (Spark partition[, group]): small, bounded by the partition count times groups per partition.
    pkeys = ["_pid"] + ([partition] if partition else [])
    counts = numbered.groupBy(*pkeys).agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    w = Window.partitionBy(*([partition] if partition else [])).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    # Those counts are broadcast, so the numbered rows are not moved again.
    small = F.broadcast(offsets.select(*[F.col(c).alias(f"_k{c}") for c in pkeys], "_off", "_first"))
    j = numbered.join(small, [F.col(c).eqNullSafe(F.col(f"_k{c}")) for c in pkeys]).drop(*[f"_k{c}" for c in pkeys])
    pos = F.col("_off") + (F.col("_mid") - F.col("_first")) + F.lit(1)
    return j.withColumn(out, pos.cast("bigint")).drop("_pid", "_mid", "_off", "_first")
