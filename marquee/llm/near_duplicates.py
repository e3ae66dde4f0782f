"""Near-duplicate documents by an LSH forest over MinHash signatures.

Every tree of the forest reads other values of a document's signature.
Documents that share all of them in some tree are neighbours there, in one
region.  Candidates are confirmed on their full shingle sets.

Large groups never become all their pairs.  Equal sets are one node from the
start.  Then each document is compared with one pivot of its regions, which
joins almost every group, and only regions where separate groups remain are
searched on, between those groups: small ones pair by pair, crowded ones by an
exact join on the rarest shingles of each set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.components import components
from marquee.llm.shingles import shingle_set
from marquee.llm.storage import StageFolder

TREES = 20
DEPTH = 4  # signature values that the documents of a region share
CROWD = 64  # regions of more documents are searched by rare shingles
SLOTS = 1 << 20  # of the table that counts shingles: 4 MB however many there are
PART_ROWS = 500  # whose texts or sets a task holds as Python objects at once


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, since a text or set takes several times its size while it is worked on."""
    for b in batches:
        for first in range(0, b.num_rows, PART_ROWS):
            yield b.slice(first, PART_ROWS)


def _multipliers(count: int) -> np.ndarray:
    return np.random.default_rng(7).integers(1, 1 << 63, count, np.uint64) * np.uint64(2) + np.uint64(1)


def signature(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """The smallest image of the set under each of several hash functions."""
    low = np.full(len(multipliers), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 4096):
        np.minimum(low, (shingles[at:at + 4096, None] * multipliers).min(axis=0), out=low)
    return low


def _signatures(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, a hash of the set, and its region in each tree."""
    multipliers = _multipliers(TREES * DEPTH)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in _parts(batches):
            sizes, sets, regions = [], [], []
            for text in b.column(1).to_pylist():
                s = shingle_set(text, words)
                sizes.append(len(s))
                sets.append(xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None)
                trees = signature(s, multipliers).reshape(TREES, DEPTH)
                regions.append([xxhash.xxh3_64_intdigest(v.tobytes(), seed=k) >> 1 for k, v in enumerate(trees)]
                               if len(s) else [])
            yield pa.record_batch({"doc_id": b.column(0), "n_shingles": pa.array(sizes, pa.int64()),
                                   "shingles": pa.array(sets, pa.binary()),
                                   "regions": pa.array(regions, pa.list_(pa.int64()))})

    return docs.select("doc_id", "text").mapInArrow(
        sign, "doc_id long, n_shingles long, shingles binary, regions array<long>")


def _shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in _parts(batches):
            yield pa.record_batch({"doc_id": b.column(0), "shingles": pa.array(
                [shingle_set(t, words).tobytes() for t in b.column(1).to_pylist()], pa.binary())})

    return docs.select("doc_id", "text").mapInArrow(sets, "doc_id long, shingles binary")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose full sets reach the similarity, compared exactly in whole numbers."""
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in _parts(batches):
            keep = []
            for x, y in zip(b.column(2).to_pylist(), b.column(3).to_pylist(), strict=True):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pa.record_batch({"a": b.column(0), "b": b.column(1)}).filter(pa.array(keep, pa.bool_()))

    first, second = (sets.select(F.col("doc_id").alias(c), F.col("shingles").alias(f"_{c}")) for c in "ab")
    return pairs.join(first, "a").join(second, "b").select("a", "b", "_a", "_b").mapInArrow(confirm, "a long, b long")


def _rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """shingle, node, size and rest for the rarest shingles of each set, so many that similar sets have one in common.

    ``rest`` counts the set's shingles from this one on, in the order of all.
    Slots of a table of fixed size measure how rare they are.  Any order gives
    the same links; this one leaves few sets to a shingle.
    """
    slot = lambda s: (s & np.uint64(SLOTS - 1)).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(SLOTS, np.int64)
        for b in _parts(batches):
            seen += np.bincount(slot(np.frombuffer(b"".join(b.column(0).to_pylist()), np.uint64)), minlength=SLOTS)
        used = np.flatnonzero(seen)
        yield pa.record_batch({"slot": used, "n": seen[used]})

    counts = sets.select("shingles").mapInArrow(count, "slot long, n long").groupBy("slot").agg(
        F.sum("n").alias("n")).toArrow()
    common = np.zeros(SLOTS, np.uint32)
    common[counts["slot"].to_numpy()] = np.minimum(counts["n"].to_numpy(), np.iinfo(np.uint32).max)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in _parts(batches):
            for node, s in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), strict=True):
                s = np.frombuffer(s, np.uint64)
                first = np.lexsort((s, common[slot(s)]))[:len(s) + 1 - -(-percent * len(s) // 100)]
                yield pa.record_batch({"shingle": s[first].view(np.int64), "node": np.full(len(first), node),
                                       "size": np.full(len(first), len(s)), "rest": len(s) - np.arange(len(first))})

    return sets.select("doc_id", "shingles").mapInArrow(rarest, "shingle long, node long, size long, rest long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles are at least ``percent`` % alike (Jaccard).

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable over
    such links, itself included) and kept (whether doc_id is that one).  A text
    with fewer words is one shingle; null or blank texts have none and are linked
    with nothing.  Columns other than doc_id and text are ignored.

    A link of two documents at the threshold is found in one of the trees with
    a chance of over 99.99 %, and links inside groups are found many times over.
    """
    stages = StageFolder(docs.sparkSession, "near-duplicates")
    signed = stages.keep(_signatures(docs, words), "signed")
    classes = signed.where("shingles is not null").groupBy("shingles").agg(F.min("doc_id").alias("class"))
    member = stages.keep(signed.drop("regions").join(classes, "shingles", "left").select(
        "doc_id", "n_shingles", F.coalesce("class", "doc_id").alias("class")), "member")
    nodes = signed.where("n_shingles > 0").join(
        classes.withColumnRenamed("class", "doc_id"), ["shingles", "doc_id"], "left_semi")

    by_tree = nodes.select(F.col("doc_id").alias("node"), F.col("n_shingles").alias("size"),
                           F.posexplode("regions").alias("tree", "region"))
    shared = by_tree.groupBy("tree", "region").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("pivot"))
    near = stages.keep(by_tree.join(shared.where("n > 1"), ["tree", "region"]), "regions")
    sets = stages.keep(_shingle_sets(docs.join(near.select(F.col("node").alias("doc_id")).distinct(), "doc_id",
                                               "left_semi"), words), "sets")

    tried = stages.keep(near.where("node <> pivot").select(F.col("pivot").alias("a"), F.col("node").alias("b"))
                        .distinct(), "pivots")
    links = stages.keep(_confirmed(tried, sets, percent), "pivot-links")
    groups = components(links)

    def grouped(rows: DataFrame) -> DataFrame:
        return rows.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node")).drop("component")

    def search(pairs: DataFrame, name: str) -> None:
        """Confirm those of the pairs (a, b) that were not tried yet, and join their groups."""
        nonlocal tried, links, groups
        pairs = stages.keep(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
                            .join(tried, ["a", "b"], "left_anti"), name)
        tried = tried.union(pairs)
        links = links.union(stages.keep(_confirmed(pairs, sets, percent), f"{name}-links"))
        groups = components(links)

    # Regions that still hold separate groups.
    rows = grouped(near)
    mixed = rows.groupBy("tree", "region").agg(F.min("group").alias("_low"), F.max("group").alias("_high"))
    apart = stages.keep(rows.join(mixed.where("_low <> _high").select("tree", "region"), ["tree", "region"],
                                  "left_semi"), "apart")
    few = apart.where(F.col("n") <= CROWD)
    x, y = few.alias("x"), few.alias("y")
    pairs = x.join(y, (F.col("x.tree") == F.col("y.tree")) & (F.col("x.region") == F.col("y.region"))
                   & (F.col("x.node") < F.col("y.node")) & (F.col("x.group") != F.col("y.group"))
                   & (100 * F.least("x.size", "y.size") >= percent * F.greatest("x.size", "y.size"))).select(
        F.col("x.node").alias("a"), F.col("y.node").alias("b"))
    search(pairs, "pairs")

    crowded = apart.where(F.col("n") > CROWD).select(F.col("node").alias("doc_id")).distinct()
    if not crowded.isEmpty():
        rare = stages.keep(_rare_shingles(sets.join(crowded, "doc_id", "left_semi"), percent), "rare")
        # What two sets share from their first common shingle on has to suffice for the similarity.
        alike = (100 + percent) * F.least("x.rest", "y.rest") >= percent * (F.col("x.size") + F.col("y.size"))
        for name in ("rare-pivots", "rare-pairs"):
            # The largest group of each shingle needs no comparison within itself: first one of its sets stands for it.
            rows = stages.keep(grouped(rare), f"{name}-rows")
            main = rows.groupBy("shingle", "group").agg(
                F.count(F.lit(1)).alias("n"), F.min_by(F.struct("node", "size", "rest"), F.xxhash64("node", "shingle"))
                .alias("pivot")).groupBy("shingle").agg(
                F.count(F.lit(1)).alias("groups"), F.max(F.struct("n", "group", "pivot")).alias("main")).where(
                "groups > 1").select("shingle", F.col("main.group").alias("main"), "main.pivot.*")
            others = rows.join(main.select("shingle", "main"), "shingle").where("group <> main")
            every = main.withColumnRenamed("main", "group") if name == "rare-pivots" else rows
            search(others.alias("x").join(every.alias("y"), (F.col("x.shingle") == F.col("y.shingle"))
                                          & (F.col("x.group") != F.col("y.group")) & alike)
                   .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")), name)
    return member.join(groups.withColumnRenamed("node", "class"), "class", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "class").alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
