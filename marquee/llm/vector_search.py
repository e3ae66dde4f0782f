"""Nearest vectors by a block matrix join with int8 product tiles.

Query and candidate vectors meet in blocks.  A tile's inner products are first
taken on int8 codes, whose rounding gives each of them an error bound; only
pairs that could still reach a query's best are computed again from the
original vectors, in double precision.  Results are therefore exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from marquee.llm.storage import staged

BLOCKS = "dim int, ids binary, vectors binary"
TILE = 1024, 8192  # queries by candidates


def _blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Usable vectors as matrices of up to ``rows`` rows, one per dimension and stretch of a partition."""
    kind = "<f8" if isinstance(vectors.schema["embedding"].dataType.elementType, DoubleType) else "<f4"

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}

        def block(dim: int) -> pa.RecordBatch:
            part = held.pop(dim)
            return pa.record_batch({"dim": pa.array([dim], pa.int32()),
                                    "ids": [np.array([i for i, _ in part], "<i8").tobytes()],
                                    "vectors": [np.array([v for _, v in part], kind).tobytes()]})

        for b in batches:
            for i, v in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), strict=True):
                if i is None or not v or None in v or not np.isfinite(v).all() or not any(v):
                    continue
                held.setdefault(len(v), []).append((i, v))
                if len(held[len(v)]) == rows:
                    yield block(len(v))
        for dim in list(held):
            yield block(dim)

    return vectors.select("vec_id", "embedding").mapInArrow(gather, BLOCKS).withColumn("kind", F.lit(kind))


def _codes(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """int8 codes of the rows, their scales, the norms of what rounding lost, and the rows' norms."""
    scale = np.maximum(np.abs(x).max(axis=1), np.finfo(float).tiny) / 127
    codes = np.rint(x / scale[:, None]).astype(np.int8)
    return codes, scale, np.linalg.norm(x - codes * scale[:, None], axis=1), np.linalg.norm(x, axis=1)


def tile_best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, count: int,
              reached: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of one tile that can be among the ``count`` best: query row, candidate row and exact product.

    ``reached``: for each query the score that ``count`` other candidates already have, or minus infinity.
    """
    (a, a_scale, a_lost, a_norm), (b, b_scale, b_lost, b_norm) = _codes(queries), _codes(vectors)
    exact = np.float32 if queries.shape[1] * 127 ** 2 < 1 << 24 else np.float64  # products of codes stay whole numbers
    about = (a.astype(exact) @ b.astype(exact).T) * a_scale[:, None] * b_scale
    error = a_lost[:, None] * b_norm + (a_norm + a_lost)[:, None] * b_lost
    error = error * (1 + 1e-6) + 1e-12 * a_norm[:, None] * b_norm
    own = query_ids[:, None] == ids
    low = np.where(own, -np.inf, about - error)
    if low.shape[1] > count:
        reached = np.maximum(reached, np.partition(low, -count, axis=1)[:, -count])
    left, right = np.nonzero((about + error >= reached[:, None]) & ~own)
    scores = np.empty(len(left))
    for k in range(0, len(left), 1 << 15):
        scores[k:k + (1 << 15)] = (queries[left[k:k + (1 << 15)]] * vectors[right[k:k + (1 << 15)]]).sum(axis=1)
    return left, right, scores


class _Best:
    """The ``count`` best candidates so far of each query in a block."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, count: int):
        self.ids, self.vectors, self.count = ids, vectors, count
        self.reached = np.full(len(ids), -np.inf)
        self.heaps: list[list[tuple[float, int]]] = [[] for _ in ids]  # (score, -vec_id): the worst is on top

    def offer(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        for q in range(0, len(self.ids), TILE[0]):
            part = slice(q, q + TILE[0])
            for c in range(0, len(ids), TILE[1]):
                left, right, scores = tile_best(self.ids[part], self.vectors[part], ids[c:c + TILE[1]],
                                                vectors[c:c + TILE[1]], self.count, self.reached[part])
                found = ids[c:c + TILE[1]][right]
                order = np.lexsort((found, -scores, left))
                left, scores, found = left[order], scores[order], found[order]
                rank = np.arange(len(left)) - np.searchsorted(left, left)
                for k in np.flatnonzero(rank < self.count):
                    heap, entry = self.heaps[q + left[k]], (float(scores[k]), -int(found[k]))
                    if len(heap) < self.count:
                        heapq.heappush(heap, entry)
                    else:
                        heapq.heappushpop(heap, entry)
                for k in np.unique(left):
                    if len(heap := self.heaps[q + k]) == self.count:
                        self.reached[q + k] = heap[0][0]

    def rows(self) -> pa.RecordBatch:
        best = [sorted(h, reverse=True) for h in self.heaps]
        return pa.record_batch({"query_id": self.ids,
                                "scores": pa.array([[s for s, _ in h] for h in best], pa.list_(pa.float64())),
                                "ids": pa.array([[-i for _, i in h] for h in best], pa.list_(pa.int64()))})


def nearest_vectors(vectors: DataFrame, queries: DataFrame, count: int = 20, query_rows: int = 4096,
                    block_rows: int = 8192) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of each query's ``count`` nearest rows of ``vectors``.

    Both tables have vec_id and embedding.  Nearness is the inner product in
    double precision; ties go to the smaller vec_id; a query never finds its own
    vec_id.  Vectors that are null, empty, all zero or hold a null or non-finite
    number take no part, and vectors of different lengths do not meet.  A query
    with fewer candidates returns them all.

    Each block of candidates meets each block of queries in one task.  Queries
    travel to the candidates' slots by a shuffle, so neither side has to fit in one process.
    """
    candidates = staged(_blocks(vectors, block_rows), "candidate-blocks")
    asked = queries.select("vec_id", "embedding")
    asked = staged(_blocks(asked.repartition(asked.count() // query_rows + 1), query_rows)
                   .withColumn("query_block", F.monotonically_increasing_id()), "query-blocks")
    slots = max(1, candidates.count())
    sent = asked.select("dim", "query_block", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"),
                        F.explode(F.sequence(F.lit(0), F.lit(slots - 1))).alias("slot"))
    placed = candidates.withColumn("slot", F.pmod(F.xxhash64("ids"), F.lit(slots)).cast("int"))
    # The queries' size is known only before they are copied to every slot, so Spark must not choose to broadcast them.
    sent, placed = (x.repartition(slots, "dim", "slot") for x in (sent, placed))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, _Best] = {}
        for b in batches:
            for r in b.to_pylist():
                shape = (-1, r["dim"])
                matrix = lambda data, kind=r["kind"], shape=shape: np.frombuffer(data, kind).reshape(shape).astype(float)
                if r["query_block"] not in held:
                    if len(held) == 8:  # bounds what a task holds; the rest is merged below
                        yield held.pop(next(iter(held))).rows()
                    held[r["query_block"]] = _Best(np.frombuffer(r["query_ids"], "<i8"), matrix(r["queries"]), count)
                held[r["query_block"]].offer(np.frombuffer(r["ids"], "<i8"), matrix(r["vectors"]))
        for best in held.values():
            yield best.rows()

    tiles = sent.hint("merge").join(placed, ["dim", "slot"]).select(
        "dim", "kind", "query_block", "query_ids", "queries", "ids", "vectors")
    lists = tiles.mapInArrow(search, "query_id long, scores array<double>, ids array<long>")

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for query, parts in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), strict=True):
                runs = [[(-s, i) for s, i in zip(p["scores"], p["ids"], strict=True)] for p in parts]
                best = heapq.merge(*runs)
                rows += [(query, k, i, -s) for k, (s, i) in zip(range(1, count + 1), best, strict=False)]
            yield pa.record_batch({"query_id": pa.array([r[0] for r in rows], pa.int64()),
                                   "rank": pa.array([r[1] for r in rows], pa.int32()),
                                   "vec_id": pa.array([r[2] for r in rows], pa.int64()),
                                   "score": pa.array([r[3] for r in rows], pa.float64())})

    return lists.groupBy("query_id").agg(F.collect_list(F.struct("scores", "ids"))).mapInArrow(
        merge, "query_id long, rank int, vec_id long, score double")
