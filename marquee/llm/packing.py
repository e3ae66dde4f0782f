"""Best-fit packing of documents into fixed-length sequences by exact-complement hashing.

How full sequences can get depends only on how many pieces have each length,
and there are at most ``capacity`` lengths.  The counts are planned once: for
the longest length left, sums of one, two or three available lengths are
looked up for one that fills the gap exactly and consumed as often as the
counts allow; what no sum completes takes the closest fit.  Pieces then find
their place by their rank among pieces of equal length, so no task sees more
than its share of the pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.storage import staged
from marquee.llm.tokens import encoder, pack_ids

PIECES = "doc_id long, piece int, start long, length long, ids binary"


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 1024,
                 batch_bytes: int = 1 << 24) -> DataFrame:
    """Encode whole texts, append ``end_id`` and cut those longer than ``capacity`` into pieces.

    The first piece takes the remainder, all others are full.  A null text is
    empty (its piece is ``end_id`` alone); other columns are ignored.  Returns
    doc_id, piece (from 0), start, length and ids (binary, little-endian ``u4``).
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer_file), pack_ids([end_id])
        rows: list[tuple] = []
        size = 0

        def batch():
            cols = list(zip(*rows, strict=True))
            return pa.record_batch([pa.array(cols[0], pa.int64()), pa.array(cols[1], pa.int32()),
                                    pa.array(cols[2], pa.int64()), pa.array(cols[3], pa.int64()),
                                    pa.array(cols[4], pa.binary())], names=["doc_id", "piece", "start", "length", "ids"])

        for b in batches:
            for doc_id, text in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), strict=True):
                ids = encode(text) + end
                n = len(ids) // 4
                at, to, piece = 0, n % capacity or capacity, 0
                while at < n:
                    rows.append((doc_id, piece, at, to - at, ids[4 * at:4 * to]))
                    at, to, piece = to, to + capacity, piece + 1
                size += len(ids)
                if size >= batch_bytes:
                    yield batch()
                    rows, size = [], 0
        if rows:
            yield batch()

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


class _Sums:
    """Which sums one, two and three available lengths can make."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts

    def find(self, gap: int) -> list[int]:
        """Lengths (at most three) with the largest possible sum up to ``gap``; exact complements win."""
        have = np.flatnonzero(self.counts[:gap + 1])[::-1]
        if not len(have):
            return []
        if have[0] == gap:
            return [gap]
        usable = self.counts[:gap + 1] > 0
        twice = self.counts[:gap + 1] > 1
        best: list[int] = [int(have[0])]
        best_sum = best[0]
        top = np.where(usable, np.arange(gap + 1), 0)
        np.maximum.accumulate(top, out=top)  # the longest available length up to each gap
        second = top[gap - have]
        clash = (second == have) & ~twice[have]
        second = np.where(clash, top[np.maximum(np.minimum(gap - have, have - 1), 0)], second)
        k = int(np.argmax(have + second))
        if have[k] + second[k] > best_sum:
            best, best_sum = [int(have[k]), int(second[k])], int(have[k] + second[k])
        if best_sum == gap:
            return best
        for a in have:  # the first length of a triple, longest first
            left = gap - int(a)
            self.counts[a] -= 1
            pair_from = have[(have <= left) & (self.counts[have] > 0)]
            rest = left - pair_from
            exact = (self.counts[rest] > 0) & ((rest != pair_from) | (self.counts[rest] > 1)) & (rest > 0)
            self.counts[a] += 1
            if exact.any():
                k = int(np.argmax(exact))
                return [int(a), int(pair_from[k]), int(rest[k])]
        return best


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Patterns of lengths and how many sequences follow each, using every counted piece once.

    Each pattern uses up one of its lengths (or leaves a single piece of it),
    so there are at most a few patterns per length, however many pieces.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    sums, plan = _Sums(left), []
    for longest in range(capacity, 0, -1):
        while left[longest]:
            left[longest] -= 1
            pattern, gap = [longest], capacity - longest
            while gap and (more := sums.find(gap)):
                for x in more:
                    left[x] -= 1
                pattern += more
                gap -= sum(more)
            used = np.bincount(pattern, minlength=capacity + 1)
            distinct = np.flatnonzero(used)
            times = 1 + int((left[distinct] // used[distinct]).min())
            left[distinct] -= used[distinct] * (times - 1)
            plan.append((pattern, times))
    return plan


def pack(pieces: DataFrame, capacity: int = 1024, bucket_rows: int = 16384) -> DataFrame:
    """Add sequence_id and offset to ``pieces``, as few sequences as the plan finds, gapless from offset 0.

    ``pieces`` needs doc_id, piece and length (1 to ``capacity``); its other
    columns are kept.  Ranks are counted in hash buckets of about
    ``bucket_rows`` pieces, so a length that a third of all pieces share is
    still spread over many tasks.  An empty table gives an empty one.
    """
    spark = pieces.sparkSession
    pieces = staged(pieces, "pieces")
    buckets = pieces.count() // bucket_rows + 1
    keyed = pieces.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)).cast("int"))
    sizes = staged(keyed.groupBy("length", "_bucket").agg(F.count(F.lit(1)).alias("_n")), "piece-counts")
    counts = {r.length: r.n for r in sizes.groupBy("length").agg(F.sum("_n").alias("n")).collect()}  # <= capacity rows

    slots, taken, sequence = [], dict.fromkeys(counts, 0), 0
    for pattern, times in plan_sequences(counts, capacity):
        offset = 0
        for length in pattern:
            slots.append((length, taken[length], taken[length] + times, sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    slots = spark.createDataFrame(slots, "length long, _from long, _to long, _sequence long, offset long")

    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.withColumn("_base", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    inside = Window.partitionBy("length", "_bucket").orderBy("doc_id", "piece")
    ranked = keyed.withColumn("_k", F.row_number().over(inside) - 1).join(bases, ["length", "_bucket"])
    rank = F.col("_base") + F.col("_k")
    # The slots come from at most ``capacity`` lengths, so their table has a fixed bound and is broadcast.
    placed = ranked.withColumn("_rank", rank).alias("p").join(
        F.broadcast(slots).alias("s"),
        (F.col("p.length") == F.col("s.length")) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to")))
    return placed.select(*[F.col(f"p.`{c}`") for c in pieces.columns],
                         (F.col("_sequence") + F.col("_rank") - F.col("_from")).alias("sequence_id"), "offset")
