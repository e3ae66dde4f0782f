"""Repeated byte strings across documents, by a distributed merge sort of suffixes.

A sorted suffix array lists equal strings side by side, but most suffixes of a
corpus have no partner.  Suffixes are therefore taken at anchors: the 32-byte
string with the smallest hash in each stretch.  Equal strings of 100 bytes have
equal anchors at equal offsets, so anchors lose no repeat, and those seen once
are dropped early.

The other anchors' contexts are sorted in runs by the tasks that read the
documents, and exchanged front-coded: each string as the length of the prefix
it shares with the one before, and the rest.  Runs are combined by a loser tree
that keeps these lengths, so bytes known to be equal are never compared again.
The common prefixes of the merged order then tell which strings are equal.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import StageFolder

ANCHOR = 32
POSITION_BITS = np.uint64(30)  # texts are read in stretches below 1 GB
ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


def anchor_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``ANCHOR`` bytes from each position on."""
    n = len(data) - ANCHOR + 1
    eight = np.lib.stride_tricks.as_strided(data[:8].view(np.uint64), (len(data) - 7,), (1,))
    h = np.zeros(n, np.uint64)
    for k in range(ANCHOR // 8):
        h ^= eight[8 * k:8 * k + n] * ODD[k]
        h ^= h >> np.uint64(32)
        h *= ODD[k - 1]
    return h ^ (h >> np.uint64(29))


def anchors(data: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all ``size``-byte windows: position, hash, and the first and last window start that chose it."""
    if len(data) < size:
        return (np.zeros(0, np.int64),) * 4
    h = anchor_hashes(data)
    low = (h & ~((np.uint64(1) << POSITION_BITS) - np.uint64(1))) | np.arange(len(h), dtype=np.uint64)
    span, width = size - ANCHOR + 1, 1
    while 2 * width <= span:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    if width < span:
        low = np.minimum(low[:len(low) - (span - width)], low[span - width:])
    chosen = (low & ((np.uint64(1) << POSITION_BITS) - np.uint64(1))).astype(np.int64)
    first = np.flatnonzero(np.diff(chosen, prepend=-1))
    place = chosen[first]
    return place, h[place].view(np.int64), first, np.append(first[1:], len(chosen)) - 1


def _texts(batch: pa.RecordBatch, column: int) -> Iterator[tuple[int, np.ndarray]]:
    for k, text in enumerate(batch.column(column).to_pylist()):
        yield k, np.frombuffer((text or "").encode(), np.uint8)


# -- runs ------------------------------------------------------------------------

def _common(rows: np.ndarray) -> np.ndarray:
    """For each row of bytes: how many it shares from the start with the row before."""
    differ = rows[1:] != rows[:-1]
    return np.concatenate([[0], np.where(differ.any(axis=1), differ.argmax(axis=1), rows.shape[1])])


def _order(rows: np.ndarray) -> np.ndarray:
    return np.argsort(np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel(), kind="stable")


def pack_run(right: np.ndarray, fields: dict[str, np.ndarray]) -> bytes:
    """A run sorted by ``right`` (rows of bytes from the anchor on), front-coded."""
    shared = _common(right)
    rest = np.arange(right.shape[1]) >= shared[:, None]
    sink = io.BytesIO()
    np.savez(sink, rest=right[rest], shared=shared.astype(np.uint8), **fields)
    return zstandard.ZstdCompressor(level=1).compress(sink.getvalue())


class _Run:
    """Reads a front-coded run string by string."""

    def __init__(self, data: bytes, width: int):
        self.fields = dict(np.load(io.BytesIO(zstandard.ZstdDecompressor().decompress(data))))
        self.shared, self.rest = self.fields.pop("shared").tolist(), self.fields.pop("rest").tobytes()
        self.width, self.at, self.next, self.text = width, 0, -1, b""

    def step(self) -> int:
        """Move to the next string; returns the length it shares with the last one, or -1 at the end."""
        self.next += 1
        if self.next == len(self.shared):
            return -1
        shared = self.shared[self.next]
        to = self.at + self.width - shared
        self.text, self.at = self.text[:shared] + self.rest[self.at:to], to
        return shared


def _less(a: bytes, b: bytes, known: int) -> tuple[bool, int]:
    """Whether a <= b, and the length of their common prefix, of which ``known`` bytes are not read again."""
    x, y = a[known:], b[known:]
    if x == y:
        return True, len(a)
    low, high = 0, len(x)  # the common prefix ends in [low, high)
    while high - low > 1:
        middle = (low + high) // 2
        if x[low:middle] == y[low:middle]:
            low = middle
        else:
            high = middle
    return x[low] < y[low], known + low


def merge_runs(runs: list[_Run]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge sorted runs with a loser tree: run and row of each string in order, and what it shares with the one before.

    Every node keeps the loser of its match with the length of the prefix it
    shares with that match's winner.  Of two strings compared to the same last
    winner, the one that shares more of it comes first; only equal lengths need
    a look at further bytes.
    """
    size = 1
    while size < len(runs):
        size *= 2
    shares = [runs[k].step() if k < len(runs) else -1 for k in range(size)]

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser's shared length becomes that with the winner."""
        if shares[a] != shares[b]:
            return (a, b) if shares[a] > shares[b] else (b, a)
        if shares[a] < 0:
            return a, b
        first, common = _less(runs[a].text, runs[b].text, shares[a])
        winner, loser = (a, b) if first else (b, a)
        shares[loser] = common
        return winner, loser

    losers, winners = [0] * size, [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    top, out = winners[1], []
    while shares[top] >= 0:
        out.append((top, runs[top].next, shares[top]))
        shares[top] = runs[top].step()
        node = (top + size) // 2
        while node:
            other = losers[node]
            if shares[top] < shares[other]:
                top, losers[node] = other, top
            elif shares[top] == shares[other]:
                top, losers[node] = play(top, other)
            node //= 2
    found = np.array(out, np.int64).reshape(-1, 3)
    return found[:, 0], found[:, 1], found[:, 2]


def later_copies(shared: np.ndarray, left: np.ndarray, doc: np.ndarray, place: np.ndarray, first: np.ndarray,
                 last: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches (doc, start, end) covered by windows that also start earlier.

    Rows are sorted by what follows the anchor and share ``shared`` bytes with
    the row before; ``left`` holds the bytes before the anchor, nearest first.
    A window that starts ``o`` bytes before the anchor equals another one if
    ``o`` bytes to the left and ``size - o`` to the right are equal.
    """
    by_left = _order(left)
    shared_left = _common(left[by_left])
    age = np.lexsort((place, doc))
    low, high = np.full(len(doc), size), np.full(len(doc), -1)
    far, near = place - first, place - last
    for o in range(left.shape[1] + 1):
        rows = age[(near[age] <= o) & (o <= far[age])]
        if len(rows) < 2:
            continue
        same_left = np.empty(len(doc), np.int64)
        same_left[by_left] = np.cumsum(shared_left < o)
        kind = np.cumsum(shared < size - o)[rows] * len(doc) + same_left[rows]
        again = np.ones(len(rows), bool)
        again[np.unique(kind, return_index=True)[1]] = False
        rows = rows[again]
        low[rows], high[rows] = np.minimum(low[rows], o), np.maximum(high[rows], o)
    hit = high >= 0
    return doc[hit], (place - high)[hit], (place - low)[hit] + size


# -- the job ------------------------------------------------------------------------

SPANS = "doc_id long, start long, end long"


def _joined(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
    """Stretches with those that touch or overlap joined."""
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], end[order]
    if len(doc):
        group = np.cumsum(np.diff(doc, prepend=doc[0]) != 0)
        reach = np.maximum.accumulate(end + group * (1 << 40)) - group * (1 << 40)
        new = np.concatenate([[True], (doc[1:] != doc[:-1]) | (start[1:] > reach[:-1])])
        at = np.flatnonzero(new)
        doc, start, end = doc[at], start[at], reach[np.append(at[1:], len(doc)) - 1]
    return pa.record_batch({"doc_id": doc, "start": start, "end": end})


def find_repeats(docs: DataFrame, size: int = 100, bucket_anchors: int = 100_000) -> DataFrame:
    """doc_id, start and end (bytes of the UTF-8 text) of all stretches covered by repeats.

    A byte is covered if it lies in a ``size``-byte string that also starts
    earlier: in a smaller doc_id, or before in the same text.  Overlapping
    repeats count.  Stretches of one document may touch or overlap.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    stages = StageFolder(spark, "repeats")
    reach = size - ANCHOR

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Anchors that one document holds several times."""
        for b in batches:
            rows = []
            for _, text in _texts(b, 1):
                kinds, counts = np.unique(anchors(text, size)[1], return_counts=True)
                rows.append((kinds, counts > 1))
            yield pa.record_batch({
                "doc_id": b.column(0), "anchors": pa.array([k for k, _ in rows], pa.list_(pa.int64())),
                "twice": pa.array([k[t] for k, t in rows], pa.list_(pa.int64()))})

    seen = stages.keep(docs.mapInArrow(again, "doc_id long, anchors array<long>, twice array<long>"), "anchors")
    places = seen.select("doc_id", F.explode("anchors").alias("anchor"))
    shared = places.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    repeated = places.join(shared, "anchor").select("doc_id", "anchor").union(seen.select("doc_id", F.explode("twice"))).groupBy("doc_id").agg(
        F.collect_set("anchor").alias("repeated"))
    repeated = stages.keep(repeated, "repeated")
    buckets = (repeated.agg(F.sum(F.size("repeated"))).first()[0] or 0) // bucket_anchors + 1

    def sort_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []

        def runs() -> Iterator[pa.RecordBatch]:
            f = {k: np.concatenate([h[k] for h in held]) for k in held[0]}
            held.clear()
            # Whole contexts that repeat within this task: later ones are covered, the first stands for them all.
            whole = np.hstack([f["right"], f["left"], f["first"][:, None] - f["place"][:, None] + 128,
                               f["last"][:, None] - f["place"][:, None] + 128]).astype(np.uint8)
            order = np.lexsort((f["place"], f["doc"]))
            _, first = np.unique(np.ascontiguousarray(whole[order]).view(f"V{whole.shape[1]}").ravel(), return_index=True)
            first = order[first]
            later = np.ones(len(order), bool)
            later[first] = False
            spans = _joined(f["doc"][later], f["first"][later], f["last"][later] + size)
            none = pa.nulls(len(spans), pa.binary())
            yield pa.record_batch([*spans.columns, pa.nulls(len(spans), pa.int32()), none], names=[
                "doc_id", "start", "end", "bucket", "run"])
            f = {k: v[first] for k, v in f.items()}
            bucket = f.pop("hash").view(np.uint64) % np.uint64(buckets)
            order = _order(f["right"])
            order = order[np.argsort(bucket[order], kind="stable")]
            cuts = np.flatnonzero(np.diff(bucket[order])) + 1
            packed = []
            for rows in np.split(order, cuts):
                packed.append((int(bucket[rows[0]]), pack_run(f["right"][rows], {
                    k: v[rows] for k, v in f.items() if k != "right"})))
            empty = pa.nulls(len(packed), pa.int64())
            yield pa.record_batch([empty, empty, empty, pa.array([p[0] for p in packed], pa.int32()),
                                   pa.array([p[1] for p in packed], pa.binary())],
                                  names=["doc_id", "start", "end", "bucket", "run"])

        size_held = 0
        for b in batches:
            ids, wanted = b.column(0).to_pylist(), b.column(2)
            for k, text in _texts(b, 1):
                place, hashes, first, last = anchors(text, size)
                use = np.isin(hashes, wanted[k].values.to_numpy(zero_copy_only=False))
                place, hashes, first, last = place[use], hashes[use], first[use], last[use]
                if not len(place):
                    continue
                padded = np.concatenate([np.zeros(reach, np.uint8), text, np.zeros(size, np.uint8)])
                right = padded[place[:, None] + reach + np.arange(size)]
                left = padded[place[:, None] + reach - 1 - np.arange(reach)]
                right[np.arange(size) >= (last + size - place)[:, None]] = 0
                left[np.arange(reach) >= (place - first)[:, None]] = 0
                held.append({"right": right, "left": left, "hash": hashes, "doc": np.full(len(place), ids[k]),
                             "place": place, "first": first, "last": last})
                size_held += len(place)
                if size_held > 200_000:
                    yield from runs()
                    size_held = 0
        if held:
            yield from runs()

    sorted_runs = stages.keep(docs.join(repeated, "doc_id").select("doc_id", "text", "repeated").mapInArrow(
        sort_runs, SPANS + ", bucket int, run binary"), "runs")

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, runs = None, []

        def copies() -> pa.RecordBatch:
            run, row, shared = merge_runs(runs)
            base = np.cumsum([0, *(len(r.shared) for r in runs)])[run] + row
            f = {k: np.concatenate([r.fields[k] for r in runs])[base] for k in runs[0].fields}
            return _joined(*later_copies(shared, **f, size=size))

        for b in batches:
            for new, run in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), strict=True):
                if new != bucket and runs:
                    yield copies()
                    runs = []
                bucket = new
                runs.append(_Run(run, size))
        if runs:
            yield copies()

    merged = sorted_runs.where("run is not null").select("bucket", "run").repartition(buckets, "bucket") \
        .sortWithinPartitions("bucket").mapInArrow(merge, SPANS)
    return sorted_runs.where("run is null").select("doc_id", "start", "end").union(merged)


def remove_repeats(docs: DataFrame, size: int = 100) -> DataFrame:
    """doc_id, n_bytes, spans (removed stretches, joined and in order) and kept (the other bytes) of every document.

    Null texts are empty.  ``doc_id`` must be unique and not null, since it says
    which copy is the first; columns other than doc_id and text are ignored.
    """
    spans = find_repeats(docs, size).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("found"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sizes, removed, kept = [], [], []
            found = b.column(2).to_pylist()
            for k, text in _texts(b, 1):
                pairs = np.array([(s["start"], s["end"]) for s in found[k] or ()], np.int64).reshape(-1, 2)
                joined = _joined(np.zeros(len(pairs), np.int64), pairs[:, 0], pairs[:, 1]).to_pylist()
                keep = np.ones(len(text), bool)
                for s in joined:
                    keep[s["start"]:s["end"]] = False
                sizes.append(len(text))
                removed.append([{"start": s["start"], "end": s["end"]} for s in joined])
                kept.append(text[keep].tobytes())
            span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
            yield pa.record_batch({"doc_id": b.column(0), "n_bytes": pa.array(sizes, pa.int64()),
                                   "spans": pa.array(removed, pa.list_(span)), "kept": pa.array(kept, pa.binary())})

    return docs.select("doc_id", "text").join(spans, "doc_id", "left").mapInArrow(
        cut, "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")
