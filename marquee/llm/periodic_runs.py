"""Runs of words that repeat with a fixed period, such as looping or generated text.

Short periods come from comparing the words with themselves at each lag.  For
longer periods, each scale doubles the window: in a run of period ``q``, the
smallest hash among the word windows of a stretch (its minimizer) comes again
``q`` words later.  So two neighbouring minimizers of equal content give a
period to try, and growing that match to both sides gives the whole run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Periods up to this one are found by comparing all words at that lag.
SHORT = 8
SHORTEST_RUN = 6
REPEATS = 4
#: Words that are searched together; one longer text is searched by itself.
WORDS_AT_ONCE = 1_000_000
MIX = np.uint64(0x9E3779B97F4A7C15)


def _least_length(period):
    return np.maximum(SHORTEST_RUN, REPEATS * period)


def _short_runs(words: np.ndarray, period: int) -> np.ndarray:
    """(start, length, period) of every stretch that repeats at lag ``period`` for long enough."""
    same = np.concatenate([[False], words[period:] == words[:-period], [False]]) if len(words) > period else np.zeros(1, bool)
    edges = np.flatnonzero(same[1:] != same[:-1])
    start, length = edges[::2], edges[1::2] - edges[::2] + period
    long = length >= _least_length(period)
    return np.stack([start[long], length[long], np.full(long.sum(), period)], axis=1)


def _minimizers(hashes: np.ndarray, size: int) -> np.ndarray:
    """Positions of the smallest hash in any ``size`` neighbours, the first of equal ones."""
    keys = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < size:
        step = min(width, size - width)
        keys = np.minimum(keys[:-step], keys[step:])
        width += step
    found = (keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return found[np.concatenate([[True], found[1:] != found[:-1]])] if len(found) else found


def _matching(words: np.ndarray, at: int, period: int, step: int) -> int:
    """How many words from ``at`` on, in direction ``step``, equal the one ``period`` later."""
    done, block = 0, 64
    while True:
        if step > 0:
            low, high = at + done, min(at + done + block, len(words) - period)
        else:
            low, high = max(at - done - block + 1, 0), at - done + 1
        if high <= low:
            return done
        differ = np.flatnonzero((words[low:high] != words[low + period:high + period])[::step])
        if len(differ):
            return done + int(differ[0])
        done, block = done + high - low, 2 * block


def _long_runs(words: np.ndarray) -> Iterator[tuple[int, int, int]]:
    hashes, window = (words.astype(np.uint64) + np.uint64(1)) * MIX, 1
    while True:  # windows of twice as many words
        if len(hashes) <= window:
            return
        mixed = hashes[:-window] * MIX ^ hashes[window:] >> np.uint64(29)
        hashes = (mixed ^ hashes[window:]) * MIX
        window *= 2
        if window <= SHORT:
            continue
        if REPEATS * (window // 2 + 1) > len(words):
            return
        picked = _minimizers(hashes, window // 2)
        picked = picked[np.argsort(hashes[picked], kind="stable")]
        lag = np.diff(picked)
        pair = (hashes[picked[1:]] == hashes[picked[:-1]]) & (lag > window // 2) & (lag <= window)
        ends: dict[int, int] = {}
        for at, period in sorted(zip(picked[:-1][pair].tolist(), lag[pair].tolist(), strict=True)):
            if at < ends.get(period, 0):
                continue  # inside the run found before
            back = _matching(words, at - 1, period, -1) if at else 0
            matching = back + _matching(words, at, period, 1)
            ends[period] = at - back + matching
            if matching + period >= _least_length(period):
                yield at - back, matching + period, period


def find_runs(words: np.ndarray) -> np.ndarray:
    """(start, length, period) of every run in an array of word numbers, by start, then period.

    A run is a longest stretch whose words equal those one period later, with
    its smallest period, at least four periods and six words long.
    """
    runs = [_short_runs(words, period) for period in range(1, SHORT + 1)]
    runs.append(np.array(list(_long_runs(words)), np.int64).reshape(-1, 3))
    runs = np.concatenate(runs).astype(np.int64)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    first = np.ones(len(runs), bool)  # a multiple of the period gives the same stretch again
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _search(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The runs and the text without repeats of each text."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    owner, flat = pc.list_parent_indices(split), pc.list_flatten(split)
    full = pc.greater(pc.binary_length(flat), 0)
    owner, flat = owner.filter(full).to_numpy(), flat.filter(full)
    # A number of its own after each text keeps runs from crossing over.
    place = np.arange(len(flat)) + owner
    words = -np.arange(1, len(flat) + len(texts) + 1)
    words[place] = flat.dictionary_encode().indices.to_numpy(zero_copy_only=False)
    runs = find_runs(words)
    starts = np.searchsorted(owner, np.arange(len(texts) + 1))
    of = np.searchsorted(starts + np.arange(len(texts) + 1), runs[:, 0], "right") - 1
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change)[place] == 0
    offsets = np.concatenate([[0], np.cumsum(np.bincount(owner[kept], minlength=len(texts)))])
    left = pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat.filter(pa.array(kept))), " ")
    found = pa.StructArray.from_arrays([runs[:, 0] - starts[of] - of, runs[:, 1], runs[:, 2]], ["start", "length", "period"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(of, np.arange(len(texts) + 1)), pa.int32()), found), left


def collapse_runs(docs: DataFrame) -> DataFrame:
    """doc_id, runs and collapsed text of every document.

    Words are what ASCII white space separates, numbered from 0.  ``runs``
    lists every run (start, length and period in words) by start, then period;
    ``collapsed`` is the text with only the first period of each run, its words
    joined by one space.  A null, empty or blank text has no runs and collapses to ''.
    Rows that repeat a doc_id, and null doc_ids, are rows of their own; other columns are not read.
    """
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
            cuts = np.flatnonzero(np.diff(size // (6 * WORDS_AT_ONCE), prepend=0))
            for low, high in zip([0, *cuts], [*cuts, len(size)], strict=True):
                if low < high:
                    part = batch.slice(low, high - low)
                    runs, left = _search(part.column(1))
                    yield pa.record_batch({"doc_id": part.column(0), "runs": runs, "collapsed": left})

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        collapse, f"doc_id {doc_id}, runs array<struct<start: long, length: long, period: long>>, collapsed string")
