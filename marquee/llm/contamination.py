"""Benchmark passages in training text: rare n-gram seeds, then local alignment.

Word n-grams of the benchmark items are looked up in every document.  Those that
are rare for their item join passages to it; phrases that the corpus uses much
more often than the item's other n-grams do so only together with another
one, or where one is enough for a copy that counts.  Smith-Waterman alignment over
words then scores each pair, so copies with changed, added or missing words count as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.shingles import WordHashes, windows
from marquee.llm.storage import StageFolder

SEED_WORDS = 4
COMMON = 8  # an n-gram in so many times more places than its item's median is a common phrase, no seed by itself
SLOTS = 1 << 24  # of the bit table that screens documents: 2 MB however many items there are
MARKS = re.compile(r"[\W_]+")


def _plain(word: bytes) -> bytes:
    return MARKS.sub("", word.decode().lower()).encode()


WORDS = WordHashes(normal=_plain)
NO_WORD = np.uint64(WORDS[b"-"])


def word_ids(text: str | None) -> np.ndarray:
    """Hashes of a text's words without case and marks; what consists of marks only is skipped."""
    ids = WORDS.of((text or "").encode().split())
    return ids[ids != NO_WORD]


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """The best local alignment's score (2 a match, -1 a change or gap) and the passage position after it."""
    place = np.arange(len(passage) + 1)
    row, best, end = np.zeros(len(passage) + 1, np.int64), 0, 0
    for word in item:
        new = np.maximum(row - 1, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(passage == word, 2, -1))
        row = np.maximum.accumulate(new + place) - place  # gaps in the item
        if (top := int(row.max())) > best:
            best, end = top, int(row.argmax())
    return best, end


def _seeds(items: DataFrame) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids = [word_ids(t) for t in b.column(1).to_pylist()]
            yield pa.record_batch({
                "item_id": b.column(0), "n_words": pa.array([len(x) for x in ids], pa.int32()),
                "words": pa.array([x.tobytes() for x in ids], pa.binary()),
                "seeds": pa.array([windows(x, SEED_WORDS).view(np.int64) for x in ids], pa.list_(pa.int64()))})

    return items.select("item_id", "text").mapInArrow(
        read, "item_id long, n_words int, words binary, seeds array<long>").where("n_words > 0")


def find_contamination(docs: DataFrame, items: DataFrame, least_share: float = 0.5, least_words: int = 50) -> DataFrame:
    """doc_id, item_id, score, first_word and last_word of benchmark items found in documents.

    A pair counts if its alignment reaches ``least_share`` of the score of a
    full copy, or that of ``least_words`` copied words in a row.  ``score`` is
    the share, at most 1; positions count a document's words from 0.  Null or
    empty texts match nothing; equal items and repeated rows each get a row per
    id.  Other columns are ignored.
    """
    stages = StageFolder(docs.sparkSession, "contamination")
    items = stages.keep(_seeds(items), "items")
    reach = 2 * (items.agg(F.max("n_words")).first()[0] or 0)
    slots = [r[0] for r in items.select(F.explode("seeds").alias("seed"))
             .select(F.col("seed").bitwiseAND(F.lit(SLOTS - 1))).distinct().toLocalIterator()] if reach else []
    screen = np.zeros(SLOTS, bool)
    screen[slots] = True
    screen = np.packbits(screen)

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(screen).view(bool)
        for b in batches:
            rows = []
            for doc_id, text in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), strict=True):
                ids = word_ids(text)
                seeds = windows(ids, SEED_WORDS)
                hits = np.flatnonzero(wanted[seeds & np.uint64(SLOTS - 1)])
                if len(hits):
                    for part in np.split(hits, np.flatnonzero(np.diff(hits) > reach) + 1):
                        first = max(0, int(part[0]) - reach)
                        rows.append((doc_id, first, ids[first:part[-1] + SEED_WORDS + reach].tobytes(),
                                     np.unique(seeds[part]).view(np.int64)))
            yield pa.record_batch({"doc_id": pa.array([r[0] for r in rows], pa.int64()),
                                   "first": pa.array([r[1] for r in rows], pa.int64()),
                                   "passage": pa.array([r[2] for r in rows], pa.binary()),
                                   "seeds": pa.array([r[3] for r in rows], pa.list_(pa.int64()))})

    found = stages.keep(docs.select("doc_id", "text").mapInArrow(
        passages, "doc_id long, first long, passage binary, seeds array<long>"), "passages")
    hits = found.select("doc_id", "first", F.explode("seeds").alias("seed"))
    places = hits.groupBy("seed").agg(F.count(F.lit(1)).alias("places"))
    # A short item's copy can count with a single n-gram; longer ones share several.
    single = F.col("n_words") * least_share <= SEED_WORDS if least_words > SEED_WORDS else F.lit(True)
    seeds = items.select("item_id", single.alias("single"), F.explode("seeds").alias("seed")).distinct().join(
        places, "seed")
    usual = seeds.groupBy("item_id").agg((COMMON * (1 + F.percentile_approx("places", 0.5))).alias("usual"))
    seeds = seeds.join(usual, "item_id").select("item_id", "seed", F.expr("single or places <= usual").alias("enough"))
    pairs = hits.join(seeds, "seed").groupBy("doc_id", "first", "item_id").agg(
        F.max("enough").alias("enough"), F.count(F.lit(1)).alias("n")).where("enough or n > 1").select(
        "doc_id", "first", "item_id")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for r in b.to_pylist():
                item, passage = (np.frombuffer(r[c], np.uint64) for c in ("words", "passage"))
                best, end = align(item, passage)
                if best >= min(2 * len(item) * least_share, 2 * least_words):
                    start = end - align(item[::-1], passage[:end][::-1])[1]
                    rows.append((r["doc_id"], r["item_id"], best / (2 * len(item)), r["first"] + start, r["first"] + end - 1))
            yield pa.record_batch([pa.array([r[k] for r in rows], t) for k, t in enumerate(
                (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()))],
                names=["doc_id", "item_id", "score", "first_word", "last_word"])

    aligned = pairs.join(found.select("doc_id", "first", "passage"), ["doc_id", "first"]).join(
        items.select("item_id", "words"), "item_id").mapInArrow(
        score, "doc_id long, item_id long, score double, first_word long, last_word long")
    best = F.max_by(F.struct("score", "first_word", "last_word"), F.struct("score", -F.col("first_word")))
    return aligned.groupBy("doc_id", "item_id").agg(best.alias("b")).select("doc_id", "item_id", "b.*")
