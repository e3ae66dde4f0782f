"""Document quality by ordinal cumulative-link regression on graded ratings.

One set of hashed-text weights places a document on a line; ordered thresholds
on that line separate the grades.  This yields the expected grade and, for
selection, the probability of reaching a wanted grade.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.sampling import bounded_sample
from marquee.llm.storage import staged

START = 4  # letters that stand for a word's forms
EDGES = re.compile(r"^\W+|\W+$")


def _hash(text: str) -> int:
    return xxhash.xxh32_intdigest(text.encode())


class _Words(dict):
    """Per word: hashes of its lower-cased letters, of their start, and of its shape (case and outer marks)."""

    def __missing__(self, word: str) -> tuple[int, int, int]:
        if len(self) >= 120_000:
            self.clear()
        core = EDGES.sub("", word)
        case = "upper" if len(core) > 1 and core.isupper() else "title" if core[:1].isupper() else "plain"
        marks = word.replace(core, "_", 1) if core else word
        marks = marks if len(marks) < 4 else "many"
        plain = core.lower()
        self[word] = out = _hash(plain), _hash(f"start {plain[:START]}"), _hash(f"shape {case} {marks}")
        return out


WORDS = _Words()


def text_features(text: str | None) -> np.ndarray:
    """Sorted 32-bit hashes of a whole text's words, of how common each word shape is, and of its variety."""
    words = (text or "").split()
    if not words:
        return np.array([_hash("no words")], np.uint32)
    pairs = np.array([WORDS[w] for w in words], np.uint32)
    shapes, counts = np.unique(pairs[:, 2], return_counts=True)
    # A shape that half of the words have is also one that a quarter of them have, and so on.
    common = np.log2(len(words) / counts)
    shares = [shapes[common < k + 1] * np.uint32(2654435761) + np.uint32(k) for k in range(6)]
    kinds = len(set(words)) / len(words) / (1 + len(words)) ** -0.1  # longer texts repeat more
    extra = np.array([_hash(f"variety {int(8 * kinds)}")], np.uint32)
    return np.unique(np.concatenate([pairs[:, 0], pairs[:, 1], *shares, extra]))


@dataclass
class OrdinalModel:
    """P(grade > k) = 1 / (1 + exp(thresholds[k] - weights . features))."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def place(self, features: np.ndarray) -> float:
        at = np.minimum(np.searchsorted(self.features, features), len(self.features) - 1)
        return float(self.weights[at[self.features[at] == features]].sum()) if len(self.features) else 0.0

    def above(self, place: np.ndarray) -> np.ndarray:
        """For each place on the line: the probability of exceeding each grade but the last."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - np.asarray(place)[:, None], -50, 50)))


def fit_ordinal(rows: list[tuple[int, np.ndarray]], grades: int, least_texts: int = 5, most_features: int = 1 << 18,
                steps: int = 200, penalty: float = 3e-4, rate: float = 0.05) -> OrdinalModel:
    """Maximum-likelihood weights and ordered thresholds for (grade, features) rows, by Adam on all rows."""
    grade = np.array([g for g, _ in rows], np.int64)
    every = np.concatenate([f for _, f in rows]) if rows else np.zeros(0, np.uint32)
    kinds, counts = np.unique(every, return_counts=True)
    often = np.argsort(-counts, kind="stable")[:most_features]
    kinds = np.sort(kinds[often[counts[often] >= least_texts]])
    share = np.cumsum(np.bincount(grade, minlength=grades))[:-1] / max(1, len(rows))
    share = np.clip(share, 1e-3, 1 - 1e-3)
    start = np.maximum.accumulate(np.log(share / (1 - share)) + 1e-3 * np.arange(grades - 1))
    if not len(kinds):
        return OrdinalModel(kinds, np.zeros(0), start)
    row = np.repeat(np.arange(len(rows), dtype=np.int32), [len(f) for _, f in rows])
    at = np.minimum(np.searchsorted(kinds, every), len(kinds) - 1)
    known = kinds[at] == every
    row, at = row[known], at[known].astype(np.int32)
    del every, known
    # Parameters: weights, the first threshold, and the logarithms of the steps between thresholds.
    x = np.concatenate([np.zeros(len(kinds)), start[:1], np.log(np.maximum(np.diff(start), 1e-2))])
    m, v, cut = np.zeros_like(x), np.zeros_like(x), len(kinds)
    for step in range(1, steps + 1):
        gaps = np.exp(x[cut + 1:])
        limits = np.concatenate([[-np.inf], x[cut] + np.concatenate([[0], np.cumsum(gaps)]), [np.inf]])
        place = np.bincount(row, x[at], len(rows))
        high, low = (1 / (1 + np.exp(-np.clip(limits[grade + k] - place, -50, 50))) for k in (1, 0))
        p = np.maximum(high - low, 1e-12)
        d_high, d_low = high * (1 - high) / p, low * (1 - low) / p
        g = np.zeros_like(x)
        g[:cut] = np.bincount(at, (d_high - d_low)[row], cut) / len(rows) + penalty * x[:cut]
        by_limit = (np.bincount(grade + 1, -d_high, grades + 1) + np.bincount(grade, d_low, grades + 1))[1:-1] / len(rows)
        g[cut] = by_limit.sum()
        g[cut + 1:] = np.cumsum(by_limit[::-1])[::-1][1:] * gaps
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        x -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return OrdinalModel(kinds, x[:cut], x[cut] + np.concatenate([[0], np.cumsum(np.exp(x[cut + 1:]))]))


def fit_quality(docs: DataFrame, ratings: DataFrame, grades: int, ratings_per_grade: int = 4000) -> OrdinalModel:
    """Fit on a bounded sample of ``ratings`` (doc_id, grade): about ``ratings_per_grade`` of each grade.

    Grades run from 0 to ``grades`` - 1; other and null grades are left out, a null text counts as empty.
    The sampled ids are broadcast to the documents, so only sampled texts leave their place.
    """
    rated = ratings.where(F.col("grade").between(0, grades - 1)).select("doc_id", F.col("grade").cast("int").alias("grade"))
    sample = docs.select("doc_id", "text").join(
        F.broadcast(bounded_sample(rated, "doc_id", "grade", ratings_per_grade)), "doc_id")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.record_batch({"grade": b.column(0), "features": pa.array(
                [text_features(t).tobytes() for t in b.column(1).to_pylist()], pa.binary())})

    rows = sample.select("grade", "text").mapInArrow(features, "grade int, features binary")
    return fit_ordinal([(r.grade, np.frombuffer(r.features, np.uint32)) for r in staged(rows, "ratings").collect()], grades)


def rate_documents(docs: DataFrame, model: OrdinalModel, wanted: int, least: float = 0.5) -> DataFrame:
    """doc_id, expected_grade, p_wanted (of reaching grade ``wanted``) and kept (p_wanted of at least ``least``).

    Every row gets a rating; a null text is rated as an empty one.  Only doc_id and text are read.
    """
    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            above = model.above(np.array([model.place(text_features(t)) for t in b.column(1).to_pylist()]))
            yield pa.record_batch({"doc_id": b.column(0), "expected_grade": above.sum(axis=1),
                                   "p_wanted": above[:, wanted - 1], "kept": above[:, wanted - 1] >= least})

    return docs.select("doc_id", "text").mapInArrow(
        rate, "doc_id long, expected_grade double, p_wanted double, kept boolean")
