"""Language identification with interpolated Kneser-Ney character models.

Each language has a model of letter n-grams inside words.  All models share
sorted arrays of n-gram hashes, with one column of probabilities per language,
so a word is scored in every language by a few binary searches.  A text gets
the language with the lowest cross-entropy per letter; limits and confidence
are calibrated on sampled texts that the models have not counted.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marquee.llm.sampling import bounded_sample
from marquee.llm.storage import staged

ORDER = 4
START, END = "\x02", "\x03"
UNKNOWN = "und"
STEP = np.uint64(0x9E3779B97F4A7C15)


def letter_runs(word: str) -> list[str]:
    """The runs of letters in a lower-cased word."""
    if word.isalpha():
        return [word]
    return "".join(c if c.isalpha() else " " for c in word).split()


def _chain(codes: np.ndarray, order: int) -> np.ndarray:
    """Hashes of the ``order`` codes that end at each position."""
    h = np.full(len(codes), order, np.uint64)
    for back in range(order - 1, -1, -1):
        shifted = codes if not back else np.concatenate([np.zeros(back, np.uint64), codes[:-back]])
        h = (h ^ shifted) * STEP
        h ^= h >> np.uint64(31)
    return h


def _hash(grams: list[str]) -> np.ndarray:
    order = len(grams[0])
    codes = np.array([ord(c) for g in grams for c in g], np.uint64)
    return _chain(codes, order)[order - 1::order]


@dataclass
class LanguageModels:
    """Kneser-Ney models of several languages in shared sorted arrays.

    ``grams[n]`` and ``contexts[n]`` are (hashes, values): discounted
    probabilities of n-grams and back-off weights of their contexts, one column
    per language.
    """

    names: list[str]
    grams: dict = field(default_factory=dict)
    contexts: dict = field(default_factory=dict)
    floor: float = 1.0
    limit: float = np.inf
    sharpness: float = 1.0

    def word_scores(self, words: list[str]) -> np.ndarray:
        """For each word: the log-probability in each language, then the number of symbols."""
        runs = [(k, r) for k, w in enumerate(words) for r in letter_runs(w)]
        out = np.zeros((len(words), len(self.names) + 1))
        if not runs or not self.names:
            out[:, -1] = np.bincount([k for k, _ in runs], minlength=len(words)) if runs else 0
            return out
        pad = START * (ORDER - 1)
        codes = np.frombuffer("".join(pad + r + END for _, r in runs).encode("utf-32-le"), "<u4").astype(np.uint64)
        lengths = np.array([len(r) + 1 for _, r in runs])
        scored = np.arange(lengths.sum()) + np.repeat(np.cumsum(np.full(len(runs), ORDER - 1)), lengths)
        p = np.full((len(scored), len(self.names)), self.floor)
        for n in range(1, ORDER + 1):
            context = _chain(codes, n - 1)[scored - 1] if n > 1 else np.zeros(len(scored), np.uint64)
            p = _find(self.grams[n], _chain(codes, n)[scored], 0.0) + _find(self.contexts[n], context, 1.0) * p
        owner = np.repeat([k for k, _ in runs], lengths)
        for column in range(len(self.names)):
            out[:, column] = np.bincount(owner, np.log(p[:, column]), len(words))
        out[:, -1] = np.bincount(owner, minlength=len(words))
        return out


def _find(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray, missing: float) -> np.ndarray:
    hashes, values = table
    at = np.minimum(np.searchsorted(hashes, keys), len(hashes) - 1)
    return np.where((hashes[at] == keys)[:, None], values[at], missing)


def build_models(counts: dict[str, dict[str, int]]) -> LanguageModels:
    """Models from counts of the longest n-grams per language.

    Shorter n-grams count in how many different left contexts they occur.
    """
    names = sorted(counts)
    models = LanguageModels(names)
    letters = {g[-1] for c in counts.values() for g in c}
    models.floor = 1.0 / (len(letters) + 1)
    level = {name: dict(counts[name]) for name in names}
    for n in range(ORDER, 0, -1):
        grams, contexts = defaultdict(lambda: [0.0] * len(names)), defaultdict(lambda: [1.0] * len(names))
        for k, name in enumerate(names):
            sizes = Counter(level[name].values())
            discount = min(0.95, max(0.1, sizes[1] / max(1, sizes[1] + 2 * sizes[2])))
            total, kinds = Counter(), Counter()
            for g, c in level[name].items():
                total[g[:-1]] += c
                kinds[g[:-1]] += 1
            for g, c in level[name].items():
                grams[g][k] = max(c - discount, 0.0) / total[g[:-1]]
            for h, c in total.items():
                contexts[h][k] = discount * kinds[h] / c
            shorter = Counter()
            for g in level[name]:
                shorter[g[1:]] += 1
            level[name] = shorter if n > 1 else {}
        for into, found in ((models.grams, grams), (models.contexts, contexts)):
            keys = list(found)
            hashes = _hash(keys) if keys and keys[0] else np.zeros(len(keys), np.uint64)
            order = np.argsort(hashes)
            into[n] = hashes[order], np.array([found[g] for g in keys])[order]
    return models


class _Scores(dict):
    """Rows of a score table for words met so far in a worker; emptied when it is full."""

    def __init__(self, models: LanguageModels, most: int = 300_000):
        super().__init__()
        self.models, self.most = models, most
        self.table = np.zeros((0, len(models.names) + 1))

    def learn(self, words: set[str]) -> None:
        if len(self) + len(words) > self.most:
            self.clear()
            self.table = self.table[:0]
        else:
            words = words.difference(self)
        if words:
            words = list(words)
            self.update(zip(words, range(len(self), len(self) + len(words)), strict=True))
            self.table = np.concatenate([self.table, self.models.word_scores(words)])


def entropies(texts: list[str | None], known: _Scores) -> np.ndarray:
    """For each whole text: cross-entropy per symbol in each language, then the number of symbols."""
    out = np.zeros((len(texts), len(known.models.names) + 1))
    for first in range(0, len(texts), 200):
        split = [(t or "").lower().split() for t in texts[first:first + 200]]
        known.learn(set().union(*split))
        for k, words in enumerate(split, first):
            if words:
                out[k] = known.table[np.fromiter(map(known.__getitem__, words), np.int64, len(words))].sum(axis=0)
    return np.hstack([-out[:, :-1] / np.maximum(out[:, -1:], 1), out[:, -1:]])


def fit_languages(labelled: DataFrame, documents_per_language: int = 3000, most_grams: int = 400_000) -> LanguageModels:
    """Fit on a bounded sample of rows (doc_id, text, lang): about ``documents_per_language`` texts each.

    Of the sampled texts' n-grams ``most_grams`` are kept, so the models have a
    fixed size: the most frequent of each language, equally many of each as far
    as it has them.  A fifth of the sample is not counted; it sets
    the entropy limit for accepting a text and the sharpness of the confidence.
    Rows with a null lang or text teach nothing; without any, there are no languages.
    """
    labelled = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    sample = staged(bounded_sample(labelled, "doc_id", "lang", documents_per_language)
                    .withColumn("probe", F.pmod(F.xxhash64("doc_id", F.lit("probe")), F.lit(5)) == 0), "language-sample")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            words: dict[str, Counter] = defaultdict(Counter)
            for text, lang in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), strict=True):
                words[lang].update(text.lower().split())
            found: Counter = Counter()
            for lang, own in words.items():
                for word, n in own.items():
                    for run in letter_runs(word):
                        run = START * (ORDER - 1) + run + END
                        for k in range(len(run) - ORDER + 1):
                            found[lang, run[k:k + ORDER]] += n
            yield pa.record_batch({"lang": pa.array([x[0] for x in found], pa.string()),
                                   "gram": pa.array([x[1] for x in found], pa.string()),
                                   "n": pa.array(list(found.values()), pa.int64())})

    grams = sample.where("not probe").select("text", "lang").mapInArrow(count, "lang string, gram string, n long")
    counts: dict[str, dict[str, int]] = defaultdict(dict)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    for r in grams.groupBy("lang", "gram").agg(F.sum("n").alias("n")).withColumn("rank", rank).orderBy(
            "rank", "lang").limit(most_grams).toLocalIterator():
        counts[r.lang][r.gram] = r.n
    models = build_models(counts)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Scores(models)
        for b in batches:
            h = entropies(b.column(0).to_pylist(), known)
            yield pa.record_batch({"lang": b.column(1), "h": pa.array(list(h[:, :-1]), pa.list_(pa.float64())),
                                   "n": h[:, -1]})

    rows = sample.where("probe").select("text", "lang").mapInArrow(
        probe, "lang string, h array<double>, n double").where("n > 0").collect() if models.names else []
    rows = [r for r in rows if r.lang in counts]
    if rows:
        h = np.array([r.h for r in rows])
        right = np.array([models.names.index(r.lang) for r in rows])
        own = h[np.arange(len(h)), right]
        models.limit = float(np.quantile(own, 0.999) + 4 * own.std() + 0.1)
        fit = lambda s: np.mean(s * own + np.log(np.exp(-s * (h - h.min(axis=1, keepdims=True))).sum(axis=1))
                                - s * h.min(axis=1))
        models.sharpness = float(min(2.0 ** np.arange(-1, 7), key=fit))
    return models


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """doc_id, lang_pred, score, cross_entropy and accepted for every whole text.

    ``lang_pred`` is a learned language, or ``und`` for a null text or one
    without letters (score 0, not accepted).  ``accepted`` is false also where
    even the best model finds the text less likely than any of its own language.
    Equal entropies go to the first name.  Only doc_id and text are read.
    """
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Scores(models)
        for b in batches:
            best, score, low, letters, accepted = _judge(b.column(1).to_pylist(), known)
            yield pa.record_batch({
                "doc_id": b.column(0),
                "lang_pred": pa.array([models.names[k] if x else UNKNOWN for k, x in zip(best, letters, strict=True)],
                                      pa.string()),
                "score": score, "cross_entropy": low, "accepted": pa.array(accepted)})

    return docs.select("doc_id", "text").mapInArrow(
        identify, "doc_id long, lang_pred string, score double, cross_entropy double, accepted boolean")


def _judge(texts: list[str | None], known: _Scores) -> tuple[np.ndarray, ...]:
    """Per text: the best language, its share, its entropy, and whether the text has letters and is accepted."""
    models = known.models
    h = entropies(texts, known)
    h, letters = h[:, :-1], h[:, -1] > 0
    if not models.names:
        none = np.zeros(len(h))
        return none.astype(int), none, none, none > 0, none > 0
    low = h.min(axis=1)
    share = 1 / np.exp(-models.sharpness * (h - low[:, None])).sum(axis=1)
    return h.argmin(axis=1), np.where(letters, share, 0.0), low, letters, letters & (low <= models.limit)


def keep_known_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """The rows, with all their columns, whose text :func:`identify_languages` accepts.

    Texts are judged where they are read and do not move; rows that repeat a
    doc_id and null doc_ids are judged like any other.
    """
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Scores(models)
        for b in batches:
            for first in range(0, b.num_rows, 1000):
                part = b.slice(first, 1000)
                yield part.filter(pa.array(_judge(part.column("text").to_pylist(), known)[-1]))

    return docs.mapInArrow(keep, docs.schema)
