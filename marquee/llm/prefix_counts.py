"""Exact token counts of texts and of all their prefixes.

Byte-pair encoding has a property that allows dynamic programming: the tokens
of a prefix are those of a shorter prefix plus one last token, and that token is
the only one which stays apart from the one before it.  So the count at every
prefix follows from earlier counts, in one pass over a word.  The counts are
kept as steps of one signed byte per character.  With them, how long a text may
be within a token budget, or what a cut text costs, needs no further encoding.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from marquee.llm.pieces import SPACE, encode_part, parts_of, processor
from marquee.llm.word_table import WordTable

#: Bits of a token's number in a pair.
BITS = 21


class _Apart(dict):
    """For pairs of token numbers: whether the tokenizer leaves the two as they are when they meet."""

    def __init__(self, path: str, tokens: list[str], most: int = 500_000):
        super().__init__()
        self.path, self.tokens, self.pieces, self.most = path, tokens, len(tokens), most

    def _alone(self, number: int) -> list[str]:
        token = self.tokens[number]
        return [token] if number < self.pieces else [f"<0x{b:02X}>" for b in token.encode()]

    def __missing__(self, pair: int) -> bool:
        if len(self) >= self.most:
            self.clear()
        first, second = pair >> BITS, pair & (1 << BITS) - 1
        found = encode_part(self.path, (self.tokens[first] + self.tokens[second]).replace(SPACE, " "), str)
        self[pair] = apart = found == (self._alone(first) if first else []) + self._alone(second)
        return apart


class PrefixCounter:
    """Steps of the token count from each prefix of a text to the next, for one piece tokenizer file."""

    def __init__(self, path: str):
        model = processor(path)
        self.tokens = [""]  # by number; 0 stands for the start of a word
        #: Numbers of pieces, and 0 for what only ends longer ones.
        self.numbers: dict[str, int] = {}
        for k in range(model.vocab_size()):
            if not (model.is_byte(k) or model.is_control(k) or model.is_unknown(k)):
                piece = model.id_to_piece(k)
                self.numbers[piece] = len(self.tokens)
                self.tokens.append(piece)
                for start in range(1, len(piece)):
                    self.numbers.setdefault(piece[start:], 0)
        self.costs = [1] * len(self.tokens)
        self.apart = _Apart(path, self.tokens)
        self.parts = WordTable(self._steps, 160 << 20)

    def _letter(self, letter: str) -> int:
        """Number of a character without a piece of its own, which costs a token for each of its bytes."""
        self.numbers[letter] = number = len(self.tokens)
        self.tokens.append(letter)
        self.costs.append(len(letter.encode()))
        return number

    def _steps(self, part: str) -> bytes:
        part = part.replace(" ", SPACE)
        numbers, apart, costs = self.numbers, self.apart, self.costs
        last, counts, steps = [0], [0], []
        for end in range(1, len(part) + 1):
            start = end - 1
            token = numbers.get(part[start:end]) or self._letter(part[start:end])
            while not (token and apart[last[start] << BITS | token]):
                start -= 1
                token = numbers[part[start:end]]
            last.append(token)
            counts.append(counts[start] + costs[token])
            steps.append(counts[end] - counts[end - 1] & 255)
        return bytes(steps)

    def __call__(self, text: str | None) -> np.ndarray:
        """One step per character; their sum up to any character is the token count of the text up to there."""
        if not text:
            return np.zeros(0, np.int8)
        steps = np.frombuffer(b"".join(map(self.parts.__getitem__, parts_of(text))), np.int8)
        first = steps[:2].sum(dtype=np.int8)  # the space before the text costs nothing without a text
        steps = steps[1:].copy()
        steps[0] = first
        return steps


@functools.cache
def prefix_counter(path: str) -> PrefixCounter:
    return PrefixCounter(path)


def count_prefixes(docs: DataFrame, piece_file: str) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and steps of every whole text, as ``piece_file`` encodes it.

    ``steps`` holds a signed byte per character: what the character adds to the
    token count of the text before it.  No begin, end or other special tokens
    are counted.  A null text counts as empty: no bytes, tokens or steps.  Rows
    that repeat a doc_id, and null doc_ids, are rows of their own; other columns are not read.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = prefix_counter(piece_file)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            steps = [counter(text) for text in texts]
            yield pa.record_batch({
                "doc_id": batch.column(0),
                "n_bytes": pa.array([len((text or "").encode()) for text in texts], pa.int64()),
                "n_tokens": pa.array([int(s.sum(dtype=np.int64)) for s in steps], pa.int64()),
                "steps": pa.array([s.tobytes() for s in steps], pa.binary())})

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        count, f"doc_id {doc_id}, n_bytes long, n_tokens long, steps binary")


def within_budget(counted: DataFrame, budget: int) -> DataFrame:
    """Add ``n_chars``: the longest prefix, in characters, that takes at most ``budget`` tokens.

    Reads the steps of :func:`count_prefixes` only; null steps give a null.
    A longer prefix can take fewer tokens than a shorter one, so all are looked at.
    """
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for steps in batch.column("steps").to_pylist():
                if steps is not None:
                    counts = np.cumsum(np.frombuffer(steps, np.int8), dtype=np.int64)
                    fits = np.flatnonzero(counts <= budget)
                    steps = int(fits[-1]) + 1 if len(fits) else 0
                found.append(steps)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.int64())],
                                             [*batch.schema.names, "n_chars"])

    kept = counted.drop("n_chars")
    return kept.mapInArrow(fit, StructType([*kept.schema, StructField("n_chars", LongType())]))
