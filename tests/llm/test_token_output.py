"""Encoding, token-id files and packing: exact round trips on texts with odd white space, nulls and repeats."""

import os
import random

import numpy as np
import pytest

from marquee.llm import packing, token_files
from marquee.llm.jobs import tokenizer_file
from marquee.llm.storage import new_folder
from marquee.llm.tokens import encoder

PIECES = ["a", "Bc", "é", "日本", "'s", "don't", "12", ".", ",", " ", "  ", "\n", "\n\n", "\t", "\xa0", "\r\n", "_",
          "<|endoftext|>"]
TEXTS = [None, "", " ", "one two three", "one two three", "A longer text.\nWith lines,  gaps and numbers 12 345. " * 90]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i * 3, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")


def whole(text):
    ids = encoder(tokenizer_file()).tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array(ids, "<u4").tobytes()


def test_word_table_equals_encoding_whole_texts():
    pick = random.Random(5)
    for _ in range(4000):
        text = "".join(pick.choice(PIECES) for _ in range(pick.randint(0, 9)))
        assert encoder(tokenizer_file())(text) == whole(text), repr(text)


def test_files_read_back_in_order(spark, docs):
    folder = token_files.write_token_files(docs.repartition(3), tokenizer_file(), end_id=7)
    rows = {r.doc_id: r for r in token_files.read_token_files(spark, folder).collect()}
    start = 0
    for i, text in enumerate(TEXTS):
        expected = whole(text) + np.array([7], "<u4").tobytes()
        assert (rows[3 * i].start, rows[3 * i].n_tokens, bytes(rows[3 * i].ids)) == (start, len(expected) // 4, expected)
        start += len(expected) // 4
    for shard in spark.read.parquet(f"{folder}/manifest").collect():
        try:
            ids = token_files.read_document(folder, shard.file, shard.dictionary, 9)
        except ValueError:  # in another shard
            continue
        assert ids.tobytes() == bytes(rows[9].ids)


def test_empty_table_gives_empty_files_and_sequences(spark, docs):
    none = docs.where("false")
    folder = token_files.write_token_files(none, tokenizer_file(), folder=new_folder(spark, "empty"))
    assert token_files.read_token_files(spark, folder).count() == 0
    assert packing.pack(packing.token_pieces(none, tokenizer_file(), 2)).count() == 0


def test_pieces_fill_sequences_without_gaps(spark, docs):
    pieces = packing.token_pieces(docs, tokenizer_file(), end_id=2, capacity=64)
    rows = packing.pack(pieces, capacity=64, bucket_rows=4).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for i, text in enumerate(TEXTS):
        parts = sorted(by_doc[3 * i], key=lambda r: r.piece)
        assert b"".join(bytes(p.ids) for p in parts) == whole(text) + np.array([2], "<u4").tobytes()
        assert all(p.length == 64 for p in parts[1:])
    for parts in by_sequence.values():
        at = 0
        for p in sorted(parts, key=lambda r: r.offset):
            assert p.offset == at
            at += p.length
        assert at <= 64


@pytest.mark.parametrize("seed", range(4))
def test_plan_is_close_to_the_fewest_sequences(seed):
    lengths = np.random.default_rng(seed).integers(1, 513, 5000)
    counts = {int(k): int(n) for k, n in zip(*np.unique(lengths, return_counts=True), strict=True)}
    plan = packing.plan_sequences(counts, 1024)
    used: dict[int, int] = {}
    for pattern, times in plan:
        assert sum(pattern) <= 1024
        for length in pattern:
            used[length] = used.get(length, 0) + times
    assert used == counts
    assert sum(t for _, t in plan) <= -(-int(lengths.sum()) // 1024) + 2
    assert len(plan) < 2000


def test_tokenizer_folder_is_set():
    assert os.path.exists(tokenizer_file())
