"""Prefix counts and tokenizer alignment against the tokenizer libraries, text by text."""

import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from marquee.llm.alignment import align_tokens, count_links
from marquee.llm.jobs import piece_file, tokenizer_file
from marquee.llm.pieces import piece_bytes, piece_encoder
from marquee.llm.prefix_counts import count_prefixes, prefix_counter, within_budget
from marquee.llm.tokens import token_bytes

# Made-up pieces of text with odd white space, marks and special strings.
PIECES = ["a", "Bc", "é", "é", "日本", "'s", "don't", "12", ".", ",", " ", "  ", "\n", "\n\n", "\t", "\xa0", "\r\n", "_",
          "<s>", "▁", "\0", "😀", "ing", "aaaa", "the", "qzx", "<0x0A>", "<|endoftext|>", "hello world", " " * 20, "&&&"]


def texts(seed, n):
    pick = random.Random(seed)
    return ["".join(pick.choices(PIECES, k=pick.randint(0, 9))) for _ in range(n)]


@pytest.fixture(scope="module")
def model():
    return SentencePieceProcessor(model_file=piece_file())


def test_every_prefix_is_counted_as_if_encoded_alone(model):
    for text in texts(1, 1500):
        steps = prefix_counter(piece_file())(text)
        assert list(accumulate(steps.tolist())) == [len(model.encode(text[:k + 1])) for k in range(len(text))], repr(text)
        assert np.frombuffer(piece_encoder(piece_file())(text), "<u4").tolist() == model.encode(text)


def test_counts_and_budgets(spark, model):
    made = [None, "", " ", "one two three", "one two three", "x" * 30_000, *texts(2, 40)]
    docs = spark.createDataFrame([(None if k == 3 else k // 2, t, 0) for k, t in enumerate(made)],
                                 "doc_id long, text string, n_tokens int")
    counted = count_prefixes(docs, piece_file())
    found = Counter((r.n_bytes, r.n_tokens) for r in counted.collect())
    assert found == Counter((len((t or "").encode()), len(model.encode(t or ""))) for t in made)
    for budget in (0, 3):
        fits = within_budget(counted, budget).select("n_chars").collect()
        best = [max(k for k in range(min(len(t or ""), 60) + 1) if len(model.encode((t or "")[:k])) <= budget) for t in made]
        assert sorted(r.n_chars for r in fits) == sorted(best)
    assert count_prefixes(docs.where("false"), piece_file()).count() == 0


def brute_alignment(made, model):
    """Groups and links by comparing all token pairs of a text."""
    tokenizer = Tokenizer.from_file(tokenizer_file())
    tokenizer.encode_special_tokens = True
    spelled = token_bytes(tokenizer_file()), piece_bytes(piece_file())
    rows, corpus = [], Counter()
    for text in made:
        a = tokenizer.encode(" " + text, add_special_tokens=False).ids if text else []
        b = model.encode(text) if text else []
        if not b"".join(spelled[0][k] for k in a) == b"".join(spelled[1][k] for k in b) == (f" {text}".encode() if text else b""):
            a = b = []
        ends = [[0, *accumulate(len(s[k]) for k in ids)] for s, ids in zip(spelled, (a, b))]
        links = [(x, y) for i, x in enumerate(a) for j, y in enumerate(b)
                 if max(ends[0][i], ends[1][j]) < min(ends[0][i + 1], ends[1][j + 1])]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        inside = lambda ids, e, lo, hi: ",".join(str(k) for k, end in zip(ids, e[1:]) if lo < end <= hi)
        groups = ";".join(f"{inside(a, ends[0], lo, hi)}|{inside(b, ends[1], lo, hi)}" for lo, hi in zip(cuts, cuts[1:]))
        rows.append((len(a), len(b), len(cuts) - 1, links, groups))
        corpus.update(links)
    most = Counter()
    for (_, second), n in corpus.items():
        most[second] = max(most[second], n)
    return [(n_a, n_b, n, len(links), sum(corpus[x] == most[x[1]] for x in links), sum(corpus[x] for x in links), groups)
            for n_a, n_b, n, links, groups in rows]


def test_alignment_equals_all_pairs(spark, model):
    made = [None, "", "one two three", "one two three", "wörld 12", *texts(3, 120)]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(made)], "doc_id long, text string, block int")
    found = count_links(align_tokens(docs.repartition(5), tokenizer_file(), piece_file())).orderBy("doc_id").collect()
    got = [(r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) for r in found]
    assert got == brute_alignment(made, model)


def test_alignment_of_odd_rows(spark):
    docs = spark.createDataFrame([(None, "some text"), (7, "some text"), (7, "some text")], "doc_id long, text string")
    found = count_links(align_tokens(docs, tokenizer_file(), piece_file()).withColumn("copy", F.lit("kept"))).collect()
    assert len(found) == 3 and len({(r.n_a, r.count_sum, r.groups, r.copy) for r in found}) == 1
    assert count_links(align_tokens(docs.where("false"), tokenizer_file(), piece_file())).count() == 0
