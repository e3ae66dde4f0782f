"""Near-duplicate groups, components and repeated strings against brute force."""

import random

import numpy as np
import pyarrow as pa
import pytest

from marquee.llm import near_duplicates as N
from marquee.llm import repeated_text as R
from marquee.llm.components import components
from marquee.llm.shingles import shingle_set


def groups(links, nodes):
    up = {n: n for n in nodes}

    def top(n):
        while up[n] != n:
            n = up[n]
        return n

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        up[b] = a
    return {n: top(n) for n in nodes}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40, 60)] + [(7, x) for x in range(8, 15)] + [(3, 3), (2, 9), (9, 2)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == groups(links[:-3] + links[-2:], {x for a, b in links if a != b for x in (a, b)})


def test_near_duplicates_equal_all_pairs(spark):
    pick = random.Random(2)
    words = [f"w{i}" for i in range(4000)]
    texts = [None, "", "two words", "Two  WORDS", "É x", "é x"]  # only A-Z lose their case
    for size in (30, 80, 300):
        base = pick.choices(words, k=size)
        for edits in (0, 0, 1, 2, size // 12, size // 5):
            text = list(base)
            for _ in range(edits):
                text[pick.randrange(size)] = pick.choice(words)
            texts.append(" ".join(text))
    docs = spark.createDataFrame([(i, t, "q") for i, t in enumerate(texts)], "doc_id long, text string, shingles string")
    got = {r.doc_id: r for r in N.near_duplicates(docs, words=3, percent=85).collect()}
    sets = [shingle_set(t, 3) for t in texts]
    links = [(i, j) for i in range(len(sets)) for j in range(i) if len(sets[i]) and len(sets[j])
             and 100 * len(np.intersect1d(sets[i], sets[j])) >= 85 * len(np.union1d(sets[i], sets[j]))]
    expected = groups(links, range(len(texts)))
    assert {i: r.component_id for i, r in got.items()} == expected
    assert all(r.n_shingles == len(sets[i]) and r.kept == (expected[i] == i) for i, r in got.items())
    assert N.near_duplicates(docs.where("false")).count() == 0


class Rows:
    """Stands in for a table, to call the function that a task would run over its batches."""

    def select(self, *columns):
        return self

    def mapInArrow(self, function, schema):
        return function


@pytest.mark.parametrize("step", [N._signatures, N._shingle_sets])
def test_large_batches_are_worked_on_in_small_parts(step):
    texts = [f"text number {i} of many" for i in range(2 * N.PART_ROWS + 7)]
    batch = pa.record_batch({"doc_id": pa.array(range(len(texts)), pa.int64()), "text": texts})
    got = list(step(Rows(), 3)(iter([batch, batch.slice(0, 0)])))
    assert max(b.num_rows for b in got) == N.PART_ROWS
    assert [i for b in got for i in b.column(0).to_pylist()] == list(range(len(texts)))


def test_large_families_of_edited_copies_equal_all_pairs(spark):
    pick = random.Random(5)
    words = [f"w{i}" for i in range(4000)]
    texts = []
    for edits in (3, 4):
        base = pick.choices(words, k=300)
        for _ in range(400):
            text = list(base)
            for at in pick.sample(range(300), edits):
                text[at] = pick.choice(words)
            texts.append(" ".join(text))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in N.near_duplicates(docs, words=5, percent=85).collect()}
    sets = [set(shingle_set(t, 5).tolist()) for t in texts]
    links = [(i, j) for i, x in enumerate(sets) for j, y in enumerate(sets[:i])
             if 100 * (both := len(x & y)) >= 85 * (len(x) + len(y) - both)]
    assert got == groups(links, range(len(texts)))


def removed(texts, size):
    seen, spans = set(), []
    for text in texts:
        hit = np.zeros(len(text), bool)
        for k in range(len(text) - size + 1):
            if text[k:k + size] in seen:
                hit[k:k + size] = True
            seen.add(text[k:k + size])
        spans.append(hit)
    return spans


@pytest.mark.parametrize("seed", range(2))
def test_repeats_equal_brute_force(spark, seed):
    pick = random.Random(seed)
    parts = ["".join(pick.choices("ab é\0", k=pick.choice((20, 99, 100, 101, 250)))) for _ in range(8)] + ["z" * 130, "ab" * 70]
    texts = [None, "", "x" * 99] + ["".join(pick.choices(parts, k=pick.randint(1, 5))) for _ in range(25)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, start int")
    data = [(t or "").encode() for t in texts]
    got = {r.doc_id: r for r in R.remove_repeats(docs).collect()}
    for i, hit in enumerate(removed(data, 100)):
        covered = np.zeros(len(data[i]), bool)
        for s in got[i].spans:
            assert not covered[max(0, s.start - 1):s.end].any()  # in order and apart
            covered[s.start:s.end] = True
        assert (covered == hit).all(), i
        assert bytes(got[i].kept) == np.frombuffer(data[i], np.uint8)[~hit].tobytes()


def test_merge_keeps_order_and_common_prefixes():
    rng, width = np.random.default_rng(4), 12
    fields = {"doc": np.zeros(0, int)}
    runs, every = [], []
    for n in (1, 7, 30, 2, 11):
        rows = rng.integers(97, 99, (n, width)).astype(np.uint8)
        rows = rows[R._order(rows)]
        every += [r.tobytes() for r in rows]
        runs.append(R._Run(R.pack_run(rows, fields), width))
    texts = [[t for t in every[s:s + n]] for s, n in zip((0, 1, 8, 38, 40), (1, 7, 30, 2, 11), strict=True)]
    run, row, shared = R.merge_runs(runs)
    merged = [texts[a][b] for a, b in zip(run, row, strict=True)]
    assert merged == sorted(every)
    for before, text, n in zip(merged, merged[1:], shared[1:], strict=False):
        assert text[:n] == before[:n] and (n == width or text[n] != before[n])
