"""Periodic runs against a search of every lag."""

import random

import numpy as np

from marquee.llm.jobs import run_reports
from marquee.llm.periodic_runs import collapse_runs, find_runs


def every_lag(words):
    found = {}
    for period in range(1, len(words) // 4 + 2):
        start = None
        for k in range(len(words) - period + 1):
            same = k + period < len(words) and words[k] == words[k + period]
            if same and start is None:
                start = k
            if not same and start is not None:
                length = k - start + period
                if length >= max(6, 4 * period):
                    found.setdefault((start, length), period)
                start = None
    return sorted(([s, n, p] for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def repeating(pick):
    words = []
    for _ in range(pick.randint(0, 4)):
        kinds = pick.choice([1, 2, 5, 50])
        stretch = [pick.randint(0, kinds) for _ in range(pick.randint(1, pick.choice([3, 10, 40, 90])))]
        words += (stretch * pick.randint(1, 9))[:pick.randint(1, 400)]
        if pick.random() < 0.3:
            words[pick.randrange(len(words))] = 99
    return words


def test_runs_equal_a_search_of_every_lag():
    pick = random.Random(3)
    for _ in range(1000):
        words = repeating(pick)
        assert find_runs(np.array(words, np.int64)).tolist() == every_lag(words), words


def test_texts_keep_the_first_period_of_each_run(spark):
    pick = random.Random(4)
    made = [None, "", " \t\n", "a a a a a", "x y " * 4, " one  two\nthree ", *(" ".join(map(str, repeating(pick))) for _ in range(60))]
    docs = spark.createDataFrame([(None if k == 4 else k % 50, t, 0) for k, t in enumerate(made)], "doc_id long, text string, runs int")
    expected = []
    for text in made:
        words = (text or "").split()
        runs = every_lag(words)
        dropped = {k for s, n, p in runs for k in range(s + p, s + n)}
        expected.append((runs, " ".join(w for k, w in enumerate(words) if k not in dropped)))
    found = [([[r.start, r.length, r.period] for r in row.runs], row.collapsed) for row in collapse_runs(docs).collect()]
    assert sorted(found) == sorted(expected)


def test_reports_name_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "a b " * 5 + "c " * 9), (2, None), (3, "a b " * 5 + "c " * 10)], "doc_id long, text string")
    rows = {r.doc_id: r for r in run_reports(docs).collect()}
    assert (rows[1].n_runs, rows[1].start, rows[1].length, rows[1].period, rows[1].exponent_milli) == (2, 0, 10, 2, 5000)
    assert (rows[3].start, rows[3].length, rows[3].period) == (0, 10, 2)
    assert (rows[2].n_runs, rows[2].start, rows[2].exponent_milli) == (0, None, None)
    assert rows[2].runs_sha256 == rows[2].collapsed_sha256 and run_reports(docs.where("false")).count() == 0
