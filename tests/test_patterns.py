"""Pattern search and whole-word themes against plain Python, on made-up titles."""

import re

import pytest

from marquee.operators import topics as T
from marquee.operators.patterns import fixed_texts, match_titles

TITLES = ["The Golden Lost Orchard 15", "golden orchard 2", "Golden", "What? (Now)", "a.b", "acb", "1984", "", None, "Line\nbreak", "aaa",
          "aaa", "Ünder Öl", "x+y=z"]
PATTERNS = ["golden.*orchard.*[0-9]+", "[0-9]+", r"what\?.*\(now\)", r"a\.b", "a.b", "line.*break", "go+l?d", "^a{3}$", "a|1", "(x|y)\\+y",
            "ünder", r"\Qx+y\E=z", "zq?", "no match", r"\bnow\b", "[^a-z]+", ".*", None, "aaaa?"]


@pytest.mark.parametrize("pattern, texts", [
    ("golden.*orchard", ["golden", "orchard"]), ("go+l?d", ["go", "d"]), (r"what\?.*[0-9]+", ["what?"]), ("a|b", []),
    ("ab{2}c", ["a", "c"]), (r"\Qa+b\Ec", ["a+bc"]), (r"x\dy", ["x", "y"]), ("[0-9]+", [])])
def test_fixed_texts_are_in_every_match(pattern, texts):
    assert fixed_texts(pattern) == texts


def test_matches_equal_trying_every_title(spark):
    titles = spark.createDataFrame([(str(k), t, 0) for k, t in enumerate(TITLES)], "title_id string, title string, gram int")
    found = match_titles(titles, spark.createDataFrame([(p,) for p in [*PATTERNS, "golden"]], "pattern string"))
    plain = lambda p: re.sub(r"\\Q(.*?)\\E", lambda m: re.escape(m[1]), p)
    expected = {(p, str(k)) for p in [*PATTERNS, "golden"] if p for k, t in enumerate(TITLES)
                if t is not None and re.search(plain(p), t.lower(), re.DOTALL)}
    rows = [(r.pattern, r.title_id) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected


def test_themes_by_whole_words(spark):
    lexicon = T.Lexicon([("war", ["war", ""]), ("tech", ["ai", "sci-fi"]), ("none", [])])
    texts = ["A war-torn land", "wars of AI", "available", "sci-fi!", "ai_x", None, "Ai, war", "éai"]
    cat = spark.createDataFrame([(str(k), t) for k, t in enumerate(texts)], "title_id string, overview string")
    lexicon_flags = T.Lexicon([("war", ["war"]), *lexicon.topics[1:]])
    rows = {r.title_id: (r.word_topics, r.lost_topics, r.topic_diversity_score)
            for r in T.whole_word_topics(cat, T.tag_topics(cat, lexicon_flags), lexicon).collect()}
    assert rows == {"0": (["war"], [], 1), "1": (["tech"], ["war"], 1), "2": ([], ["tech"], 0), "3": (["tech"], [], 1),
                    "4": ([], ["tech"], 0), "5": ([], [], 0), "6": (["tech", "war"], [], 2), "7": ([], ["tech"], 0)}


def test_candidates_are_not_moved_to_fetch_their_titles(spark):
    """A title is tried where its letters meet a pattern's, without a further join by its id."""
    titles = spark.createDataFrame([("1", "Golden"), ("2", "Old gold")], "title_id string, title string")
    found = match_titles(titles, spark.createDataFrame([("gold",)], "pattern string"))
    assert found.count() == 2
    assert not re.search(r"Join Inner, \(title_id", found._jdf.queryExecution().optimizedPlan().toString())
