"""Text, language, runtime, genre and band rules on small inputs."""

import pytest
from pyspark.sql import functions as F
from marquee.functions.text import capitalize_letter_runs, clean_text, strict_date, strip_html, strip_ws
from marquee.operators import catalog as cat
from marquee.operators import reports as R
from marquee.operators import topics as T


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("o")).first()["o"]


def test_html_and_clean_text(spark):
    assert one(spark, strip_html, "<p>One</p><p>Two</p>") == "OneTwo"
    assert one(spark, clean_text, "<p>One</p><p>Two</p>") == "one two"
    assert one(spark, strip_html, " <b>Tom &amp; Jerry</b>\n\n ok ") == "Tom &amp; Jerry ok"
    assert one(spark, strip_html, None) is None
    assert one(spark, clean_text, None) == ""
    assert one(spark, clean_text, "Niño's SELF-discovery!") == "niño s self discovery"


def test_strip_unicode_white_space(spark):
    assert one(spark, strip_ws, "\t\n Title 　") == "Title"


def test_capitalize_letter_runs(spark):
    assert one(spark, capitalize_letter_runs, "old norse") == "Old Norse"
    assert one(spark, capitalize_letter_runs, "serbo-croatian") == "Serbo-Croatian"


def test_strict_dates(spark):
    assert one(spark, strict_date, "2020-13-40") is None
    assert one(spark, strict_date, "2020/01/05") is None
    assert str(one(spark, strict_date, "2020-02-29")) == "2020-02-29"


def test_language_names(spark):
    # A made-up alias table for the test.
    aliases = spark.createDataFrame([("en", "English"), ("uk", "Ukrainian"), ("panjabi", "Punjabi")],
                                    "alias string, language string")
    raw = spark.createDataFrame([(" EN ",), ("uk",), ("cn",), ("panjabi",), ("old norse",), (None,), ("XX",)],
                                "v string")
    got = {r["v"]: r["o"] for r in cat.normalize_language(raw, aliases, "v", "o").collect()}
    assert got == {" EN ": "English", "uk": "Ukrainian", "cn": "Unknown", "panjabi": "Punjabi",
                   "old norse": "Old Norse", None: "Unknown", "XX": "Unknown"}


def test_runtime_rule(spark):
    df = spark.createDataFrame([(1, None, 45.0), (2, 0.0, 45.0), (3, 300.0, None), (4, 301.0, 45.0)],
                               "k int, runtime double, average_runtime double")
    got = {r["k"]: r["runtime_final"] for r in cat.resolve_runtime(df).collect()}
    assert got == {1: 45.0, 2: None, 3: 300.0, 4: None}


def test_genre_splitters(spark):
    df = spark.createDataFrame([("t1", "Sci-Fi & Fantasy, Drama")], "title_id string, genre_names string")
    assert [r["genre"] for r in R.sql_genres(df).collect()] == ["Sci-Fi & Fantasy", "Drama"]
    three = df.select(cat.split_compound_genres(F.col("genre_names")).alias("g")).first()["g"]
    assert three == ["Sci-Fi", "Fantasy", "Drama"]


@pytest.fixture(scope="module")
def lexicon(spark):
    # A made-up two-topic lexicon for the test.
    rows = [("technology", "ai", 1), ("self_discovery", "self-discovery", 2)]
    return T.load_lexicon(spark.createDataFrame(rows, "topic string, keyword string, topic_order int"))


def test_topic_matching(spark, lexicon):
    df = spark.createDataFrame([("a", "No overview available"), ("b", "A tale of self-discovery"), ("c", None)],
                               "title_id string, overview string")
    flags = {r["title_id"]: r for r in T.tag_topics(df, lexicon).collect()}
    assert flags["a"]["topic_technology"] == 1
    assert flags["b"]["topic_self_discovery"] == 1
    assert flags["c"]["topic_diversity_score"] == 0
    detected = {r["title_id"]: r["d"] for r in df.select(
        "title_id", T.detected_topics(clean_text(F.col("overview")), lexicon).alias("d")).collect()}
    assert detected["a"] == ["technology"]
    assert "self_discovery" not in detected["b"]
    assert detected["c"] == ["General / No clear topic"]


def test_topic_overlap_share(spark):
    df = spark.createDataFrame([(["a", "b"], "b, c, d")], "q array<string>, t string")
    assert df.select(T.overlap(F.col("q"), T.topic_set(F.col("t"))).alias("o")).first()["o"] == 0.5


def test_queries_with_equal_themes_are_compared_once(spark):
    queries = spark.createDataFrame([(1, ["a", "b"]), (2, ["b", "a", "a"]), (3, ["e"])], "query_id bigint, detected_topics array<string>")
    titles = spark.createDataFrame([("b, c",), ("b, c",), ("a, b",), ("d",)], "detected_topics_text string")
    found = T.topic_overlap(queries, titles)
    assert sorted(map(tuple, found.collect())) == [(q, t, o, n) for q in (1, 2) for t, o, n in (("a, b", 1.0, 1), ("b, c", 0.5, 2))]
    assert "Aggregate [query_id" not in found._jdf.queryExecution().optimizedPlan().toString()
