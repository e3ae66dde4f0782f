"""Histograms, correlations, ranks and positions on small built inputs."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marquee.operators import catalog as C
from marquee.operators import reports as R
from marquee.operators.ranking import global_positions
from marquee.operators.stats import QuantileSpec, exact_quantiles


def test_histogram_example(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (2.0,), (10.0,), (None,)], "v double")
    got = [r["count"] for r in R.histograms(df, ["v"], bins=5).orderBy("bin").collect()]
    assert got == [2, 1, 0, 0, 1]


def test_histogram_constant_column(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    rows = R.histograms(df, ["v"], bins=2).orderBy("bin").collect()
    assert rows[0]["bin_start"] == 2.5 and rows[-1]["bin_end"] == 3.5
    assert sum(r["count"] for r in rows) == 2


def test_correlation_against_numpy(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=50)
    y = 2 * x + rng.normal(size=50)
    rows = [(float(a), float(b), 1.0) for a, b in zip(x, y)] + [(None, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = {(r["measure_a"], r["measure_b"]): r["correlation"] for r in R.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert got[("a", "b")] == pytest.approx(np.corrcoef(x, y)[0, 1])
    assert got[("a", "b")] == got[("b", "a")]
    assert got[("a", "a")] == 1.0
    assert got[("a", "c")] is None and got[("c", "c")] is None


def test_exact_quantiles_equal_numpy(spark):
    rng = np.random.default_rng(3)
    vals = [float(v) for v in rng.integers(0, 40, size=3000)] + [7.0] * 1500 + [None] * 10
    df = spark.createDataFrame([(v, "a" if i % 3 else "b") for i, v in enumerate(vals)] + [(None, None)],
                               "v double, g string")
    specs = [QuantileSpec(f"q{p}", "v", p) for p in (0.0, 0.25, 0.5, 0.9, 1.0)]
    for accuracy in (100_000, 20):  # the coarse sketch needs wider brackets
        got = exact_quantiles(df, specs, by="g", accuracy=accuracy)
        for g in ("a", "b"):
            arr = np.array([v for i, v in enumerate(vals) if v is not None and (("a" if i % 3 else "b") == g)])
            for s in specs:
                assert got[g][s.name] == pytest.approx(np.quantile(arr, s.prob))
        assert set(got[None].values()) == {None}


def test_histogram_bins_follow_their_edges(spark):
    edges = [(i * 0.1) for i in range(31)]
    df = spark.createDataFrame([(float(v),) for v in edges] + [(None,)], "m double")
    rows = R.histograms(df, ["m"]).orderBy("bin").collect()
    width = (edges[-1] - edges[0]) / 30
    for r in rows:
        low, high = edges[0] + (r.bin - 1) * width, edges[0] + r.bin * width
        assert r["count"] == sum(low <= v < high or (r.bin == 30 and v >= high) for v in edges), r
    assert sum(r["count"] for r in rows) == 31

def test_global_positions_equal_row_number(spark):
    df = spark.range(0, 500).select((F.col("id") % 37).alias("v"), F.col("id").cast("string").alias("k"),
                                    (F.col("id") % 3).alias("g")).repartition(7)
    got = global_positions(df, [F.col("v").desc(), F.col("k")], "pos", partition="g")
    w = Window.partitionBy("g").orderBy(F.col("v").desc(), F.col("k"))
    exp = df.withColumn("pos", F.row_number().over(w).cast("bigint"))
    assert got.select("k", "pos").exceptAll(exp.select("k", "pos")).count() == 0
    assert got.count() == 500


def test_sample_points_stable_under_repartition(spark):
    df = spark.range(0, 300).select(F.col("id").cast("string").alias("title_id"),
                                    F.col("id").cast("double").alias("popularity"),
                                    F.col("id").cast("double").alias("business_value_score"))
    a = {r["title_id"] for r in R.sample_points(df, n=40).collect()}
    b = {r["title_id"] for r in R.sample_points(df.repartition(11), n=40).collect()}
    assert a == b and len(a) == 40
    assert R.sample_points(df, n=None).count() == 300


def test_filter_catalog_facets(spark):
    df = spark.createDataFrame([("a", "tv", "English", 2015, "listing"), ("b", "tv", "Korean", None, "show"),
                                ("c", "movie", "English", 2020, "listing"), ("d", "tv", None, 2012, "listing")],
                               "title_id string, content_type string, original_language string, release_year int, "
                               "source string")
    got = R.filter_catalog(df, "tv", "All", ["English", "Korean"], (2010, 2026))
    assert sorted(r["title_id"] for r in got.collect()) == ["a"]
    assert R.filter_catalog(df, [], None, "All", None).count() == 4


def test_reports_of_a_small_catalog(spark):
    """Made-up titles, with results worked out by hand."""
    columns = ("content_type string, marketing_segment string, genre_names string, visibility_score double, engagement_score double, "
               "audience_reception_score double, business_value_score double, hidden_gem int, tentpole_content int")
    rows = [("movie", "A", "Drama, Crime", 10.0, 20.0, 30.0, 40.0, 1, 0), ("movie", "B", "Drama", 20.0, 40.0, None, 50.005, 0, 0),
            ("movie", None, "", 60.0, 0.0, 60.0, 0.0, 0, 1), ("tv", "A", None, 1.0, 1.0, 1.0, None, 0, 0)]
    cat = spark.createDataFrame(rows, columns)
    types = {r[0]: tuple(r)[1:] for r in R.content_type_overview(cat).collect()}
    assert types["movie"] == (3, 30.0, 20.0, 45.0, pytest.approx(30.0, abs=0.01), 33.33, 33.33)
    assert types["tv"] == (1, 1.0, 1.0, 1.0, None, 0.0, 0.0)
    segments = {r[0]: tuple(r)[1:] for r in R.segment_performance(cat).collect()}
    assert set(segments) == {"A", "B"} and segments["A"] == (2, 5.5, 10.5, 15.5, 40.0)
    genres = {r[0]: tuple(r)[1:] for r in R.genre_potential(cat, min_titles=2).collect()}
    assert genres == {"Drama": (2, 15.0, 30.0, 30.0, pytest.approx(45.0, abs=0.01))}


def test_sparse_columns_are_dropped_above_the_limit(spark):
    cat = spark.range(100).select(
        F.when(F.col("id") < 8, 1).alias("at_limit"), F.when(F.col("id") < 7, 1).alias("above"),
        F.when(F.col("id") < 1, 1).alias("title"), F.when(F.col("id") < 5, 90.0).alias("runtime"),
        F.when(F.col("id") > 97, 400.0).when(F.col("id") > 90, 30.0).otherwise(float("nan")).alias("average_runtime"))
    cat = cat.withColumn("runtime_final", C.runtime_final(cat))
    shares = {r.column_name: (r.null_share, r.dropped) for r in C.null_shares(cat).collect()}
    assert shares == {"at_limit": (0.92, False), "above": (0.93, True), "title": (0.99, False), "runtime": (0.95, True),
                      "average_runtime": (0.91, False), "runtime_final": (pytest.approx(0.88), False)}


def test_numbered_rows_are_not_moved_again(spark):
    """Positions within groups are added where the sorted rows already are."""
    ranked = global_positions(spark.range(100).withColumn("g", F.col("id") % 2), [F.col("id")], "pos", partition="g")
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
