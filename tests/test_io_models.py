"""CSV round trip, value-model maths and the seeded split."""

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.operators import models as M
from marquee.sources.csv_io import read_csv, write_csv


def test_csv_round_trip_keeps_every_value(spark, scratch):
    # Made-up text values for the test, including awkward characters.
    rows = [("a", 'He said "hi", then left', 1.5, datetime.date(2020, 1, 2)),
            ("b", "line one\nline two\r\nthree", None, None),
            ("c", "  padded  ", 0.1 + 0.2, datetime.date(1999, 12, 31)),
            ("d", "﻿starts with a byte-order mark", -0.0, None),
            ("e", "", 1e-300, None),
            ("f", None, 2.0, None),
            ("g", "niño, Ωmega", float("inf"), None)]
    schema = "k string, text string, x double, d date"
    df = spark.createDataFrame(rows, schema)
    write_csv(df, f"{scratch}/csv")
    back = read_csv(spark, f"{scratch}/csv", df.schema)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_least_squares_against_numpy(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(200, 3))
    x[:, 2] = 2 * x[:, 0] - x[:, 1]
    y = 3 + x @ np.array([1.0, -2.0, 0.5]) + rng.normal(scale=0.1, size=200)
    df = spark.createDataFrame([tuple(map(float, r)) + (float(t),) for r, t in zip(x, y)], "a double, b double, c double, label double")
    b0, beta = M.fit_least_squares(df, ["a", "b", "c"])
    xc = np.column_stack([np.ones(200), x])
    ref = np.linalg.lstsq(xc, y, rcond=None)[0]
    pred = b0 + x @ beta
    assert np.allclose(pred, xc @ ref, rtol=1e-6, atol=1e-6)


def test_split_is_exact_and_stable(spark):
    df = spark.range(0, 1234).select(F.concat(F.lit("id"), F.col("id").cast("string")).alias("title_id"))
    a = M.split_flags(df)
    b = M.split_flags(df.repartition(5))
    assert a.where("is_test").count() == round(0.2 * 1234)
    assert a.exceptAll(b).count() == 0
    tiny = M.split_flags(spark.createDataFrame([("x",), ("y",)], "title_id string"))
    assert sorted(r["is_test"] for r in tiny.collect()) == [False, True]


def test_standardize_population_sd(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (None, 5.0), (5.0, 5.0)], "a double, b double")
    st = M.scaler_stats(df, ["a", "b"])
    z = M.standardize(df, ["a", "b"], st).collect()
    za = np.array([r["z_a"] for r in z])
    assert za.mean() == pytest.approx(0.0, abs=1e-12)
    assert za.std() == pytest.approx(1.0)
    assert {r["z_b"] for r in z} == {0.0}


def test_kmeans_recovers_planted_clusters(spark):
    rng = np.random.default_rng(5)
    centres = np.array([[0, 0], [10, 10], [0, 10]])
    pts = np.vstack([c + rng.normal(scale=0.5, size=(40, 2)) for c in centres])
    df = spark.createDataFrame([(float(a), float(b), i // 40) for i, (a, b) in enumerate(pts)], "x double, y double, truth int")
    out = M.assign_clusters(df, M.fit_kmeans(df, ["x", "y"], 3), ["x", "y"], "c")
    pairs = out.groupBy("truth").agg(F.count_distinct("c").alias("n")).collect()
    assert all(r["n"] == 1 for r in pairs)
    assert out.select("c").distinct().count() == 3


def test_kmeans_starts_also_from_the_highest_values(spark):
    x = F.when(F.col("id") < 4800, F.col("id") / 4800).when(F.col("id") < 4900, 100.0).otherwise(200.0)
    df = spark.range(5000).select("id", x.alias("x"))
    assert M.fit_kmeans_many(df, ["x"], [3], sample_rows=1000)[3][1] < 500
