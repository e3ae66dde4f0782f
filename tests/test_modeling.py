"""Clusters, models and reruns on the odd tables and on small inputs that the tests build."""

import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marquee.operators import models as M
from marquee.operators.cleaning import clean_listing_source
from marquee.plans import build, modeling, refresh, reports, store


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def plus_plus_inertia(points, k, restarts=10, seed=42):
    """The lowest inertia of k-means++ restarts, settled in NumPy."""
    rng = np.random.default_rng(seed)
    return min(M._settle(points, M._spread_start(points, k, rng))[0] for _ in range(restarts))


def test_every_elbow_point_is_near_the_best_restart(spark, odd):
    points = np.array(modeling.scaled(spark, odd).select(*modeling.Z_CLUSTER).collect(), float)
    rows = {r.k: r.inertia for r in modeling.kmeans_elbow(spark, odd).collect()}
    assert sorted(rows) == list(range(2, 11))
    for k, inertia in rows.items():
        assert 0 <= inertia <= 1.01 * plus_plus_inertia(points, k, seed=7), k


@pytest.mark.parametrize(("job", "column", "scaled", "features", "k"), [
    (modeling.content_clusters, "kmeans_cluster", modeling.scaled, modeling.Z_CLUSTER, 5),
    (modeling.engagement_visibility_clusters, "engage_vis_cluster", modeling._engage_scaled, modeling.Z_ENGAGE, 4)])
def test_clusters_are_a_fixed_point_near_the_best_restart(spark, odd, job, column, scaled, features, k):
    rows = scaled(spark, odd).join(job(spark, odd), "title_id").select(column, *features).collect()
    cluster, points = np.array([r[0] for r in rows]), np.array([r[1:] for r in rows], float)
    assert set(cluster) == set(range(k))
    centres = np.array([points[cluster == c].mean(axis=0) for c in range(k)])
    gaps = ((points[:, None] - centres) ** 2).sum(axis=2)
    own = gaps[np.arange(len(points)), cluster]
    assert (own <= gaps.min(axis=1) + 1e-9).all()
    assert own.sum() <= 1.01 * plus_plus_inertia(points, k, seed=8)


def test_scaled_features_and_projection(spark, odd):
    z = np.array(modeling.standardize_features(spark, odd).select(*modeling.Z_CLUSTER).collect(), float)
    assert np.allclose(z.mean(axis=0), 0, atol=1e-9) and np.isfinite(z).all()
    rows = modeling.pca_projection(spark, odd).collect()
    titles = np.array([(r.pc1, r.pc2) for r in rows if r.kind == "title"])
    assert sum(r.kind == "centre" for r in rows) == 5
    top = np.sort(np.linalg.eigvalsh(np.cov(z.T, bias=True)))[::-1][:2]
    assert np.allclose(titles.var(axis=0), top)
    sizes = modeling.cluster_centroids(spark, odd)
    assert sizes.agg(F.sum("titles")).first()[0] == len(z)


def test_cluster_reports_cover_the_catalog(spark, odd):
    titles = build.catalog(spark, odd).count()
    profile = modeling.cluster_profile(spark, odd)
    assert profile.count() == 9
    assert modeling.cluster_catalog(spark, odd).count() == titles
    top = modeling.top_topics_per_cluster(spark, odd)
    assert top.groupBy("kmeans_cluster").count().agg(F.max("count")).first()[0] <= 5


def test_value_models(spark, odd):
    features, split = modeling.regression_features(spark, odd), modeling.train_test_split(spark, odd)
    assert split.select("title_id").distinct().count() == features.count() == split.count()
    share = split.where("is_test").count() / split.count()
    assert abs(share - 0.2) <= 0.05
    metrics = {r.model: r for r in modeling.value_model_training(spark, odd).collect()}
    assert metrics["linear"].r2 >= 0.9 and metrics["forest"].r2 >= 0.9
    importance = modeling.feature_importance(spark, odd).collect()
    assert sum(r.importance for r in importance) == pytest.approx(1)
    assert [r.importance for r in importance] == sorted((r.importance for r in importance), reverse=True)
    pairs = modeling.actual_vs_predicted(spark, odd)
    assert modeling.residual_distribution(spark, odd).agg(F.sum("count")).first()[0] == pairs.count()
    again = M.forest_prediction(features, modeling.forest_model(spark, odd), M.REGRESSION_FEATURES, "again")
    both = again.join(modeling.predict_value(spark, odd), "title_id")
    assert both.where(F.abs(F.col("again") - F.col("predicted_business_value")) > 1e-9).count() == 0
    assert both.count() == build.catalog(spark, odd).count()


def test_nan_runtime_becomes_null(spark, odd):
    raw = build.raw_listing(spark, odd).withColumn("runtime", F.lit(float("nan")))
    assert clean_listing_source(raw).where("runtime is not null").count() == 0


def _land(source, target, share):
    """Land the first ``share`` of the pages and details in ``source`` as a table folder of its own."""
    os.makedirs(target, exist_ok=True)
    for name in store.SCHEMAS:
        table = pq.read_table(os.path.join(source, f"{name}.parquet"))
        rows = int(share * len(table)) if name in ("listing_pages", "title_details") else len(table)
        pq.write_table(table.slice(0, rows), os.path.join(target, f"{name}.parquet"))
    return target


def test_new_input_reaches_every_stage(spark, odd, scratch):
    base = _land(odd, os.path.join(scratch, "landed"), 0.3)
    jobs = (build.ingest_listing_feed, build.upsert_title_details, build.clean_listing_source)
    before = [job(spark, base).count() for job in jobs]
    _land(odd, base, 1)
    for job, rows in zip(jobs, before, strict=True):
        now, whole = (job(spark, b).select("content_type", "id") for b in (base, odd))
        assert now.count() > rows
        assert now.exceptAll(whole).count() == whole.exceptAll(now).count() == 0


def test_refresh_resumes_in_its_folder(spark, odd, scratch):
    run = os.path.join(scratch, "run")
    with store.stages_in(odd, run):
        build.catalog(spark, odd)  # a run that stopped here
    written = os.path.getmtime(os.path.join(run, "catalog", "_SUCCESS"))
    rows = {r.stage: r.rows for r in refresh.end_to_end_refresh(spark, odd, run).collect()}
    assert os.path.getmtime(os.path.join(run, "catalog", "_SUCCESS")) == written
    assert rows["catalog"] == rows["serving"] == rows["clustered"] == rows["predictions"]
    for name in ("raw_listing", "raw_show", "catalog", "serving", "clustered", "predictions"):
        assert spark.read.parquet(os.path.join(run, name)).count() == rows[name]
    assert rows["reports"] == reports.sql_insight_reports(spark, odd).agg(F.sum("rows")).first()[0]
