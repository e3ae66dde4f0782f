"""Clustering and value-model jobs over the catalog built from folder ``base``.

Fitted state (scaler statistics, k-means centres, the forest) is saved under
the job's output folder and loaded back for scoring, so a rerun or another
job reuses exactly the same models.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import models as M
from marquee.operators import reports as R
from marquee.operators import topics as T
from marquee.operators.forest import Forest
from marquee.plans.build import catalog
from marquee.plans.store import finished, output_path, stage
from marquee.plans.themes import lexicon, tagged

Z_CLUSTER = [f"z_{c}" for c in M.CLUSTER_FEATURES]
Z_ENGAGE = [f"z_{c}" for c in M.ENGAGE_VIS_FEATURES]
ELBOW_KS = range(2, 11)
CONTENT_K = 5
ENGAGE_K = 4
THEME_FOREST_DEPTH = 10


def _cat_tagged(spark, base):
    return catalog(spark, base).join(tagged(spark, base).drop("overview_lower"), "title_id")


def _fitted(spark, path, fit) -> None:
    """Run ``fit``, which saves a model under ``path``, unless an earlier run finished doing so."""
    if not finished(spark, f"{path}_saved"):
        fit()
        _save_json(spark, f"{path}_saved", path)


def _save_json(spark, path, obj):
    spark.createDataFrame([(json.dumps(obj),)], "doc string").coalesce(1).write.mode("overwrite").text(path)


def _load_json(spark, path):
    return json.loads(spark.read.text(path).first()[0])


# -- scaling and clustering ------------------------------------------------------------

def _scaler(spark, base, name, df, features):
    path = output_path(spark, base, f"models/{name}_scaler")
    if not finished(spark, path):
        _save_json(spark, path, M.scaler_stats(df, features))
    return _load_json(spark, path)


def scaled(spark: SparkSession, base: str) -> DataFrame:
    """z-scores of the five clustering features, written once per state of the input."""
    def build():
        df = _cat_tagged(spark, base)
        st = _scaler(spark, base, "content", df, M.CLUSTER_FEATURES)
        return M.standardize(df, M.CLUSTER_FEATURES, st).select("title_id", *Z_CLUSTER)
    return stage(spark, base, "scaled", build)


def standardize_features(spark: SparkSession, base: str) -> DataFrame:
    """Z-scores of popularity, rating, votes, value and theme diversity per title."""
    return scaled(spark, base)


def _engage_scaled(spark, base):
    def build():
        df = catalog(spark, base)
        st = _scaler(spark, base, "engage_vis", df, M.ENGAGE_VIS_FEATURES)
        return M.standardize(df, M.ENGAGE_VIS_FEATURES, st).select("title_id", *Z_ENGAGE)
    return stage(spark, base, "engage_scaled", build)


def _kmeans(spark, base, name, df, cols, k, axis):
    """Fit k-means centres once, save them, and return them as saved."""
    path = output_path(spark, base, f"models/{name}_kmeans")
    if not finished(spark, path):
        _save_json(spark, path, M.fit_kmeans(df, cols, k, axis).tolist())
    return np.array(_load_json(spark, path))


def content_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Five k-means clusters on the scaled features, numbered by ascending value centre."""
    def build():
        z = scaled(spark, base)
        centres = _kmeans(spark, base, "content", z, Z_CLUSTER, CONTENT_K, Z_CLUSTER.index(
            "z_business_value_score"))
        return M.assign_clusters(z, centres, Z_CLUSTER, "kmeans_cluster").select("title_id", "kmeans_cluster")
    return stage(spark, base, "content_clusters", build)


def engagement_visibility_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Four k-means clusters on scaled engagement and visibility, numbered by engagement centre."""
    def build():
        z = _engage_scaled(spark, base)
        centres = _kmeans(spark, base, "engage_vis", z, Z_ENGAGE, ENGAGE_K, 0)
        return M.assign_clusters(z, centres, Z_ENGAGE, "engage_vis_cluster").select(
            "title_id", "engage_vis_cluster")
    return stage(spark, base, "engage_clusters", build)


def kmeans_elbow(spark: SparkSession, base: str) -> DataFrame:
    """K-means inertia for k = 2..10 on the scaled clustering features."""
    z = scaled(spark, base)
    rows = [(k, inertia) for k, (_, inertia) in M.fit_kmeans_many(z, Z_CLUSTER, ELBOW_KS).items()]
    return spark.createDataFrame(rows, "k int, inertia double")


def cluster_centroids(spark: SparkSession, base: str) -> DataFrame:
    """Centres of the five content clusters in scaled units, with member counts."""
    j = scaled(spark, base).join(content_clusters(spark, base), "title_id")
    return M.centroids(j, Z_CLUSTER, "kmeans_cluster").select("kmeans_cluster", "titles", *Z_CLUSTER)


def pca_projection(spark: SparkSession, base: str) -> DataFrame:
    """Titles and cluster centres on the first two principal components of the scaled features."""
    z = scaled(spark, base)
    mean, axes, _ = M.principal_axes(z, Z_CLUSTER)
    titles = M.project(z, Z_CLUSTER, mean, axes).select(
        F.lit("title").alias("kind"), F.col("title_id").alias("item"), "pc1", "pc2")
    cents = M.project(cluster_centroids(spark, base), Z_CLUSTER, mean, axes).select(
        F.lit("centre").alias("kind"), F.col("kmeans_cluster").cast("string").alias("item"), "pc1", "pc2")
    return titles.unionByName(cents)


def clustered(spark: SparkSession, base: str) -> DataFrame:
    """The clustered catalog: catalog, theme flags, both cluster numbers and the performance label."""
    def build():
        cat = R.performance_label(_cat_tagged(spark, base))
        return cat.join(content_clusters(spark, base), "title_id").join(
            engagement_visibility_clusters(spark, base), "title_id")
    return stage(spark, base, "clustered", build)


def cluster_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Whole clustering job: themes, scaling, both clusterings and labels, with saved models."""
    return clustered(spark, base).select("title_id", "topic_diversity_score", "kmeans_cluster", "cluster_label",
                                         "engage_vis_cluster")


def top_topics_per_cluster(spark: SparkSession, base: str) -> DataFrame:
    """The five most prevalent themes in each content cluster."""
    j = tagged(spark, base).join(content_clusters(spark, base), "title_id")
    return T.top_topics_per_group(j, "kmeans_cluster", lexicon(spark, base))


def _r3(c):
    return F.round(F.avg(c), 3)


def cluster_profile(spark: SparkSession, base: str) -> DataFrame:
    """Size and unscaled feature means of each content and engagement-visibility cluster."""
    df = clustered(spark, base)
    content = df.groupBy(F.col("kmeans_cluster").alias("cluster")).agg(
        F.count(F.lit(1)).alias("titles"), *[_r3(c).alias(f"mean_{c}") for c in M.CLUSTER_FEATURES],
        F.lit(None).cast("double").alias("mean_engagement_score"),
        F.lit(None).cast("double").alias("mean_visibility_score")).withColumn("clustering", F.lit("content"))
    ev = df.groupBy(F.col("engage_vis_cluster").alias("cluster")).agg(
        F.count(F.lit(1)).alias("titles"),
        *[F.lit(None).cast("double").alias(f"mean_{c}") for c in M.CLUSTER_FEATURES],
        _r3("engagement_score").alias("mean_engagement_score"),
        _r3("visibility_score").alias("mean_visibility_score")).withColumn("clustering", F.lit("engage_vis"))
    cols = ["clustering", "cluster", "titles", *[f"mean_{c}" for c in M.CLUSTER_FEATURES],
            "mean_engagement_score", "mean_visibility_score"]
    return content.select(*cols).unionByName(ev.select(*cols))


# -- value models --------------------------------------------------------------------

def features(spark: SparkSession, base: str) -> DataFrame:
    """Regression feature table, written once per state of the input."""
    return stage(spark, base, "features", lambda: M.regression_features(_cat_tagged(spark, base)))


def regression_features(spark: SparkSession, base: str) -> DataFrame:
    """Nine numeric features and the business-value label per title."""
    return features(spark, base)


def split(spark: SparkSession, base: str) -> DataFrame:
    return stage(spark, base, "split", lambda: M.split_flags(features(spark, base).select("title_id")))


def train_test_split(spark: SparkSession, base: str) -> DataFrame:
    """Seeded, disjoint 80/20 split of the feature rows."""
    return split(spark, base)


def _train_test(spark, base):
    f = features(spark, base).join(split(spark, base), "title_id")
    return f.where(~F.col("is_test")), f.where(F.col("is_test"))


def linear_value_model(spark: SparkSession, base: str) -> DataFrame:
    """Least-squares predictions of business value for the test titles."""
    train, test = _train_test(spark, base)
    b0, beta = M.fit_least_squares(train, M.REGRESSION_FEATURES)
    return test.select("title_id", F.col("label").alias("actual"),
                       M.linear_prediction(M.REGRESSION_FEATURES, b0, beta).alias("predicted_linear"))


def forest_model(spark: SparkSession, base: str) -> Forest:
    """The fitted forest, trained once and saved; every caller gets the reloaded model."""
    path = output_path(spark, base, "models/forest")
    _fitted(spark, path, lambda: M.fit_forest(_train_test(spark, base)[0], M.REGRESSION_FEATURES, path))
    return Forest(spark, path)


def forest_value_model(spark: SparkSession, base: str) -> DataFrame:
    """Random-forest predictions of business value for the test titles."""
    _, test = _train_test(spark, base)
    pred = M.forest_prediction(test, forest_model(spark, base), M.REGRESSION_FEATURES, "predicted_forest")
    return pred.select("title_id", F.col("label").alias("actual"), "predicted_forest")


def actual_vs_predicted(spark: SparkSession, base: str) -> DataFrame:
    """Actual value beside the linear and forest predictions for every test title."""
    def build():
        lin = linear_value_model(spark, base)
        rf = forest_value_model(spark, base).drop("actual")
        return lin.join(rf, "title_id").select("title_id", "actual", "predicted_linear", "predicted_forest")
    return stage(spark, base, "actual_vs_predicted", build)


def regression_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Test MSE, RMSE and R² of the linear and forest models."""
    return M.regression_metrics(actual_vs_predicted(spark, base), "actual",
                                {"linear": "predicted_linear", "forest": "predicted_forest"})


def feature_importance(spark: SparkSession, base: str) -> DataFrame:
    """Impurity importance of each feature in the forest, largest first."""
    rows = M.importance_table(forest_model(spark, base), M.REGRESSION_FEATURES)
    return spark.createDataFrame(rows, "rank int, feature string, importance double")


def residual_distribution(spark: SparkSession, base: str) -> DataFrame:
    """30-bin histogram of forest residuals on the test titles."""
    res = actual_vs_predicted(spark, base).select((F.col("actual") - F.col("predicted_forest")).alias("residual"))
    return R.histograms(res, ["residual"], 30).drop("metric")


def predict_value(spark: SparkSession, base: str) -> DataFrame:
    """Predicted business value of every catalog title from the saved forest."""
    def build():
        pred = M.forest_prediction(features(spark, base), forest_model(spark, base), M.REGRESSION_FEATURES,
                                   "predicted_business_value")
        return pred.select("title_id", "predicted_business_value")
    return stage(spark, base, "predictions", build)


def value_model_training(spark: SparkSession, base: str) -> DataFrame:
    """Whole modelling job: features, split, both models, metrics, importances and predictions."""
    predict_value(spark, base)
    feature_importance(spark, base).write.mode("overwrite").parquet(
        output_path(spark, base, "feature_importance"))
    return regression_metrics(spark, base)


def theme_value_model(spark: SparkSession, base: str) -> DataFrame:
    """Business value modelled with the theme flags as further features, for every catalog title.

    Returns each title's split, label and both predictions.  Test metrics, the
    ten largest importances and the forest's predictions beside the catalog are
    written to the job's output folder.
    """
    themes = [T.topic_column(t) for t in lexicon(spark, base).names]
    columns = [*M.REGRESSION_FEATURES, *themes]
    flags = tagged(spark, base).select("title_id", *[F.col(c).cast("double").alias(c) for c in themes])

    def build():
        rows = features(spark, base).join(flags, "title_id").join(split(spark, base), "title_id")
        train = rows.where(~F.col("is_test"))
        intercept, beta = M.fit_least_squares(train, columns)
        forest = M.fit_forest(train, columns, output_path(spark, base, "theme_model/forest"), depth=THEME_FOREST_DEPTH)
        spark.createDataFrame(M.importance_table(forest, columns)[:10], "rank int, feature string, importance double") \
            .write.mode("overwrite").parquet(output_path(spark, base, "theme_model/importances"))
        rows = rows.withColumn("predicted_linear", M.linear_prediction(columns, intercept, beta))
        return M.forest_prediction(rows, forest, columns, "predicted_forest").select(
            "title_id", "is_test", "label", "predicted_linear", "predicted_forest")

    out = stage(spark, base, "theme_value_model", build)
    M.regression_metrics(out.where("is_test"), "label", {"linear": "predicted_linear", "forest": "predicted_forest"}) \
        .write.mode("overwrite").parquet(output_path(spark, base, "theme_model/metrics"))
    catalog(spark, base).join(out.select("title_id", "predicted_forest"), "title_id") \
        .write.mode("overwrite").parquet(output_path(spark, base, "theme_model/catalog"))
    return out
