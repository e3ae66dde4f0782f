"""A partner's viewing reports joined to the catalog, and what they say about the scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import strip_and_null
from marquee.plans.build import catalog
from marquee.sources.tables import read_table

SCORES = ["visibility_score", "engagement_score", "audience_reception_score", "business_value_score"]


def title_lookup_by_imdb(spark: SparkSession, base: str) -> DataFrame:
    """Every catalog title that carries the external id of a viewing report, one row per report and title."""
    reports = read_table(spark, base, "partner_viewing").select(
        "row_id", strip_and_null("imdb_id").alias("imdb_id"), "watch_hours")
    titles = catalog(spark, base).select("title_id", "imdb_id", "title", "content_type", "release_year",
                                         "business_value_score")
    return reports.join(titles, "imdb_id").select(
        "row_id", "title_id", "imdb_id", "watch_hours", "title", "content_type", "release_year", "business_value_score")


def value_score_validation(spark: SparkSession, base: str) -> DataFrame:
    """Correlation of each marketing score with a title's total watch hours, per content type.

    Reports whose hours are NULL, negative or not finite do not count.
    """
    usable = (F.col("watch_hours") >= 0) & (F.col("watch_hours") < float("inf"))  # NaN sorts above infinity
    hours = title_lookup_by_imdb(spark, base).where(usable).groupBy("title_id").agg(F.sum("watch_hours").alias("hours"))
    scored = hours.join(catalog(spark, base).select("title_id", "content_type", *SCORES), "title_id")
    long = scored.select("content_type", "hours", F.explode(F.array(*[
        F.struct(F.lit(s).alias("score"), F.col(s).alias("value")) for s in SCORES])).alias("s")).select(
        "content_type", "s.score", "s.value", F.when(F.col("s.value").isNotNull(), F.col("hours")).alias("hours"))
    varied = (F.min("value") < F.max("value")) & (F.min("hours") < F.max("hours"))
    bounded = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.corr("value", "hours")))
    return long.groupBy("content_type", "score").agg(
        F.count("value").alias("titles"), F.when(varied, bounded).alias("correlation"))
