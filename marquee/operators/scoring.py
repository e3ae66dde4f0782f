"""Marketing scores, segments and flags.

Scoring runs in two statistics rounds: (1) the median age and the min and max
of each measure, (2) the medians and percentiles of the scores that round 1
produced.  Each round is one aggregation whose handful of results come back
as literals, so the scored plan reads its input once per round and never
joins a table to itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.stats import (
    QuantileSpec,
    exact_quantiles,
    group_values,
    min_max_norm,
    stat_literal,
)

AS_OF_YEAR = 2026
RECENT_YEARS = 5

# Weights of the business value score: popularity, votes, rating, freshness.
VALUE_WEIGHTS = (0.40, 0.30, 0.20, 0.10)

SCORE_COLUMNS = [
    "title_id", "source", "title_age", "is_recent", "popularity_norm", "vote_count_norm",
    "vote_average_norm", "freshness_score", "visibility_score", "engagement_score",
    "audience_reception_score", "business_value_score", "marketing_segment", "hidden_gem",
    "tentpole_content",
]


def title_id(source: Column, content_type: Column, id_: Column) -> Column:
    return F.concat_ws(":", source, content_type, id_.cast("string"))


def business_value(pop: Column, votes: Column, rating: Column, fresh: Column,
                   weights=VALUE_WEIGHTS) -> Column:
    a, b, c, d = weights
    return F.lit(100.0) * (F.lit(a) * pop + F.lit(b) * votes + F.lit(c) * rating + F.lit(d) * fresh)


def add_norms(df: DataFrame, as_of_year: int = AS_OF_YEAR, by: str | None = None) -> DataFrame:
    """Median-filled age, the three norms, freshness and business value (statistics round 1)."""
    age = (F.lit(float(as_of_year)) - F.col("release_year").cast("double"))
    df = df.withColumn("title_age", age)
    measures = {"popularity": "popularity", "vote_count": "vote_count",
                "vote_average": "vote_average", "title_age": "title_age"}
    # One pass for every min and max and the age count; filling age with its median
    # cannot move its min or max, so the raw ages give them.
    aggs = {"n_age": F.count("title_age")}
    for m, c in measures.items():
        aggs[f"{m}_lo"] = F.min(F.col(c).cast("double"))
        aggs[f"{m}_hi"] = F.max(F.col(c).cast("double"))
    st = group_values(df, aggs, by)
    med = exact_quantiles(df, [QuantileSpec("age", "title_age", 0.5)], by,
                          counts={g: {"n_age": v["n_age"]} for g, v in st.items()})
    df = df.withColumn("title_age", F.coalesce(F.col("title_age"), stat_literal(by, med, "age")))

    def norm(m):
        return min_max_norm(F.col(measures[m]).cast("double"), stat_literal(by, st, f"{m}_lo"),
                            stat_literal(by, st, f"{m}_hi"))

    df = df.withColumns({
        "popularity_norm": norm("popularity"),
        "vote_count_norm": norm("vote_count"),
        "vote_average_norm": norm("vote_average"),
        "freshness_score": F.lit(1.0) - norm("title_age"),
    })
    return df.withColumn("business_value_score", business_value(
        F.col("popularity_norm"), F.col("vote_count_norm"), F.col("vote_average_norm"), F.col("freshness_score")))


def score_source(clean: DataFrame, source: str, exposure: str = "popularity",
                 as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """All cleaned columns plus the score columns, every statistic taken within this source."""
    df = clean.withColumn("title_id", title_id(F.col("source"), F.col("content_type"), F.col("id")))
    df = add_norms(df, as_of_year)
    df = df.withColumns({
        "is_recent": F.when(F.col("title_age") <= RECENT_YEARS, 1).otherwise(0),
        "visibility_score": F.lit(100.0) * F.col("popularity_norm"),
        "engagement_score": F.lit(100.0) * F.col("vote_count_norm"),
        "audience_reception_score": F.lit(100.0) * F.col("vote_average_norm"),
    })
    q = exact_quantiles(df, [
        QuantileSpec("vis_med", "visibility_score", 0.5),
        QuantileSpec("eng_med", "engagement_score", 0.5),
        QuantileSpec("rating_p75", "vote_average", 0.75),
        QuantileSpec("exposure_p25", exposure, 0.25),
        QuantileSpec("value_p90", "business_value_score", 0.90),
    ])

    def lit(name):
        return stat_literal(None, q, name)

    vis = F.when(F.col("visibility_score") >= lit("vis_med"), "High").otherwise("Low")
    eng = F.when(F.col("engagement_score") >= lit("eng_med"), "High").otherwise("Low")
    return df.withColumns({
        "marketing_segment": F.concat(vis, F.lit(" Visibility / "), eng, F.lit(" Engagement")),
        "hidden_gem": F.when((F.col("vote_average") >= lit("rating_p75"))
                             & (F.col(exposure) <= lit("exposure_p25")), 1).otherwise(0),
        "tentpole_content": F.when(F.col("business_value_score") >= lit("value_p90"), 1).otherwise(0),
    })


def approx_score_thresholds(scored: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per-source segment and flag thresholds from a quantile sketch (rank error <= n / accuracy)."""
    exposure = F.when(F.col("source") == "show", F.col("visibility_score")).otherwise(F.col("popularity"))
    specs = [
        ("visibility_median", F.col("visibility_score"), 0.5),
        ("engagement_median", F.col("engagement_score"), 0.5),
        ("vote_average_p75", F.col("vote_average"), 0.75),
        ("exposure_p25", exposure, 0.25),
        ("business_value_p90", F.col("business_value_score"), 0.90),
    ]
    agg = scored.groupBy("source").agg(*[
        F.percentile_approx(c, p, accuracy).alias(n) for n, c, p in specs])
    return agg.select("source", F.explode(F.array(*[
        F.struct(F.lit(n).alias("statistic"), F.col(n).cast("double").alias("value")) for n, _, _ in specs
    ])).alias("_s")).select("source", "_s.statistic", "_s.value")
