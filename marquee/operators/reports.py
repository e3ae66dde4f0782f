"""Reports over the catalog: group-bys, pivots, histograms and top-k lists.

Every report is one declarative plan over the catalog.  Group-bys use
partial (map-side) aggregation; top-k lists keep the limit next to the sort
(``TakeOrderedAndProject``) or, per group, a ``row_number`` filter that Spark
turns into a partial group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.bands import value_band
from marquee.operators.stats import QuantileSpec, exact_quantiles, group_values, stat_literal

SCORES = ["visibility_score", "engagement_score", "audience_reception_score", "business_value_score"]


def _r2(c: Column) -> Column:
    return F.round(c, 2)


def _desc(c: str) -> Column:
    return F.col(c).desc_nulls_last()


def ranked_top(df: DataFrame, order: list[Column], k: int | None, cols: list[str]) -> DataFrame:
    """The first ``k`` rows by ``order`` then title_id, with a 1-based ``rank``."""
    full = [*order, F.col("title_id").asc()]
    top = df.orderBy(*full)
    if k is not None:
        top = top.limit(k)
    w = Window.orderBy(*full)
    return top.withColumn("rank", F.row_number().over(w).cast("int")).select("rank", *cols)


def ranked_top_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                         tie: str = "title_id") -> DataFrame:
    """Top ``k`` rows per group with ``rank``; the filter becomes a partial per-group limit."""
    w = Window.partitionBy(*group).orderBy(*order, F.col(tie).asc())
    return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


# -- the six SQL insight reports ------------------------------------------------

def content_type_overview(cat: DataFrame) -> DataFrame:
    return cat.groupBy("content_type").agg(
        F.count(F.lit(1)).alias("total_titles"),
        _r2(F.avg("visibility_score")).alias("avg_visibility"),
        _r2(F.avg("engagement_score")).alias("avg_engagement"),
        _r2(F.avg("audience_reception_score")).alias("avg_audience_reception"),
        _r2(F.avg("business_value_score")).alias("avg_business_value"),
        _r2(F.lit(100.0) * F.sum("hidden_gem") / F.count(F.lit(1))).alias("pct_hidden_gems"),
        _r2(F.lit(100.0) * F.sum("tentpole_content") / F.count(F.lit(1))).alias("pct_tentpole_content"),
    )


def top_value_titles(cat: DataFrame, k: int = 20) -> DataFrame:
    cols = ["title_id", "title", "content_type", "release_year", "genre_names", "original_language",
            *SCORES, "marketing_segment"]
    return ranked_top(cat.where(F.col("business_value_score").isNotNull()),
                      [_desc("business_value_score")], k, cols)


def top_hidden_gems(cat: DataFrame, k: int = 20) -> DataFrame:
    cols = ["title_id", "title", "content_type", "release_year", "genre_names", *SCORES, "marketing_segment"]
    return ranked_top(cat.where(F.col("hidden_gem") == 1),
                      [_desc("engagement_score"), _desc("audience_reception_score")], k, cols)


def top_tentpoles(cat: DataFrame, k: int = 20) -> DataFrame:
    cols = ["title_id", "title", "content_type", "release_year", "genre_names", "popularity", "vote_count",
            "visibility_score", "engagement_score", "business_value_score"]
    return ranked_top(cat.where(F.col("tentpole_content") == 1),
                      [_desc("visibility_score"), _desc("business_value_score")], k, cols)


def _score_means(prefix_reception: str = "avg_reception") -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total_titles"),
        _r2(F.avg("visibility_score")).alias("avg_visibility"),
        _r2(F.avg("engagement_score")).alias("avg_engagement"),
        _r2(F.avg("audience_reception_score")).alias(prefix_reception),
        _r2(F.avg("business_value_score")).alias("avg_business_value"),
    ]


def segment_performance(cat: DataFrame) -> DataFrame:
    return cat.where(F.col("marketing_segment").isNotNull()).groupBy("marketing_segment").agg(*_score_means())


def sql_genres(cat: DataFrame) -> DataFrame:
    """(row, genre) pairs as the SQL reports split genres: every comma, pieces space-trimmed, empties kept."""
    rows = cat.where(F.col("genre_names").isNotNull() & (F.col("genre_names") != ""))
    return rows.withColumn("genre", F.explode(F.transform(F.split("genre_names", ","), lambda p: F.trim(p))))


def genre_potential(cat: DataFrame, min_titles: int = 10) -> DataFrame:
    g = sql_genres(cat).groupBy("genre").agg(*_score_means())
    return g.where(F.col("total_titles") >= min_titles)


# -- exploratory aggregates ------------------------------------------------------

def eda_genres(cat: DataFrame) -> DataFrame:
    """(row, genre) pairs as the exploratory views split genres: NULL is 'Unknown', exact ', ' separator."""
    return cat.withColumn("genre", F.explode(F.split(F.coalesce(F.col("genre_names"), F.lit("Unknown")), ", ")))


def category_counts(cat: DataFrame, dims=("content_type", "marketing_segment", "hidden_gem", "tentpole_content")) -> DataFrame:
    pairs = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"))
                                for d in dims]))
    return cat.select(pairs.alias("_p")).groupBy("_p.dimension", "_p.value").agg(F.count(F.lit(1)).alias("titles"))


def top_categories(cat: DataFrame, k: int = 10,
                   dims=("original_language", "origin_country", "source", "marketing_segment")) -> DataFrame:
    pairs = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"),
                                         F.coalesce(F.col(d).cast("string"), F.lit("Unknown")).alias("value"))
                                for d in dims]))
    counts = cat.select(pairs.alias("_p")).groupBy("_p.dimension", "_p.value").agg(F.count(F.lit(1)).alias("titles"))
    top = ranked_top_per_group(counts, ["dimension"], [F.col("titles").desc()], k, tie="value")
    return top.select("dimension", "rank", "value", "titles")


def releases_per_year(cat: DataFrame) -> DataFrame:
    return cat.where(F.col("release_year").isNotNull()).groupBy("release_year").agg(
        F.count(F.lit(1)).alias("titles"))


def top_genres_by_volume(cat: DataFrame, k: int = 10) -> DataFrame:
    counts = eda_genres(cat).groupBy("genre").agg(F.count(F.lit(1)).alias("titles"))
    top = counts.orderBy(F.col("titles").desc(), F.col("genre").asc()).limit(k)
    w = Window.orderBy(F.col("titles").desc(), F.col("genre").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "genre", "titles")


def _top_means(df: DataFrame, key: str, metrics: list[str], k: int) -> DataFrame:
    """Per metric, the ``k`` values of ``key`` with the highest mean (all-NULL groups left out)."""
    means = df.groupBy(key).agg(*[F.avg(m).alias(m) for m in metrics])
    long = means.select(key, F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("mean_value")) for m in metrics])).alias("_m"))
    long = long.select("_m.metric", key, "_m.mean_value").where(F.col("mean_value").isNotNull())
    top = ranked_top_per_group(long, ["metric"], [F.col("mean_value").desc()], k, tie=key)
    return top.select("metric", "rank", key, "mean_value")


def top_genres_by_metric(cat: DataFrame, k: int = 10,
                         metrics=("visibility_score", "engagement_score", "business_value_score",
                                  "audience_reception_score")) -> DataFrame:
    return _top_means(eda_genres(cat), "genre", list(metrics), k)


def top_languages_by_metric(cat: DataFrame, k: int = 10,
                            metrics=("visibility_score", "business_value_score")) -> DataFrame:
    return _top_means(cat.where(F.col("original_language").isNotNull()), "original_language", list(metrics), k)


def movie_vs_tv(cat: DataFrame) -> DataFrame:
    return cat.where(F.col("content_type").isNotNull()).groupBy("content_type").agg(
        F.count(F.lit(1)).alias("titles"),
        F.avg("popularity").alias("mean_popularity"),
        F.avg("engagement_score").alias("mean_engagement"),
        F.avg("business_value_score").alias("mean_business_value"))


def annual_trends(cat: DataFrame) -> DataFrame:
    return cat.where(F.col("release_year").isNotNull()).groupBy("release_year").agg(
        F.count(F.lit(1)).alias("titles"),
        F.avg("visibility_score").alias("mean_visibility"),
        F.avg("engagement_score").alias("mean_engagement"),
        F.avg("business_value_score").alias("mean_business_value"))


def annual_value_by_type(cat: DataFrame, types=("movie", "tv")) -> DataFrame:
    years = cat.where(F.col("release_year").isNotNull())
    return years.groupBy("release_year").agg(*[
        F.avg(F.when(F.col("content_type") == t, F.col("business_value_score"))).alias(t) for t in types])


def source_type_crosstab(cat: DataFrame, types=("movie", "tv")) -> DataFrame:
    return cat.where(F.col("source").isNotNull()).groupBy("source").agg(*[
        F.count_if(F.col("content_type") == t).alias(t) for t in types])


def value_by_source(cat: DataFrame) -> DataFrame:
    return cat.where(F.col("source").isNotNull()).groupBy("source").agg(
        F.count(F.lit(1)).alias("titles"), F.avg("business_value_score").alias("mean_business_value"))


def recent_vs_older(cat: DataFrame) -> DataFrame:
    period = F.when(F.col("is_recent") == 1, "Recent").otherwise("Older")
    return cat.groupBy(period.alias("period")).agg(
        F.count(F.lit(1)).alias("titles"), F.avg("business_value_score").alias("mean_business_value"))


def histograms(df: DataFrame, metrics: list[str], bins: int = 30) -> DataFrame:
    """Equal-width histograms; the last bin is closed on the right and empty bins count 0."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("v")) for m in metrics])).alias("_m")) \
        .select("_m.metric", "_m.v").where(F.col("v").isNotNull() & ~F.isnan("v"))
    rng = long.groupBy("metric").agg(F.min("v").alias("lo0"), F.max("v").alias("hi0"))
    rng = rng.select("metric",
                     F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
                     F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    # One row per metric (a handful), so the range table is broadcast.
    near = F.floor((F.col("v") - F.col("lo")) / width)
    # Rounding can put a value beside an edge into the neighbouring bin, so the edges themselves decide.
    exact = (near + F.when(F.col("v") < F.col("lo") + near * width, -1)
             .when(F.col("v") >= F.col("lo") + (near + 1) * width, 1).otherwise(0))
    binned = long.join(F.broadcast(rng), "metric").select(
        "metric", F.greatest(F.lit(1), F.least(exact.cast("int") + 1, F.lit(bins))).alias("bin"))
    counts = binned.groupBy("metric", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = rng.select("metric", "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, ["metric", "bin"], "left").select(
        "metric", F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + (F.col("bin") - 1) * width).alias("bin_start"),
        (F.col("lo") + F.col("bin") * width).alias("bin_end"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))
    return out


METRIC_HISTOGRAM_COLUMNS = ["popularity", "vote_count", "vote_average", "runtime_final",
                            "business_value_score", "audience_reception_score"]


def metric_histograms(cat: DataFrame, bins: int = 30) -> DataFrame:
    return histograms(cat, METRIC_HISTOGRAM_COLUMNS, bins)


CORRELATION_MEASURES = ["popularity", "vote_average", "vote_count", "visibility_score", "engagement_score",
                        "audience_reception_score", "business_value_score", "release_year"]


def correlation_matrix(cat: DataFrame, measures=CORRELATION_MEASURES) -> DataFrame:
    """Pearson coefficient of every ordered pair over rows where both values are present."""
    ms = list(measures)
    aggs = []
    for i, a in enumerate(ms):
        for j, b in enumerate(ms):
            if j < i:
                continue
            x, y = F.col(a).cast("double"), F.col(b).cast("double")
            both = x.isNotNull() & y.isNotNull()
            xb, yb = F.when(both, x), F.when(both, y)
            sxx = F.regr_sxx(yb, xb)
            syy = F.regr_syy(yb, xb)
            sxy = F.regr_sxy(yb, xb)
            r = F.when((F.regr_count(yb, xb) >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))
            aggs.append(r.alias(f"c_{i}_{j}"))
    row = cat.agg(*aggs)
    pairs = []
    for i, a in enumerate(ms):
        for j, b in enumerate(ms):
            key = f"c_{min(i, j)}_{max(i, j)}"
            val = F.when(F.col(key).isNotNull(), F.least(F.greatest(F.col(key), F.lit(-1.0)), F.lit(1.0)))
            if i == j:
                val = F.when(F.col(key).isNotNull(), F.lit(1.0))
            pairs.append(F.struct(F.lit(a).alias("measure_a"), F.lit(b).alias("measure_b"), val.alias("correlation")))
    return row.select(F.explode(F.array(*pairs)).alias("_p")).select("_p.*")


def kpi_summary(cat: DataFrame, years: tuple[int, int] | None = None) -> DataFrame:
    """Headline KPIs of the default view, which keeps only dated titles (inside ``years`` if given)."""
    view = cat.where(F.col("release_year").isNotNull())
    if years is not None:
        view = view.where(F.col("release_year").between(years[0], years[1]))
    low = F.lower(F.col("content_type"))
    return view.agg(
        F.count(F.lit(1)).alias("total_titles"),
        F.avg("popularity").alias("avg_popularity"),
        F.avg("vote_average").alias("avg_rating"),
        F.avg("business_value_score").alias("avg_business_value"),
        F.avg("visibility_score").alias("avg_visibility"),
        F.count_if(low == "movie").alias("movies"),
        F.count_if(low.isin("tv", "series")).alias("series"),
        F.count_distinct("source").alias("sources"))


def catalog_health(cat: DataFrame) -> DataFrame:
    return cat.agg(
        F.count(F.lit(1)).alias("titles"),
        F.count_distinct("content_type").alias("content_types"),
        F.count_distinct("source").alias("sources"),
        F.min("release_year").cast("int").alias("first_year"),
        F.max("release_year").cast("int").alias("last_year"))


def _facet_active(values) -> bool:
    if values is None:
        return False
    if isinstance(values, str):
        return values != "All" and values != ""
    vals = list(values)
    return bool(vals) and "All" not in vals


def _as_list(values):
    return [values] if isinstance(values, str) else list(values)


def filter_catalog(cat: DataFrame, content_types=None, sources=None, languages=None,
                   years: tuple[int, int] | None = None) -> DataFrame:
    """AND of the active facets; 'All' or empty turns a facet off; a NULL fails an active test."""
    cond = F.lit(True)
    for col, vals in (("content_type", content_types), ("source", sources), ("original_language", languages)):
        if _facet_active(vals):
            cond = cond & F.coalesce(F.col(col).isin(_as_list(vals)), F.lit(False))
    if years is not None:
        cond = cond & F.coalesce(F.col("release_year").between(years[0], years[1]), F.lit(False))
    return cat.where(cond)


def _top_list(df, name, flag, metric, k, score_name="score"):
    rows = df.where(F.col(flag) == 1)
    top = ranked_top(rows, [_desc(metric)], k, ["title_id", "title", metric])
    return top.select(F.lit(name).alias("list"), "rank", "title_id", "title", F.col(metric).alias(score_name))


def top_flagged(cat: DataFrame, k: int = 10) -> DataFrame:
    return _top_list(cat, "hidden_gem", "hidden_gem", "audience_reception_score", k).unionByName(
        _top_list(cat, "tentpole", "tentpole_content", "business_value_score", k))


TOP_METRICS = ["popularity", "visibility_score", "engagement_score", "audience_reception_score",
               "business_value_score"]


def top_by_metric(cat: DataFrame, k: int = 10, metrics=TOP_METRICS) -> DataFrame:
    out = None
    for m in metrics:
        rows = cat.where(F.col(m).isNotNull() & F.col("title").isNotNull())
        top = ranked_top(rows, [F.col(m).desc()], k, ["title_id", "title", m]).select(
            F.lit(m).alias("metric"), "rank", "title_id", "title", F.col(m).cast("double").alias("value"))
        out = top if out is None else out.unionByName(top)
    return out


def leaderboard(cat: DataFrame, k: int = 25) -> DataFrame:
    cols = ["title_id", "title", "content_type", "genre_names", "release_year", "popularity", "vote_average",
            "visibility_score", "engagement_score", "business_value_score", "marketing_segment"]
    return ranked_top(cat, [_desc("business_value_score"), _desc("visibility_score"), _desc("vote_average")],
                      k, cols)


def _catalog_medians(cat: DataFrame) -> dict:
    return exact_quantiles(cat, [QuantileSpec("vis", "visibility_score", 0.5),
                                 QuantileSpec("eng", "engagement_score", 0.5)])


def overexposed_titles(cat: DataFrame, k: int = 10) -> DataFrame:
    q = _catalog_medians(cat)
    rows = cat.where((F.col("visibility_score") >= stat_literal(None, q, "vis"))
                     & (F.col("engagement_score") < stat_literal(None, q, "eng")))
    return ranked_top(rows, [_desc("visibility_score")], k,
                      ["title_id", "title", "visibility_score", "engagement_score"])


def underexposed_titles(cat: DataFrame, k: int = 10) -> DataFrame:
    q = _catalog_medians(cat)
    rows = cat.where((F.col("visibility_score") < stat_literal(None, q, "vis"))
                     & (F.col("engagement_score") >= stat_literal(None, q, "eng")))
    return ranked_top(rows, [_desc("engagement_score")], k,
                      ["title_id", "title", "visibility_score", "engagement_score"])


def engaging_low_value_titles(cat: DataFrame, k: int = 10) -> DataFrame:
    complete = cat.where(F.col("original_title").isNotNull() & (F.col("original_title") != "")
                         & F.col("engagement_score").isNotNull() & F.col("business_value_score").isNotNull())
    q = exact_quantiles(complete, [QuantileSpec("eng75", "engagement_score", 0.75),
                                   QuantileSpec("val25", "business_value_score", 0.25)])
    rows = complete.where((F.col("engagement_score") >= stat_literal(None, q, "eng75"))
                          & (F.col("business_value_score") <= stat_literal(None, q, "val25")))
    return ranked_top(rows, [_desc("engagement_score")], k,
                      ["title_id", "original_title", "engagement_score", "business_value_score"])


def browse_catalog(cat: DataFrame, n: int = 200) -> DataFrame:
    cols = ["title_id", "title", "content_type", "genre_names", "release_year", "original_language", "source",
            "popularity", "vote_average", "vote_count", *SCORES, "marketing_segment", "overview"]
    return ranked_top(cat, [_desc("business_value_score")], n, cols)


def sample_points(cat: DataFrame, n: int | None = 5000, seed: int = 42,
                  cols=("popularity", "business_value_score")) -> DataFrame:
    """Up to ``n`` complete rows, chosen by a seeded hash of title_id (stable under repartitioning)."""
    rows = cat.select("title_id", *cols).na.drop(subset=list(cols))
    if n is None:
        return rows
    key = F.xxhash64(F.lit(seed), F.col("title_id"))
    return rows.orderBy(key, "title_id").limit(n)


def value_band_counts(cat: DataFrame) -> DataFrame:
    return cat.groupBy(value_band("business_value_score").alias("band")).agg(F.count(F.lit(1)).alias("titles"))


def top_gems_per_genre(cat: DataFrame, k: int = 5) -> DataFrame:
    gems = sql_genres(cat.where(F.col("hidden_gem") == 1)).select(
        "genre", "title_id", "title", "engagement_score", "audience_reception_score").distinct()
    top = ranked_top_per_group(gems, ["genre"], [_desc("engagement_score"), _desc("audience_reception_score")], k)
    return top.select("genre", "rank", "title_id", "title", "engagement_score", "audience_reception_score")


def genre_segment_matrix(cat: DataFrame) -> DataFrame:
    return sql_genres(cat).where(F.col("marketing_segment").isNotNull()).groupBy("genre", "marketing_segment").agg(
        F.count(F.lit(1)).alias("titles"), F.avg("business_value_score").alias("mean_business_value"))


def yearly_top_titles(cat: DataFrame, k: int = 3) -> DataFrame:
    rows = cat.where(F.col("release_year").isNotNull() & F.col("business_value_score").isNotNull())
    top = ranked_top_per_group(rows, ["release_year"], [F.col("business_value_score").desc()], k)
    return top.select("release_year", "rank", "title_id", "title", "content_type", "business_value_score")


def genre_year_trends(cat: DataFrame) -> DataFrame:
    """Titles and mean business value per (genre, release year), genres split as the SQL reports do."""
    rows = sql_genres(cat).where(F.col("release_year").isNotNull())
    return rows.groupBy("genre", "release_year").agg(
        F.count(F.lit(1)).alias("titles"), F.avg("business_value_score").alias("mean_business_value"))


def language_type_kpis(cat: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))
    return cat.groupBy("original_language", "content_type").agg(
        n.alias("titles"),
        F.avg("visibility_score").alias("mean_visibility"),
        F.avg("engagement_score").alias("mean_engagement"),
        F.avg("business_value_score").alias("mean_business_value"),
        (F.lit(100.0) * F.sum("hidden_gem") / n).alias("pct_hidden_gems"),
        (F.lit(100.0) * F.sum("tentpole_content") / n).alias("pct_tentpole"))


def performance_label(cat: DataFrame, value_cut: float = 70.0, rating_cut: float = 7.0) -> DataFrame:
    """Rule label per title; the popularity median is catalog-wide and a NULL operand fails its rule."""
    q = exact_quantiles(cat, [QuantileSpec("pop", "popularity", 0.5)])
    med = stat_literal(None, q, "pop")
    label = (F.when(F.col("business_value_score") > value_cut, "High Value Content")
             .when(F.col("popularity") > med, "High Visibility")
             .when(F.col("vote_average") > rating_cut, "Quality Niche")
             .otherwise("Low Performance"))
    return cat.withColumn("cluster_label", label)


def label_score_summary(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy("cluster_label").agg(
        F.count(F.lit(1)).alias("titles"),
        F.avg("business_value_score").alias("mean_business_value"),
        F.avg("visibility_score").alias("mean_visibility"),
        F.avg("engagement_score").alias("mean_engagement"))


def with_group_stats(df: DataFrame, by: str | None, aggs: dict) -> dict:
    return group_values(df, aggs, by)
