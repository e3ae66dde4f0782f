"""Serving table, theme jobs, title look-ups and similarity search over folder ``base``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import is_blank, strip_ws
from marquee.operators import reports as R
from marquee.operators import similarity as S
from marquee.operators import topics as T
from marquee.operators.patterns import match_titles, posted_texts
from marquee.operators.ranking import global_positions
from marquee.operators.stats import group_values
from marquee.plans.build import catalog
from marquee.plans.store import stage
from marquee.sources.tables import read_table

CHOSEN_TOPICS = ["crime", "technology"]
OVERVIEW_SNAPSHOT_CHARS = 350
SIMILAR_K = 10
OVERVIEW_K = 3


def lexicon(spark: SparkSession, base: str) -> T.Lexicon:
    return T.load_lexicon(read_table(spark, base, "topic_lexicon"))


def stop_words(spark: SparkSession, base: str) -> list[str]:
    return S.load_stop_words(read_table(spark, base, "stop_words"))


def serving(spark: SparkSession, base: str) -> DataFrame:
    """The serving table (one row per title), written once per state of the input."""
    return stage(spark, base, "serving", lambda: T.serving_columns(catalog(spark, base), lexicon(spark, base)))


def serving_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Dashboard-ready columns per title: genre list, cleaned overview, themes and similarity text."""
    return serving(spark, base)


def tagged(spark: SparkSession, base: str) -> DataFrame:
    """Theme flags and diversity per title, written once per state of the input."""
    return stage(spark, base, "tagged", lambda: T.tag_topics(catalog(spark, base), lexicon(spark, base)))


def tag_topics(spark: SparkSession, base: str) -> DataFrame:
    """Theme flags (keyword substrings of the lower-cased overview) and their count per title."""
    return tagged(spark, base)


def whole_word_topics(spark: SparkSession, base: str) -> DataFrame:
    """Themes per title by whole words, and those that substring matching finds only inside other words."""
    return T.whole_word_topics(catalog(spark, base), tagged(spark, base), lexicon(spark, base))


def active_topics(spark: SparkSession, base: str) -> DataFrame:
    """Themes to display per title: set flags title-cased and sorted, else the detected themes."""
    return T.active_topics(tagged(spark, base), serving(spark, base), lexicon(spark, base))


def _synopses(spark, base):
    return read_table(spark, base, "synopsis_requests")


def synopsis_topics(spark: SparkSession, base: str) -> DataFrame:
    """Themes detected in each submitted synopsis."""
    return T.synopsis_topics(_synopses(spark, base), lexicon(spark, base))


def topic_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Share of each synopsis's themes found in each catalog theme set."""
    return T.topic_overlap(synopsis_topics(spark, base), serving(spark, base))


def topic_frequency(spark: SparkSession, base: str) -> DataFrame:
    """The ten themes carried by the most titles."""
    return T.topic_frequency(serving(spark, base))


def filter_by_topics(spark: SparkSession, base: str) -> DataFrame:
    """Titles carrying the chosen themes, in 'any' and 'all' mode."""
    return T.filter_by_topics(serving(spark, base), CHOSEN_TOPICS)


def label_insights(spark: SparkSession, base: str) -> DataFrame:
    """Per performance label: size, mean clustering features and top five themes."""
    labelled = R.performance_label(catalog(spark, base))
    return T.label_insights(labelled, tagged(spark, base), lexicon(spark, base))


def facet_values(spark: SparkSession, base: str) -> DataFrame:
    """Sorted distinct values of every dashboard facet, with their position."""
    cat = catalog(spark, base).select("title_id", "content_type", "source", "original_language", "title",
                                      "origin_country")
    sv = serving(spark, base).select("title_id", "genre_list", "detected_topics")
    j = cat.join(sv, "title_id")
    scalar = ["content_type", "source", "original_language", "title", "origin_country"]
    pairs = [F.struct(F.lit(c).alias("facet"), F.col(c).alias("value")) for c in scalar]
    long = j.select(F.explode(F.array(*pairs)).alias("_p")).select("_p.*")
    genres = j.select(F.lit("genre").alias("facet"), F.explode("genre_list").alias("value"))
    topics = j.select(F.lit("topic").alias("facet"), F.explode("detected_topics").alias("value"))
    vals = long.unionByName(genres).unionByName(topics).where(~is_blank(F.col("value"))).distinct()
    ranked = global_positions(vals, [F.col("value").asc()], "position", partition="facet")
    return ranked.select("facet", F.col("position").cast("int").alias("position"), "value")


def fallback_business_value(spark: SparkSession, base: str) -> DataFrame:
    """Dashboard fallback value from six 0-100 normalised measures."""
    cat = catalog(spark, base)
    parts = [("popularity", 0.25), ("vote_average", 0.20), ("vote_count", 0.15),
             ("visibility_score", 0.15), ("engagement_score", 0.10), ("audience_reception_score", 0.15)]
    aggs = {}
    for c, _ in parts:
        aggs[f"{c}_lo"] = F.min(F.col(c).cast("double"))
        aggs[f"{c}_hi"] = F.max(F.col(c).cast("double"))
    st = group_values(cat, aggs)[None]
    normed = []
    for c, _ in parts:
        lo, hi = st[f"{c}_lo"], st[f"{c}_hi"]
        x = F.col(c).cast("double")
        if lo is None:
            e = F.lit(None).cast("double")
        elif lo == hi:
            e = F.lit(50.0)
        else:
            e = F.lit(100.0) * (x - F.lit(lo)) / F.lit(hi - lo)
        normed.append(e)
    arr = F.array(*normed)
    present = F.filter(arr, lambda v: v.isNotNull())
    row_mean = F.aggregate(present, F.lit(0.0), lambda a, v: a + v) / F.size(present)
    filled = [F.coalesce(e, row_mean) for e in normed]
    total = None
    for (c, wgt), e in zip(parts, filled):
        term = F.lit(wgt) * e
        total = term if total is None else total + term
    value = F.when(F.size(present) > 0, F.bround(total, 2))
    return cat.select("title_id", value.alias("fallback_business_value"))


# -- title look-ups ----------------------------------------------------------------

def _title_requests(spark, base):
    return read_table(spark, base, "title_requests")


def best_per_title(cat: DataFrame, cols: list[str]) -> DataFrame:
    """The highest-value row per exact title (ties by title_id), one grouped aggregate."""
    best = F.min(F.struct(F.col("business_value_score").isNull().alias("_n"),
                          (-F.col("business_value_score")).alias("_v"), F.col("title_id").alias("_t"),
                          F.struct(*cols).alias("_row")))
    return cat.groupBy("title").agg(best.alias("_b")).select("title", "_b._row.*")


def title_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """For each title request, a snapshot of the best catalog title with exactly that title."""
    cat = catalog(spark, base).join(serving(spark, base).select("title_id", "detected_topics_text"), "title_id")
    cols = ["title_id", "content_type", "release_year", "original_language", "overview", "visibility_score",
            "engagement_score", "business_value_score", "detected_topics_text"]
    best = best_per_title(cat, cols)
    req = _title_requests(spark, base).select("request_id", "title")
    j = req.join(best, "title", "inner")
    ov = F.col("overview")
    short = F.when(F.length(ov) > OVERVIEW_SNAPSHOT_CHARS,
                   F.concat(F.substring(ov, 1, OVERVIEW_SNAPSHOT_CHARS), F.lit("..."))).otherwise(ov)
    return j.select("request_id", "title_id", "content_type", "release_year", "original_language",
                    short.alias("overview_short"), "visibility_score", "engagement_score",
                    "business_value_score", F.col("detected_topics_text").alias("themes"))


RANK_METRICS = ["popularity", "vote_average", "business_value_score"]


def title_rank(spark: SparkSession, base: str) -> DataFrame:
    """Per requested title and metric: the best catalog rank of that title and the field size."""
    cat = catalog(spark, base)
    req = _title_requests(spark, base).select("request_id", "title")
    out = None
    for m in RANK_METRICS:
        rows = cat.where(F.col(m).isNotNull()).select("title_id", "title", F.col(m).alias("_v"))
        ranked = global_positions(rows, [F.col("_v").desc(), F.col("title_id").asc()], "rank")
        best = ranked.groupBy("title").agg(F.min("rank").alias("rank"))
        total = rows.count()
        r = req.join(best, "title", "left").select(
            "request_id", F.lit(m).alias("metric"), F.col("rank").cast("bigint").alias("rank"),
            F.lit(total).cast("bigint").alias("total"))
        out = r if out is None else out.unionByName(r)
    return out


def search_titles(spark: SparkSession, base: str) -> DataFrame:
    """For each title request, the catalog titles containing the request text, ignoring case.

    Candidates come from a character n-gram index: each request probes only
    the posting list of its rarest n-gram (n = 3, or its length if shorter),
    and every candidate is then checked with a literal ``contains``.
    """
    cat = catalog(spark, base).select("title_id", "title", F.lower("title").alias("_lt"))
    req = _title_requests(spark, base).select("request_id", F.lower(strip_ws(F.col("title"))).alias("_q")) \
        .where(F.col("_q").isNotNull() & (F.col("_q") != ""))

    def grams(text, n):
        return F.transform(F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1))),
                           lambda i: F.substring(text, i, n))

    post = cat.select("*", F.explode(F.array_distinct(F.concat(
        *[F.when(F.length("_lt") >= n, grams(F.col("_lt"), n)).otherwise(F.array().cast("array<string>"))
          for n in (1, 2, 3)]))).alias("gram"))
    df = post.groupBy("gram").agg(F.count(F.lit(1)).alias("_df"))
    # Many requests can ask for one text, which is searched once.
    qg = req.select("_q").distinct().select("_q", F.explode(F.array_distinct(grams(F.col("_q"), 3))).alias("g3"))
    qg = qg.select("_q", F.when(F.length("_q") < 3, F.col("_q")).otherwise(F.col("g3")).alias("gram"))
    rare = qg.join(df, "gram").groupBy("_q", F.size(F.array_distinct(grams(F.col("_q"), 3))).alias("_all")).agg(
        F.count(F.lit(1)).alias("_known"), F.min(F.struct("_df", "gram")).alias("_r")).where("_known = _all")
    hits = posted_texts(post, rare.select("_q", "_r.gram"), F.col("_lt").contains(F.col("_q")))
    return req.distinct().join(hits, "_q").select("request_id", "title_id", "title")


def search_titles_regex(spark: SparkSession, base: str, patterns: DataFrame) -> DataFrame:
    """For each request (request_id and pattern), the catalog titles that match its regular expression, ignoring case."""
    found = match_titles(catalog(spark, base), patterns)
    return patterns.join(found, "pattern").select("request_id", "title_id", "title")
