"""Theme tagging from a keyword lexicon, and the dashboard's serving table.

The lexicon is a small lookup (tens of topics, about a hundred keywords); it
is read once and turned into plain ``contains`` tests, so
tagging is a narrow, code-generated projection over the catalog.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.text import NO_TOPIC, clean_text, split_trimmed, strip_ws, title_case_topic


@dataclass(frozen=True)
class Lexicon:
    topics: list[tuple[str, list[str]]]  # in lexicon order

    @property
    def names(self) -> list[str]:
        return [t for t, _ in self.topics]


def load_lexicon(lexicon: DataFrame) -> Lexicon:
    """Topics in ``topic_order`` with their lower-cased keywords."""
    rows = lexicon.select("topic", "topic_order", F.lower("keyword").alias("keyword")).distinct().collect()
    order: dict[str, int] = {}
    words: dict[str, list[str]] = {}
    for r in rows:
        if r["topic"] is None:
            continue
        o = r["topic_order"] if r["topic_order"] is not None else 1 << 30
        order[r["topic"]] = min(order.get(r["topic"], o), o)
        if r["keyword"] is not None:
            words.setdefault(r["topic"], []).append(r["keyword"])
    topics = sorted(order, key=lambda t: (order[t], t))
    return Lexicon([(t, sorted(set(words.get(t, [])))) for t in topics])


def has_any(text: Column, keywords: list[str]) -> Column:
    if not keywords:
        return F.lit(False)
    cond = None
    for kw in keywords:
        c = text.contains(F.lit(kw))
        cond = c if cond is None else (cond | c)
    return cond


def detected_topics(text: Column, lex: Lexicon) -> Column:
    """Topics whose keywords occur as substrings of ``text``, in lexicon order, or the no-topic marker."""
    found = F.array_compact(F.array(*[F.when(has_any(text, kws), F.lit(t)) for t, kws in lex.topics])) \
        if lex.topics else F.array().cast("array<string>")
    return F.when(F.size(found) > 0, found).otherwise(F.array(F.lit(NO_TOPIC)))


def topic_column(topic: str) -> str:
    return f"topic_{topic}"


def tag_topics(cat: DataFrame, lex: Lexicon) -> DataFrame:
    """0/1 flag per topic (keyword substring of the lower-cased overview) and their count."""
    low = F.lower(F.coalesce(F.col("overview"), F.lit("")))
    df = cat.select("title_id", low.alias("overview_lower"))
    flags = {topic_column(t): F.when(has_any(F.col("overview_lower"), kws), 1).otherwise(0)
             for t, kws in lex.topics}
    df = df.withColumns(flags)
    total = sum((F.col(c) for c in flags), F.lit(0)) if flags else F.lit(0)
    return df.withColumn("topic_diversity_score", total.cast("int"))


def has_word(text: Column, keywords: list[str]) -> Column:
    """Whether any keyword stands in ``text`` with no letter, mark, digit or underscore directly beside it."""
    literal = "|".join(re.sub(r"(\W)", r"\\\1", kw) for kw in keywords if kw)
    inside = r"[\p{L}\p{M}\p{N}_]"
    return text.rlike(f"(?<!{inside})(?:{literal})(?!{inside})") if literal else F.lit(False)


def whole_word_topics(cat: DataFrame, tagged: DataFrame, lex: Lexicon) -> DataFrame:
    """Topics with a keyword as a whole word of the overview, the flagged topics without one, and the size of the first."""
    low = F.lower(F.coalesce(F.col("overview"), F.lit("")))
    words = F.array_compact(F.array(*[F.when(has_word(low, kws), F.lit(t)) for t, kws in lex.topics]).cast("array<string>"))
    flags = F.array_compact(F.array(*[F.when(F.col(topic_column(t)) == 1, F.lit(t)) for t in lex.names]).cast("array<string>"))
    found = cat.select("title_id", F.array_sort(words).alias("word_topics"))
    return found.join(tagged.select("title_id", flags.alias("_flags")), "title_id").select(
        "title_id", "word_topics", F.array_sort(F.array_except("_flags", "word_topics")).alias("lost_topics"),
        F.size("word_topics").alias("topic_diversity_score"))


def serving_columns(cat: DataFrame, lex: Lexicon) -> DataFrame:
    """Genre list, cleaned overview, title key, detected themes and similarity text per title."""
    genre_list = F.coalesce(split_trimmed(F.col("genre_names"), ","), F.array().cast("array<string>"))
    df = cat.select(
        "title_id",
        genre_list.alias("genre_list"),
        clean_text(F.col("overview")).alias("overview_clean"),
        F.lower(strip_ws(F.col("title"))).alias("title_key"),
        "title", "original_language",
    )
    df = df.withColumn("detected_topics", detected_topics(F.col("overview_clean"), lex))
    df = df.withColumn("detected_topics_text", F.array_join("detected_topics", ", "))
    parts = [F.coalesce(F.col("title"), F.lit("")), F.array_join("genre_list", " "), F.col("overview_clean"),
             F.col("detected_topics_text"), F.coalesce(F.col("original_language"), F.lit(""))]
    df = df.withColumn("similarity_text", F.lower(F.concat_ws(" ", *parts)))
    return df.select("title_id", "genre_list", "overview_clean", "title_key", "detected_topics",
                     "detected_topics_text", "similarity_text")


def active_topics(tagged: DataFrame, serving: DataFrame, lex: Lexicon) -> DataFrame:
    """Set flags as title-cased names, sorted; the detected themes when no flag is set."""
    names = F.array_compact(F.array(*[
        F.when(F.col(topic_column(t)) == 1, title_case_topic(F.lit(t))) for t, _ in lex.topics]))
    flagged = tagged.select("title_id", F.array_sort(F.array_distinct(names)).alias("_flags"))
    j = flagged.join(serving.select("title_id", "detected_topics"), "title_id", "inner")
    return j.select("title_id", F.when(F.size("_flags") > 0, F.col("_flags"))
                    .otherwise(F.col("detected_topics")).alias("active_topics"))


def synopsis_topics(requests: DataFrame, lex: Lexicon) -> DataFrame:
    df = requests.select("query_id", clean_text(F.col("synopsis")).alias("synopsis_clean"))
    return df.withColumn("detected_topics", detected_topics(F.col("synopsis_clean"), lex))


def topic_set(text: Column) -> Column:
    """A title's theme set from its joined theme text."""
    return F.array_distinct(F.coalesce(split_trimmed(text, ","), F.array().cast("array<string>")))


def overlap(query_topics: Column, title_topics: Column) -> Column:
    """Shared themes divided by the query's theme count (not Jaccard)."""
    q = F.array_distinct(query_topics)
    return (F.size(F.array_intersect(q, title_topics)).cast("double")
            / F.greatest(F.size(q), F.lit(1)).cast("double"))


def topic_overlap(synopses: DataFrame, serving: DataFrame) -> DataFrame:
    """Per query and distinct title theme text with a positive overlap: the overlap and its title count."""
    groups = serving.groupBy(F.col("detected_topics_text").alias("topics_text")).agg(
        F.count(F.lit(1)).alias("titles")).withColumn("_set", topic_set(F.col("topics_text")))
    q = synopses.select("query_id", F.array_sort(F.array_distinct("detected_topics")).alias("_q"))
    # Many queries have the same themes, so each set of themes meets the theme groups once, through a shared theme.
    qt = q.select("_q").distinct().select("_q", F.explode("_q").alias("_t"))
    gt = groups.select("topics_text", F.explode("_set").alias("_t"))
    pairs = qt.join(gt, "_t").select("_q", "topics_text").distinct().join(groups, "topics_text")
    scored = pairs.select("_q", "topics_text", overlap(F.col("_q"), F.col("_set")).alias("overlap"), "titles")
    return q.join(scored.where(F.col("overlap") > 0), "_q").select("query_id", "topics_text", "overlap", "titles")


def topic_frequency(serving: DataFrame, k: int = 10) -> DataFrame:
    counts = serving.select(F.explode("detected_topics").alias("topic")).groupBy("topic").agg(
        F.count(F.lit(1)).alias("titles"))
    top = counts.orderBy(F.col("titles").desc(), F.col("topic").asc()).limit(k)
    w = Window.orderBy(F.col("titles").desc(), F.col("topic").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "topic", "titles")


def filter_by_topics(serving: DataFrame, topics: list[str]) -> DataFrame:
    chosen = F.array(*[F.lit(t) for t in topics])
    any_ = serving.where(F.arrays_overlap(F.col("detected_topics"), chosen)).select(
        F.lit("any").alias("mode"), "title_id")
    all_cond = F.lit(True)
    for t in topics:
        all_cond = all_cond & F.array_contains(F.col("detected_topics"), F.lit(t))
    all_ = serving.where(all_cond).select(F.lit("all").alias("mode"), "title_id")
    return any_.unionByName(all_)


def label_insights(labelled: DataFrame, tagged: DataFrame, lex: Lexicon, k: int = 5) -> DataFrame:
    """Per label: size, mean clustering features and its ``k`` most common themes."""
    df = labelled.select("title_id", "cluster_label", "popularity", "vote_average", "vote_count",
                         "business_value_score").join(tagged, "title_id")
    tcols = [topic_column(t) for t in lex.names]
    g = df.groupBy("cluster_label").agg(
        F.count(F.lit(1)).alias("titles"),
        F.avg("popularity").alias("mean_popularity"),
        F.avg("vote_average").alias("mean_vote_average"),
        F.avg("vote_count").alias("mean_vote_count"),
        F.avg("business_value_score").alias("mean_business_value_score"),
        F.avg("topic_diversity_score").alias("mean_topic_diversity_score"),
        *[F.avg(c).alias(f"_s_{i}") for i, c in enumerate(tcols)])
    shares = F.array(*[F.struct((-F.col(f"_s_{i}")).alias("neg"), F.lit(t).alias("topic"))
                       for i, t in enumerate(lex.names)])
    top = F.transform(F.slice(F.array_sort(shares), 1, k), lambda s: s["topic"])
    return g.select("cluster_label", "titles", "mean_popularity", "mean_vote_average", "mean_vote_count",
                    "mean_business_value_score", "mean_topic_diversity_score", top.alias("top_topics"))


def top_topics_per_group(tagged_grouped: DataFrame, group: str, lex: Lexicon, k: int = 5) -> DataFrame:
    """The ``k`` themes with the highest prevalence (mean flag) in each group."""
    tcols = [topic_column(t) for t in lex.names]
    g = tagged_grouped.groupBy(group).agg(*[F.avg(c).alias(f"_s_{i}") for i, c in enumerate(tcols)])
    long = g.select(group, F.explode(F.array(*[
        F.struct(F.lit(t).alias("topic"), F.col(f"_s_{i}").alias("prevalence")) for i, t in enumerate(lex.names)
    ])).alias("_p")).select(group, "_p.topic", "_p.prevalence")
    w = Window.partitionBy(group).orderBy(F.col("prevalence").desc(), F.col("topic").asc())
    return long.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k) \
        .select(group, "rank", "topic", "prevalence")
