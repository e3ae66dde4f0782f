"""Merge the scored sources into one catalog and re-score it catalog-wide.

Deduplication keeps one row per (title, release_year, content_type): listing
rows before show rows, then the lowest ``ingest_seq``.  It is a single grouped
``min`` over (priority, ingest_seq, title_id, row), so a title shared by many
rows ("Untitled") is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import capitalize_letter_runs, strip_ws
from marquee.operators.cleaning import impute_median
from marquee.operators.scoring import AS_OF_YEAR, add_norms

DEDUPE_KEYS = ["title", "release_year", "content_type"]
SOURCE_PRIORITY = {"listing": 0, "show": 1}

# Language values that carry no language.
UNKNOWN_LANGUAGE_TOKENS = ["", "unknown", "xx", "cn", "null", "none", "nan"]

# Columns the sparse-column rule never drops.
PROTECTED_COLUMNS = [
    "title", "release_year", "content_type", "original_language", "business_value_score",
    "popularity", "vote_count", "vote_average", "runtime_final", "source", "overview",
]
SPARSE_THRESHOLD = 0.92
MAX_RUNTIME = 300.0
RUNTIMES = ["runtime", "average_runtime"]

CATALOG_COLUMNS = [
    "title_id", "source", "id", "content_type", "title", "original_title", "genre_names",
    "genre_clean", "original_language", "origin_country", "status", "popularity", "vote_count",
    "vote_average", "release_date", "release_year", "overview", "runtime_final", "imdb_id",
    "ingest_seq", "title_age", "is_recent", "popularity_norm", "vote_count_norm",
    "vote_average_norm", "freshness_score", "visibility_score", "engagement_score",
    "audience_reception_score", "business_value_score", "marketing_segment", "hidden_gem",
    "tentpole_content",
]


def union_sources(*frames: DataFrame) -> DataFrame:
    """UNION ALL by name; columns absent from a source are NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def _priority() -> Column:
    expr = None
    for src, p in SOURCE_PRIORITY.items():
        expr = F.when(F.col("source") == src, p) if expr is None else expr.when(F.col("source") == src, p)
    return expr.otherwise(len(SOURCE_PRIORITY))


def dedupe_titles(df: DataFrame) -> DataFrame:
    """One row per (title, release_year, content_type); titles compare exactly, NULL years are equal."""
    payload = [c for c in df.columns if c not in DEDUPE_KEYS]
    best = F.min(F.struct(_priority().alias("_p"), F.col("ingest_seq").alias("_s"),
                          F.col("title_id").alias("_t"), F.struct(*payload).alias("_row")))
    return df.groupBy(*DEDUPE_KEYS).agg(best.alias("_b")).select(*DEDUPE_KEYS, "_b._row.*")


def dedupe_losers(df: DataFrame) -> DataFrame:
    """Rows the dedupe removes, each with the title_id of the row kept for its key."""
    winners = df.groupBy(*DEDUPE_KEYS).agg(
        F.min(F.struct(_priority().alias("_p"), F.col("ingest_seq").alias("_s"),
                       F.col("title_id").alias("_t"), F.col("source").alias("_src"))).alias("_w"))
    w = winners.select(*[F.col(k).alias(f"_k_{k}") for k in DEDUPE_KEYS], "_w")
    cond = [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in DEDUPE_KEYS]
    j = df.join(w, cond, "inner").where(F.col("title_id") != F.col("_w._t"))
    return j.select("title_id", "title", "release_year", "content_type",
                    F.col("_w._t").alias("kept_title_id"),
                    (F.col("source") != F.col("_w._src")).alias("cross_source"))


def alias_map_column(aliases: DataFrame) -> Column:
    """The alias lookup, which is of fixed size, as a literal map."""
    rows = aliases.collect()
    if not rows:
        return F.create_map().cast("map<string,string>")
    return F.map_from_arrays(F.array(*[F.lit(r["alias"]) for r in rows]),
                             F.array(*[F.lit(r["language"]) for r in rows]))


def language_name(raw: Column, alias_map: Column) -> Column:
    """Display name of a raw language value (see module docs of the catalog build)."""
    key = F.lower(strip_ws(raw))
    return (F.when(key.isNull() | key.isin(UNKNOWN_LANGUAGE_TOKENS), F.lit("Unknown"))
            .when(F.map_contains_key(alias_map, key), F.element_at(alias_map, key))
            .otherwise(capitalize_letter_runs(key)))


def normalize_language(df: DataFrame, aliases: DataFrame, col: str = "original_language",
                       out: str | None = None) -> DataFrame:
    """Trimmed, lower-cased language looked up in ``aliases``; unknown spellings title-cased."""
    out = out or col
    return df.withColumn(out, language_name(F.col(col), alias_map_column(aliases)))


def runtime_final(df: DataFrame, max_minutes: float = MAX_RUNTIME) -> Column:
    """``runtime`` else ``average_runtime``, then NULL unless in (0, max]; absent columns count as NULL."""
    rt = F.coalesce(*[F.col(c) for c in RUNTIMES if c in df.columns], F.lit(None).cast("double"))
    return F.when((rt > 0) & (rt <= max_minutes), rt)


def resolve_runtime(df: DataFrame, max_minutes: float = MAX_RUNTIME) -> DataFrame:
    """Replace both runtimes by ``runtime_final``."""
    return df.withColumn("runtime_final", runtime_final(df, max_minutes)).drop(*RUNTIMES)


def split_compound_genres(c: Column) -> Column:
    """Genre list from joined text, reading `` & `` as a separator like ``, ``."""
    return F.split(F.replace(c, F.lit(" & "), F.lit(", ")), ", ")


def rescore_catalog(df: DataFrame, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Refill, renormalise, re-age and revalue over all rows; segments and flags stay per source."""
    df = impute_median(df, ["popularity", "vote_average"])
    df = df.withColumn("vote_count", F.coalesce(F.col("vote_count"), F.lit(0).cast("bigint")))
    return add_norms(df, as_of_year)


def merge_scored_sources(listing: DataFrame, show: DataFrame, aliases: DataFrame,
                         as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Union, dedupe, language, runtime, genres and catalog-wide rescoring."""
    merged = dedupe_titles(union_sources(listing, show))
    merged = normalize_language(merged, aliases)
    merged = resolve_runtime(merged)
    merged = merged.withColumn("genre_clean", split_compound_genres(F.col("genre_names")))
    if "original_title" not in merged.columns:
        merged = merged.withColumn("original_title", F.lit(None).cast("string"))
    return merged


def null_shares(df: DataFrame, threshold: float = SPARSE_THRESHOLD,
                protected: list[str] = PROTECTED_COLUMNS) -> DataFrame:
    """NULL share of every column (NaN counts as NULL) and whether the sparse rule drops it."""
    dtypes = dict(df.dtypes)

    def missing(c):
        isnull = F.col(c).isNull()
        if dtypes[c] in ("double", "float"):
            isnull = isnull | F.isnan(F.col(c))
        return F.sum(F.when(isnull, 1).otherwise(0))

    cols = list(df.columns)
    agg = df.agg(F.count(F.lit(1)).alias("_n"), *[missing(c).alias(f"_m{i}") for i, c in enumerate(cols)])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("m"))
                     for i, c in enumerate(cols)])
    out = agg.select("_n", F.explode(rows).alias("_r")).select(
        "_r.column_name", F.try_divide(F.col("_r.m").cast("double"), F.col("_n").cast("double")).alias("null_share"))
    return out.withColumn("dropped", (F.col("null_share") > threshold) & ~F.col("column_name").isin(protected))


def drop_sparse_columns(df: DataFrame, threshold: float = SPARSE_THRESHOLD,
                        protected: list[str] = PROTECTED_COLUMNS) -> DataFrame:
    """Drop unprotected columns whose NULL share is strictly above ``threshold``."""
    drop = [r["column_name"] for r in null_shares(df, threshold, protected).where("dropped").collect()]
    return df.drop(*drop)


def raw_language_values(entries: DataFrame, shows: DataFrame) -> DataFrame:
    """Distinct raw language values of both feeds, NULL included once."""
    return (entries.select(F.col("original_language").alias("raw_value"))
            .unionByName(shows.select(F.col("language").alias("raw_value"))).distinct())
