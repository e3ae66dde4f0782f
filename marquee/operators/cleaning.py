"""Per-source cleaning: trim, null words, required title, range checks and fills.

Each function is one pass of column expressions plus one statistics pass for
the median fills; rows never move between partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import nan_to_null, strip_and_null
from marquee.operators.stats import QuantileSpec, exact_quantiles, stat_literal

LISTING_TEXT = [
    "title", "original_title", "content_type", "genre_names", "original_language", "overview",
    "origin_country", "status", "original_name", "homepage", "imdb_id", "production_companies",
    "production_countries", "spoken_languages",
]

SHOW_TEXT = [
    "title", "content_type", "genre_names", "original_language", "overview", "origin_country",
    "status", "network", "web_channel", "official_site", "imdb_id",
]

# Spellings of the tv type used by the show feed.
TV_ALIASES = ["tv show", "show", "series"]

NO_OVERVIEW = "No overview available"
UNKNOWN = "Unknown"


def trim_and_null_words(df: DataFrame, cols: list[str]) -> DataFrame:
    """Strip outer Unicode white space, then turn null words into NULL, in the listed columns present."""
    present = [c for c in cols if c in df.columns]
    return df.withColumns({c: strip_and_null(F.col(c)) for c in present})


def _between_or_null(c, lo=None, hi=None):
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (c >= lo)
    if hi is not None:
        cond = cond & (c <= hi)
    return F.when(cond, c)


def impute_median(df: DataFrame, cols: list[str], by: str | None = None) -> DataFrame:
    """Fill NULLs with the exact, interpolated median of each column's non-NULL values."""
    stats = exact_quantiles(df, [QuantileSpec(c, c, 0.5) for c in cols], by)
    return df.withColumns({c: F.coalesce(F.col(c), stat_literal(by, stats, c)) for c in cols})


def clean_listing_source(raw: DataFrame) -> DataFrame:
    """Cleaned listing rows: one per input row with a title, ranges checked, gaps filled."""
    df = trim_and_null_words(raw, LISTING_TEXT).where(F.col("title").isNotNull())
    pop = nan_to_null(F.col("popularity"))
    rating = nan_to_null(F.col("vote_average"))
    df = df.withColumns({
        "popularity": _between_or_null(pop, lo=0),
        "vote_average": _between_or_null(rating, 0, 10),
        "vote_count": _between_or_null(F.col("vote_count"), lo=0),
        "runtime": nan_to_null(F.col("runtime")),
    })
    df = df.fillna({"genre_names": UNKNOWN, "origin_country": UNKNOWN, "status": UNKNOWN,
                    "original_language": "unknown", "overview": NO_OVERVIEW})
    df = df.withColumn("vote_count", F.coalesce(F.col("vote_count"), F.lit(0).cast("bigint")))
    return impute_median(df, ["popularity", "vote_average"]).select(*raw.columns)


def normalize_content_type(c, default: str = "tv"):
    low = F.lower(c)
    return F.when(low.isNull() | low.isin(TV_ALIASES), F.lit(default)).otherwise(low)


def clean_show_source(raw: DataFrame) -> DataFrame:
    """Cleaned show rows: type aliases folded to ``tv``, ranges checked, gaps filled."""
    df = trim_and_null_words(raw, SHOW_TEXT).where(F.col("title").isNotNull())
    df = df.withColumns({
        "content_type": normalize_content_type(F.col("content_type")),
        "vote_average": _between_or_null(nan_to_null(F.col("vote_average")), 0, 10),
        "runtime": _between_or_null(nan_to_null(F.col("runtime")), lo=0),
        "average_runtime": _between_or_null(nan_to_null(F.col("average_runtime")), lo=0),
    })
    df = df.fillna({"genre_names": UNKNOWN, "origin_country": UNKNOWN, "status": UNKNOWN,
                    "network": UNKNOWN, "web_channel": UNKNOWN,
                    "original_language": "unknown", "overview": NO_OVERVIEW})
    df = df.withColumns({
        "popularity": F.coalesce(nan_to_null(F.col("popularity")), F.lit(0.0)),
        "vote_count": F.coalesce(F.col("vote_count"), F.lit(0).cast("bigint")),
    })
    return impute_median(df, ["vote_average"]).select(*raw.columns)
