"""Jobs that turn the landed feeds in folder ``base`` into the catalog.

Every function takes ``(spark, base)``, where ``base`` holds the landed
tables (``listing_pages``, ``title_details``, ``show_pages`` and the
lookups), and returns a DataFrame.  Shared stages are written once per
state of the input through :mod:`marquee.plans.store`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import catalog as cat
from marquee.operators import cleaning, scoring
from marquee.plans.store import stage, table_root
from marquee.sources import feeds
from marquee.sources.keyed_store import DetailStore, current_detail_columns
from marquee.sources.tables import read_table


def _t(spark, base, name):
    return read_table(spark, base, name)


# -- feeds -------------------------------------------------------------------

def listing_entries(spark: SparkSession, base: str) -> DataFrame:
    """Every entry of every landed listing page, with page and 1-based position."""
    return feeds.listing_entries(_t(spark, base, "listing_pages"))


def genre_dimension(spark: SparkSession, base: str) -> DataFrame:
    """Genre id to name, built from the movie and tv genre lists."""
    return feeds.genre_dimension(_t(spark, base, "genre_lists"))


def resolve_genre_ids(spark: SparkSession, base: str) -> DataFrame:
    """Each listing entry's genre ids as names, in order, with ``unknown_<id>`` for misses."""
    return feeds.resolve_genre_ids(listing_entries(spark, base), genre_dimension(spark, base))


def attach_details(spark: SparkSession, base: str) -> DataFrame:
    """Listing entries paired with their current detail fetch; entries without one are dropped."""
    return feeds.attach_details(listing_entries(spark, base), _t(spark, base, "title_details"))


def raw_listing(spark: SparkSession, base: str) -> DataFrame:
    """The raw listing table, written once per state of the input."""
    return stage(spark, base, "raw_listing", lambda: feeds.ingest_listing_feed(
        _t(spark, base, "listing_pages"), _t(spark, base, "title_details"), _t(spark, base, "genre_lists")))


def raw_show(spark: SparkSession, base: str) -> DataFrame:
    """The raw show table, written once per state of the input."""
    return stage(spark, base, "raw_show", lambda: feeds.ingest_show_feed(_t(spark, base, "show_pages")))


def ingest_listing_feed(spark: SparkSession, base: str) -> DataFrame:
    """Whole listing ingest: landed pages, details and genre lists to one raw row per title."""
    return raw_listing(spark, base)


def ingest_show_feed(spark: SparkSession, base: str) -> DataFrame:
    """Whole show ingest: landed show pages to one raw row per show."""
    return raw_show(spark, base)


def feed_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Rows the two ingests drop, each with the reason it was rejected."""
    return stage(spark, base, "quarantine", lambda: feeds.feed_quarantine(
        _t(spark, base, "listing_pages"), _t(spark, base, "title_details"), _t(spark, base, "show_pages")))


def upsert_title_details(spark: SparkSession, base: str) -> DataFrame:
    """Detail fetches merged into a persistent current-detail table keyed by (content_type, id)."""
    store = DetailStore(spark, f"{table_root(spark, base)}/current_details")
    store.apply(_t(spark, base, "title_details"))
    return store.current().select(*current_detail_columns())


def normalize_language(spark: SparkSession, base: str) -> DataFrame:
    """Display name for every raw language value found in either feed."""
    raw = cat.raw_language_values(listing_entries(spark, base), feeds.show_elements(_t(spark, base, "show_pages")))
    return cat.normalize_language(raw, _t(spark, base, "language_aliases"), "raw_value", "language")


# -- cleaning and scoring ------------------------------------------------------

def clean_listing_source(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned listing rows: trimmed, null words removed, ranges checked, gaps filled."""
    return stage(spark, base, "clean_listing", lambda: cleaning.clean_listing_source(raw_listing(spark, base)))


def clean_show_source(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned show rows: trimmed, type aliases folded, ranges checked, gaps filled."""
    return stage(spark, base, "clean_show", lambda: cleaning.clean_show_source(raw_show(spark, base)))


def scored_listing(spark: SparkSession, base: str) -> DataFrame:
    return stage(spark, base, "scored_listing", lambda: scoring.score_source(
        clean_listing_source(spark, base), "listing", exposure="popularity"))


def scored_show(spark: SparkSession, base: str) -> DataFrame:
    return stage(spark, base, "scored_show", lambda: scoring.score_source(
        clean_show_source(spark, base), "show", exposure="visibility_score"))


def score_sources(spark: SparkSession, base: str) -> DataFrame:
    """Per-source marketing scores, segments and flags of every cleaned title."""
    cols = scoring.SCORE_COLUMNS
    return scored_listing(spark, base).select(*cols).unionByName(scored_show(spark, base).select(*cols))


def approx_score_thresholds(spark: SparkSession, base: str) -> DataFrame:
    """Sketch-based per-source thresholds of segments and flags, for very large catalogs."""
    listing = scored_listing(spark, base).select("source", "popularity", "vote_average", "visibility_score",
                                                 "engagement_score", "business_value_score")
    show = scored_show(spark, base).select(*listing.columns)
    return scoring.approx_score_thresholds(listing.unionByName(show))


# -- catalog -------------------------------------------------------------------

def _merged(spark, base):
    return cat.merge_scored_sources(scored_listing(spark, base), scored_show(spark, base),
                                    _t(spark, base, "language_aliases"))


def catalog(spark: SparkSession, base: str) -> DataFrame:
    """The catalog: one scored row per title_id, written once per state of the input."""
    def build():
        merged = stage(spark, base, "merged", lambda: _merged(spark, base))
        return cat.rescore_catalog(merged).select(*cat.CATALOG_COLUMNS)
    return stage(spark, base, "catalog", build)


def build_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Whole catalog build; the table is also registered for SQL as ``titles``."""
    df = catalog(spark, base)
    df.createOrReplaceTempView("titles")
    return df


def cross_source_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Titles the catalog dedupe removes, each with the title it lost to."""
    return cat.dedupe_losers(cat.union_sources(scored_listing(spark, base), scored_show(spark, base)))


def drop_sparse_columns(spark: SparkSession, base: str) -> DataFrame:
    """NULL share of every merged column and whether the sparse-column rule drops it."""
    merged = cat.dedupe_titles(cat.union_sources(scored_listing(spark, base), scored_show(spark, base)))
    return cat.null_shares(merged.withColumn("runtime_final", cat.runtime_final(merged)))


def catalog_columns(spark: SparkSession, base: str, *cols: str) -> DataFrame:
    return catalog(spark, base).select(*(cols or ["*"]))




# -- reference SQL ---------------------------------------------------------------------

_SQL_DIR = os.path.dirname(os.path.abspath(__file__))


def _sql_file(name: str) -> str:
    with open(f"{_SQL_DIR}/{name}.sql", encoding="utf-8") as fh:
        lines = [ln for ln in fh.read().splitlines() if not ln.startswith("--")]
    return "\n".join(lines).strip()


def reference_sql(name: str) -> str:
    """DuckDB SQL over the landed tables (as views) that states the result of ``name``.

    ``build_catalog`` is composed with the two raw-table statements; the
    catalog-level counts read the composed catalog as ``titles``.
    """
    if name in ("ingest_listing_feed", "ingest_show_feed"):
        return _sql_file(name)
    if name in feed_sql():
        return feed_sql()[name]
    catalog_sql = ("WITH raw_listing AS (" + _sql_file("ingest_listing_feed") + "), raw_show AS ("
                   + _sql_file("ingest_show_feed") + "),\n" + _sql_file("build_catalog")[len("WITH"):])
    if name == "build_catalog":
        return catalog_sql
    if name in SOURCE_STAGE_SQL:
        ctes = catalog_sql[:catalog_sql.rindex("\nSELECT ")]
        return ctes + "\n" + SOURCE_STAGE_SQL[name]
    body = CATALOG_COUNT_SQL.get(name) or report_sql()[name]
    head = f"WITH titles AS ({catalog_sql})"
    if "serving" in body and name != "serving_catalog":
        head += f", serving AS ({report_sql()['serving_catalog']})"
    if body.lstrip().upper().startswith("WITH"):
        return head + ",\n" + body.lstrip()[len("WITH"):]
    return f"{head}\n{body}"


def report_sql() -> dict[str, str]:
    """The report statements of ``report_queries.sql`` by query name."""
    return _named_blocks("report_queries.sql")


# Per-source stages read from the catalog statement's CTEs (lclean, sclean, scored).
SOURCE_STAGE_SQL = {
    "clean_listing_source": "SELECT * FROM lclean",
    "clean_show_source": "SELECT * FROM sclean",
    "score_sources": "SELECT title_id, source, title_age, is_recent, pn AS popularity_norm, vn AS vote_count_norm, "
                     "an AS vote_average_norm, fr AS freshness_score, visibility_score, engagement_score, "
                     "audience_reception_score, value0 AS business_value_score, marketing_segment, hidden_gem, "
                     "tentpole_content FROM scored",
    "cross_source_duplicates": "SELECT title_id, title, release_year, content_type, kept_title_id, cross_source FROM ("
                               "SELECT *, first_value(title_id) OVER w AS kept_title_id, "
                               "first_value(source) OVER w <> source AS cross_source, row_number() OVER w AS rn2_ "
                               "FROM scored WINDOW w AS (PARTITION BY title, release_year, content_type ORDER BY "
                               "CASE WHEN source = 'listing' THEN 0 ELSE 1 END, ingest_seq, title_id)) WHERE rn2_ > 1",
}

# Counts over the catalog, stated in SQL as the reports compute them.
CATALOG_COUNT_SQL = {
    "releases_per_year": "SELECT release_year, COUNT(*) AS titles FROM titles WHERE release_year IS NOT NULL "
                         "GROUP BY release_year",
    "source_type_crosstab": "SELECT source, COUNT(*) FILTER (WHERE content_type = 'movie') AS movie, "
                            "COUNT(*) FILTER (WHERE content_type = 'tv') AS tv FROM titles "
                            "WHERE source IS NOT NULL GROUP BY source",
    "catalog_health": "SELECT COUNT(*) AS titles, COUNT(DISTINCT content_type) AS content_types, "
                      "COUNT(DISTINCT source) AS sources, MIN(release_year) AS first_year, "
                      "MAX(release_year) AS last_year FROM titles",
    "value_band_counts": "SELECT CASE WHEN business_value_score IS NULL THEN 'Unknown' "
                         "WHEN business_value_score >= 75 THEN 'High commercial potential' "
                         "WHEN business_value_score >= 55 THEN 'Medium-high potential' "
                         "WHEN business_value_score >= 40 THEN 'Moderate potential' "
                         "ELSE 'Lower potential' END AS band, COUNT(*) AS titles FROM titles GROUP BY band",
}

REFERENCE_SQL_QUERIES = ["ingest_listing_feed", "ingest_show_feed", "build_catalog", *SOURCE_STAGE_SQL,
                         *CATALOG_COUNT_SQL]


def feed_sql() -> dict[str, str]:
    """The feed-level statements of ``feed_queries.sql`` by query name."""
    return _named_blocks("feed_queries.sql")


def _named_blocks(filename: str) -> dict[str, str]:
    with open(f"{_SQL_DIR}/{filename}", encoding="utf-8") as fh:
        text = fh.read()
    out: dict[str, list[str]] = {}
    current = None
    for line in text.splitlines():
        if line.startswith("-- name: "):
            current = line[len("-- name: "):].strip()
            out[current] = []
        elif current and not line.startswith("--"):
            out[current].append(line)
    return {k: "\n".join(v).strip() for k, v in out.items()}
