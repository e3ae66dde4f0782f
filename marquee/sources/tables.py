"""Declared schemas of the landed feeds and lookups, and how to read them.

Feeds land as files (JSON or Parquet) under a folder; every reader declares
its schema, so no inference pass runs over the data and malformed fields
become NULL instead of changing the table's type.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

LISTING_ENTRY_STRUCT = (
    "struct<id:bigint, title:string, name:string, release_date:string, first_air_date:string, "
    "genre_ids:array<int>, origin_country:array<string>, original_language:string, "
    "popularity:double, vote_average:double, vote_count:bigint, overview:string, adult:boolean>"
)

LISTING_PAGES_DDL = (
    "request_id bigint, content_type string, page int, fetched_at timestamp, "
    f"results array<{LISTING_ENTRY_STRUCT}>"
)

TITLE_DETAILS_DDL = (
    "request_id bigint, content_type string, id bigint, fetched_at timestamp, "
    "original_title string, original_name string, genres array<struct<name:string>>, "
    "origin_country array<string>, overview string, tagline string, status string, "
    "runtime double, number_of_seasons int, number_of_episodes int, homepage string, "
    "imdb_id string, production_companies array<struct<name:string>>, "
    "production_countries array<struct<iso_3166_1:string>>, "
    "spoken_languages array<struct<english_name:string>>"
)

SHOW_DDL = (
    "struct<id:bigint, name:string, genres:array<string>, language:string, "
    "rating:struct<average:double>, premiered:string, summary:string, status:string, "
    "runtime:double, averageRuntime:double, "
    "network:struct<name:string, country:struct<code:string>>, "
    "webChannel:struct<name:string>, officialSite:string, "
    "externals:struct<imdb:string, thetvdb:bigint>>"
)

SHOW_PAGES_DDL = f"request_id bigint, page int, fetched_at timestamp, status_code int, shows array<{SHOW_DDL}>"

GENRE_LISTS_DDL = "content_type string, fetched_at timestamp, genres array<struct<id:int, name:string>>"
LANGUAGE_ALIASES_DDL = "alias string, language string"
TOPIC_LEXICON_DDL = "topic string, keyword string, topic_order int"
STOP_WORDS_DDL = "word string"
SYNOPSIS_REQUESTS_DDL = "query_id bigint, submitted_at timestamp, synopsis string, content_type string, top_n int"
TITLE_REQUESTS_DDL = "request_id bigint, requested_at timestamp, title string"
PARTNER_VIEWING_DDL = "row_id bigint, reported_at timestamp, imdb_id string, watch_hours double"

SCHEMAS = {
    "listing_pages": LISTING_PAGES_DDL,
    "title_details": TITLE_DETAILS_DDL,
    "show_pages": SHOW_PAGES_DDL,
    "genre_lists": GENRE_LISTS_DDL,
    "language_aliases": LANGUAGE_ALIASES_DDL,
    "topic_lexicon": TOPIC_LEXICON_DDL,
    "stop_words": STOP_WORDS_DDL,
    "synopsis_requests": SYNOPSIS_REQUESTS_DDL,
    "title_requests": TITLE_REQUESTS_DDL,
    "partner_viewing": PARTNER_VIEWING_DDL,
}


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under folder ``base`` (``name.parquet`` or ``name``)."""
    p = os.path.join(base, f"{name}.parquet")
    if base.startswith(("/", "file:")) and not os.path.exists(p.replace("file:", "")):
        return os.path.join(base, name)
    return p


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a landed table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base, name))


def read_landed(spark: SparkSession, path: str, name: str, fmt: str = "json") -> DataFrame:
    """Read landed files of feed ``name`` in ``fmt`` (json or parquet) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).format(fmt).load(path)
