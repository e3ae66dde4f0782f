"""Flatten the two landed title feeds into one raw row per title.

The listing feed lands pages of up to 20 entries plus one detail record per
fetch; the show feed lands pages of up to 250 shows.  Both feeds re-land
pages (exact copies share a ``request_id``), repeat ids across pages, and
arrive out of order, so every step here is order-independent:

* copies collapse by ``request_id``;
* "first entry of a key" is the minimum of (page, position, request_id),
  computed as a grouped aggregate with map-side partial aggregation, so a hot
  key (a title present on every crawl) never lands whole in one task;
* arrival rank (``ingest_seq``) comes from a range sort with per-partition
  offsets, not from a window over every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.text import blank_to_null, is_blank, join_non_empty, strict_date, strip_html

LISTING_SOURCE = "listing"
SHOW_SOURCE = "show"

ENTRY_FIELDS = [
    "id", "title", "name", "release_date", "first_air_date", "genre_ids", "origin_country",
    "original_language", "popularity", "vote_average", "vote_count", "overview", "adult",
]

RAW_LISTING_COLUMNS = [
    "source", "id", "content_type", "title", "original_title", "genre_ids", "genre_names",
    "original_language", "popularity", "vote_average", "vote_count", "release_date",
    "release_year", "overview", "adult", "origin_country", "status", "runtime",
    "number_of_seasons", "number_of_episodes", "original_name", "homepage", "imdb_id",
    "production_companies", "production_countries", "spoken_languages", "ingest_seq",
]

RAW_SHOW_COLUMNS = [
    "source", "id", "content_type", "title", "genre_names", "original_language", "popularity",
    "vote_average", "vote_count", "release_date", "release_year", "overview", "origin_country",
    "status", "runtime", "average_runtime", "network", "web_channel", "official_site",
    "imdb_id", "tvdb_id", "ingest_seq",
]

DETAIL_FIELDS = [
    "original_title", "original_name", "genres", "origin_country", "overview", "tagline",
    "status", "runtime", "number_of_seasons", "number_of_episodes", "homepage", "imdb_id",
    "production_companies", "production_countries", "spoken_languages",
]


def distinct_landings(df: DataFrame) -> DataFrame:
    """One row per ``request_id``: re-landed copies of a file count once."""
    return df.dropDuplicates(["request_id"])


def first_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The row with the smallest ``order`` tuple per key, as one grouped aggregate.

    ``min`` over a struct is decomposable, so each map task forwards at most one
    row per key and a hot key costs no more than any other.
    """
    payload = [c for c in df.columns if c not in keys]
    best = F.min(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                          F.struct(*payload).alias("_row")))
    return df.groupBy(*keys).agg(best.alias("_best")).select(*keys, "_best._row.*")


def rank_by_page(df: DataFrame, partition: str | None = None, page: str = "page",
                 position: str = "position", tie: str = "request_id", out: str = "ingest_seq") -> DataFrame:
    """1-based rank by (page, position) within ``partition``, without a global window.

    Rows are range-sorted by Spark and numbered with per-partition offsets
    (see :mod:`marquee.operators.ranking`), so no task holds a whole feed.
    """
    from marquee.operators.ranking import global_positions
    return global_positions(df, [F.col(page).asc(), F.col(position).asc(), F.col(tie).asc()], out,
                            partition=partition)


# ---------------------------------------------------------------------------
# Listing feed
# ---------------------------------------------------------------------------

def listing_entries(pages: DataFrame, copies: bool = False) -> DataFrame:
    """One row per result entry of every landed listing page, with its 1-based position.

    ``copies`` keeps those of re-landed pages, for steps that ignore them, and saves a shuffle of whole pages.
    """
    exploded = (pages if copies else distinct_landings(pages)).select(
        "request_id", "content_type", "page", "fetched_at",
        F.posexplode("results").alias("_pos", "_e"),
    )
    return exploded.select(
        "request_id", "content_type", "page", "fetched_at",
        (F.col("_pos") + 1).cast("int").alias("position"),
        *[F.col(f"_e.{f}").alias(f) for f in ENTRY_FIELDS],
    )


def genre_dimension(genre_lists: DataFrame) -> DataFrame:
    """Genre id to name; the tv list wins a shared id, and a repeated id keeps its last position."""
    entries = genre_lists.select(
        F.when(F.col("content_type") == "tv", 1).otherwise(0).alias("_prio"),
        F.posexplode("genres").alias("_pos", "_g"),
    ).where(F.col("_g.id").isNotNull())
    return entries.groupBy(F.col("_g.id").alias("genre_id")).agg(
        F.max_by(F.col("_g.name"), F.struct("_prio", "_pos")).alias("name")
    )


def genre_map_column(dimension: DataFrame) -> Column:
    """The genre dimension, a lookup of fixed size, as a literal map."""
    rows = dimension.collect()
    if not rows:
        return F.create_map().cast("map<int,string>")
    return F.map_from_arrays(
        F.array(*[F.lit(r["genre_id"]) for r in rows]).cast("array<int>"),
        F.array(*[F.lit(r["name"]) for r in rows]).cast("array<string>"),
    )


def _names_from_ids(ids: Column, genre_map: Column) -> Column:
    return F.transform(
        F.coalesce(ids, F.array().cast("array<int>")),
        lambda x: F.when(F.map_contains_key(genre_map, x), F.element_at(genre_map, x)).otherwise(
            F.concat(F.lit("unknown_"), F.coalesce(x.cast("string"), F.lit("null")))
        ),
    )


def resolve_genre_ids(entries: DataFrame, dimension: DataFrame) -> DataFrame:
    """Each entry's genre ids mapped, in order, to names; a miss gives ``unknown_<id>``."""
    names = _names_from_ids(F.col("genre_ids"), genre_map_column(dimension))
    return entries.select("request_id", "position", "content_type", "id", names.alias("genre_names_from_ids"))


def current_details(details: DataFrame) -> DataFrame:
    """Latest detail fetch per (content_type, id): latest ``fetched_at``, then highest ``request_id``.

    ``fetch_count`` is the number of distinct requests seen for the key.
    """
    payload = [c for c in details.columns if c not in ("content_type", "id", "request_id", "fetched_at")]
    best = F.max(F.struct("fetched_at", "request_id", F.struct(*payload).alias("_row")))
    g = details.groupBy("content_type", "id").agg(
        best.alias("_b"), F.count_distinct("request_id").alias("fetch_count"))
    return g.select("content_type", "id", F.col("_b.request_id").alias("request_id"),
                    F.col("_b.fetched_at").alias("fetched_at"), "fetch_count", "_b._row.*")


def attach_details(entries: DataFrame, details: DataFrame) -> DataFrame:
    """Listing entries that have a detail record, with the request and time of the current one."""
    latest = F.max(F.struct("fetched_at", "request_id"))
    cur = details.groupBy("content_type", "id").agg(latest.alias("_b")).select(
        "content_type", "id", F.col("_b.request_id").alias("detail_request_id"),
        F.col("_b.fetched_at").alias("detail_fetched_at"))
    return entries.join(cur, ["content_type", "id"], "inner").select(
        "request_id", "position", "content_type", "id", "detail_request_id", "detail_fetched_at")


def _title_else_name() -> Column:
    return F.coalesce(blank_to_null(F.col("title")), F.col("name"))


def flatten_listing(entries_with_detail: DataFrame, genre_map: Column) -> DataFrame:
    """Map one listing entry plus its detail (columns prefixed ``d_``) to a raw title row."""
    d_genres = F.filter(F.transform(F.coalesce(F.col("d_genres"), F.array()), lambda g: g["name"]),
                        lambda n: n.isNotNull() & (n != ""))
    resolved = _names_from_ids(F.col("genre_ids"), genre_map)
    genre_names = join_non_empty(F.when(F.size(d_genres) > 0, d_genres).otherwise(resolved), ", ")
    origin = F.when(F.size(F.coalesce(F.col("d_origin_country"), F.array())) > 0, F.col("d_origin_country")) \
        .otherwise(F.col("origin_country"))
    date_text = F.coalesce(blank_to_null(F.col("release_date")), F.col("first_air_date"))

    def names(col: str, field: str) -> Column:
        vals = F.filter(F.transform(F.coalesce(F.col(col), F.array()), lambda s: s[field]),
                        lambda n: n.isNotNull() & (n != ""))
        return join_non_empty(vals, ", ")

    release = strict_date(date_text)
    return entries_with_detail.select(
        F.lit(LISTING_SOURCE).alias("source"),
        "id", "content_type",
        _title_else_name().alias("title"),
        F.coalesce(blank_to_null(F.col("d_original_title")), F.col("d_original_name")).alias("original_title"),
        "genre_ids",
        genre_names.alias("genre_names"),
        "original_language", "popularity", "vote_average", "vote_count",
        release.alias("release_date"),
        F.year(release).alias("release_year"),
        "overview", "adult",
        join_non_empty(origin, ", ").alias("origin_country"),
        F.col("d_status").alias("status"),
        F.col("d_runtime").alias("runtime"),
        F.col("d_number_of_seasons").alias("number_of_seasons"),
        F.col("d_number_of_episodes").alias("number_of_episodes"),
        F.col("d_original_name").alias("original_name"),
        F.col("d_homepage").alias("homepage"),
        F.col("d_imdb_id").alias("imdb_id"),
        names("d_production_companies", "name").alias("production_companies"),
        names("d_production_countries", "iso_3166_1").alias("production_countries"),
        names("d_spoken_languages", "english_name").alias("spoken_languages"),
        "page", "position", "request_id",
    )


def ingest_listing_feed(pages: DataFrame, details: DataFrame, genre_lists: DataFrame) -> DataFrame:
    """Raw listing table: one row per (content_type, id) that has a detail and a title."""
    entries = listing_entries(pages, copies=True)
    first = first_per_key(entries, ["content_type", "id"], ["page", "position", "request_id"])
    return raw_listing(first, current_details(details), genre_lists)


def raw_listing(first: DataFrame, current: DataFrame, genre_lists: DataFrame) -> DataFrame:
    """The raw listing table from the first entry and the current detail of each (content_type, id)."""
    cur = current.select("content_type", "id", *[F.col(c).alias(f"d_{c}") for c in DETAIL_FIELDS])
    joined = first.join(cur, ["content_type", "id"], "inner")
    gmap = genre_map_column(genre_dimension(genre_lists))
    flat = flatten_listing(joined, gmap).where(~is_blank(F.col("title")))
    ranked = rank_by_page(flat, "content_type")
    return ranked.select(*RAW_LISTING_COLUMNS)


# ---------------------------------------------------------------------------
# Show feed
# ---------------------------------------------------------------------------

SHOW_FIELDS = ["id", "name", "genres", "language", "rating", "premiered", "summary", "status",
               "runtime", "averageRuntime", "network", "webChannel", "officialSite", "externals"]


def show_elements(show_pages: DataFrame, copies: bool = False) -> DataFrame:
    """One row per show of every successful (status 200) landed page, with its position.

    ``copies`` keeps those of re-landed pages, as in :func:`listing_entries`.
    """
    ok = (show_pages if copies else distinct_landings(show_pages)).where(F.col("status_code") == 200)
    ex = ok.select("request_id", "page", "fetched_at", F.posexplode("shows").alias("_pos", "_s"))
    return ex.select("request_id", "page", "fetched_at",
                     (F.col("_pos") + 1).cast("int").alias("position"),
                     *[F.col(f"_s.{f}").alias(f) for f in SHOW_FIELDS])


def flatten_show(elements: DataFrame) -> DataFrame:
    release = strict_date(F.col("premiered"))
    return elements.select(
        F.lit(SHOW_SOURCE).alias("source"), "id", F.lit("tv").alias("content_type"),
        F.col("name").alias("title"),
        F.array_join(F.col("genres"), ", ").alias("genre_names"),
        F.col("language").alias("original_language"),
        F.lit(None).cast("double").alias("popularity"),
        F.col("rating.average").alias("vote_average"),
        F.lit(None).cast("bigint").alias("vote_count"),
        release.alias("release_date"), F.year(release).alias("release_year"),
        strip_html(F.col("summary")).alias("overview"),
        F.col("network.country.code").alias("origin_country"),
        "status", "runtime", F.col("averageRuntime").alias("average_runtime"),
        F.col("network.name").alias("network"), F.col("webChannel.name").alias("web_channel"),
        F.col("officialSite").alias("official_site"), F.col("externals.imdb").alias("imdb_id"),
        F.col("externals.thetvdb").alias("tvdb_id"),
        "page", "position", "request_id",
    )


def ingest_show_feed(show_pages: DataFrame) -> DataFrame:
    """Raw show table: one row per show id with a name, HTML stripped from summaries."""
    return raw_shows(first_per_key(show_elements(show_pages, copies=True), ["id"], ["page", "position", "request_id"]))


def raw_shows(first: DataFrame) -> DataFrame:
    """The raw show table from the first entry of each show."""
    flat = flatten_show(first).where(~is_blank(F.col("title")))
    return rank_by_page(flat).select(*RAW_SHOW_COLUMNS)


# ---------------------------------------------------------------------------
# Rejected rows
# ---------------------------------------------------------------------------

def feed_quarantine(pages: DataFrame, details: DataFrame, show_pages: DataFrame) -> DataFrame:
    """Every listing entry or show element that the ingests drop, with the first reason that applies."""
    entries = listing_entries(pages)
    has_detail = details.select("content_type", "id").distinct().withColumn("_has", F.lit(True))
    firsts = entries.groupBy("content_type", "id").agg(
        F.min(F.struct("page", "position", "request_id")).alias("_first"))
    e = entries.join(has_detail, ["content_type", "id"], "left").join(firsts, ["content_type", "id"], "left")
    is_first = (F.col("_first.page").eqNullSafe(F.col("page")) & (F.col("_first.position") == F.col("position"))
                & (F.col("_first.request_id") == F.col("request_id")))
    listing_reason = (F.when(F.col("_has").isNull(), "no_detail")
                      .when(~is_first, "duplicate_key")
                      .when(is_blank(_title_else_name()), "missing_title"))
    listing = e.select(F.lit(LISTING_SOURCE).alias("feed"), "request_id", "position", "content_type", "id",
                       listing_reason.alias("reason"))

    shows = show_elements(show_pages)
    sfirst = shows.groupBy("id").agg(F.min(F.struct("page", "position", "request_id")).alias("_first"))
    s = shows.join(sfirst, "id", "left")
    s_first = ((F.col("_first.page") == F.col("page")) & (F.col("_first.position") == F.col("position"))
               & (F.col("_first.request_id") == F.col("request_id")))
    show_reason = F.when(~s_first, "duplicate_key").when(is_blank(F.col("name")), "missing_title")
    show = s.select(F.lit(SHOW_SOURCE).alias("feed"), "request_id", "position", F.lit("tv").alias("content_type"),
                    "id", show_reason.alias("reason"))
    return listing.unionByName(show).where(F.col("reason").isNotNull())
