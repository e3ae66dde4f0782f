"""Ingest, cleaning and catalog laws on the small odd tables (nulls, copies, repeated keys)."""

import os

import pytest
from pyspark.sql import functions as F

from marquee.plans import build, reports, themes


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def test_listing_entries_count_copies_once(spark, odd):
    pages = spark.read.parquet(os.path.join(odd, "listing_pages.parquet"))
    distinct = pages.dropDuplicates(["request_id"])
    expect = distinct.select(F.sum(F.coalesce(F.size("results"), F.lit(0))).alias("n")).first()["n"]
    expect = distinct.select(F.sum(F.when(F.size("results") > 0, F.size("results")).otherwise(0))).first()[0]
    assert build.listing_entries(spark, odd).count() == expect


def test_raw_listing_one_row_per_key_and_seq(spark, odd):
    raw = build.ingest_listing_feed(spark, odd)
    assert raw.count() == raw.select("content_type", "id").distinct().count()
    assert raw.where(F.col("title").isNull() | (F.trim("title") == "")).count() == 0
    for r in raw.groupBy("content_type").agg(F.count("*").alias("n"), F.min("ingest_seq").alias("lo"),
                                             F.max("ingest_seq").alias("hi"),
                                             F.count_distinct("ingest_seq").alias("d")).collect():
        assert (r["lo"], r["hi"], r["d"]) == (1, r["n"], r["n"])


def test_quarantine_and_kept_cover_every_entry(spark, odd):
    entries = build.listing_entries(spark, odd).count()
    q = build.feed_quarantine(spark, odd)
    kept = build.ingest_listing_feed(spark, odd).count()
    assert q.where(F.col("feed") == "listing").count() + kept == entries
    shows = build.ingest_show_feed(spark, odd).count()
    from marquee.sources.feeds import show_elements
    from marquee.sources.tables import read_table
    elements = show_elements(read_table(spark, odd, "show_pages")).count()
    assert q.where(F.col("feed") == "show").count() + shows == elements


def test_catalog_keys_and_score_ranges(spark, odd):
    cat = build.catalog(spark, odd)
    n = cat.count()
    assert n == cat.select("title_id").distinct().count()
    assert n == cat.groupBy("title", "release_year", "content_type").count().count()
    for c in ["visibility_score", "engagement_score", "audience_reception_score", "business_value_score"]:
        lo, hi = cat.agg(F.min(c), F.max(c)).first()
        assert lo >= 0 and hi <= 100 + 1e-9
    assert cat.where((F.col("source") == "show") & F.col("original_title").isNotNull()).count() == 0


def test_dedupe_prefers_listing_rows(spark, odd):
    losers = build.cross_source_duplicates(spark, odd)
    kept = build.catalog(spark, odd).select(F.col("title_id").alias("kept_title_id"))
    assert losers.join(kept, "kept_title_id", "left_anti").count() == 0
    assert losers.where(F.col("cross_source") & F.col("title_id").startswith("listing")).count() == 0


def test_category_counts_sum_to_catalog(spark, odd):
    n = build.catalog(spark, odd).count()
    for r in reports.category_counts(spark, odd).groupBy("dimension").agg(F.sum("titles").alias("s")).collect():
        assert r["s"] == n


def test_upsert_is_idempotent_and_order_free(spark, odd, scratch):
    from marquee.sources.keyed_store import DetailStore
    from marquee.sources.tables import read_table
    details = read_table(spark, odd, "title_details")
    early = details.where(F.col("fetched_at") < F.lit("2026-06-01"))
    late = details.where(~(F.col("fetched_at") < F.lit("2026-06-01")) | F.col("fetched_at").isNull())
    a, b = DetailStore(spark, f"{scratch}/a"), DetailStore(spark, f"{scratch}/b")
    a.apply(early)
    a.apply(late)
    a.apply(early)
    b.apply(late)
    b.apply(early)
    cols = [c for c in a.current().columns]
    ta, tb = a.current().select(*cols), b.current().select(*cols)
    assert ta.exceptAll(tb).count() == 0 and tb.exceptAll(ta).count() == 0
    assert ta.count() == details.select("content_type", "id").distinct().count()
    batch = build.upsert_title_details(spark, odd).select(*cols)
    assert batch.exceptAll(ta).count() == 0


def test_facet_positions_are_dense(spark, odd):
    f = themes.facet_values(spark, odd)
    for r in f.groupBy("facet").agg(F.count("*").alias("n"), F.max("position").alias("m")).collect():
        assert r["n"] == r["m"]
