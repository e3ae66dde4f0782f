"""The Spark jobs equal their reference DuckDB statements, value for value, on sf0.01 and the odd tables."""

import glob
import math
import os

import duckdb
import pytest

from marquee.plans import build, reports

KEYS = {
    "ingest_listing_feed": ["content_type", "id"],
    "ingest_show_feed": ["id"],
    "build_catalog": ["title_id"],
    "clean_listing_source": ["content_type", "id"],
    "clean_show_source": ["id"],
    "score_sources": ["title_id"],
    "cross_source_duplicates": ["title_id"],
    "genre_dimension": ["genre_id"],
    "normalize_language": ["raw_value"],
    "feed_quarantine": ["feed", "request_id", "position"],
    "listing_entries": ["request_id", "position"],
    "resolve_genre_ids": ["request_id", "position"],
    "attach_details": ["request_id", "position"],
    "releases_per_year": ["release_year"],
    "source_type_crosstab": ["source"],
    "catalog_health": [],
    "value_band_counts": ["band"],
}

JOBS = {
    "ingest_listing_feed": build.ingest_listing_feed,
    "ingest_show_feed": build.ingest_show_feed,
    "build_catalog": build.build_catalog,
    "clean_listing_source": build.clean_listing_source,
    "clean_show_source": build.clean_show_source,
    "score_sources": build.score_sources,
    "cross_source_duplicates": build.cross_source_duplicates,
    "genre_dimension": build.genre_dimension,
    "normalize_language": build.normalize_language,
    "feed_quarantine": build.feed_quarantine,
    "listing_entries": build.listing_entries,
    "resolve_genre_ids": build.resolve_genre_ids,
    "attach_details": build.attach_details,
    "releases_per_year": reports.releases_per_year,
    "source_type_crosstab": reports.source_type_crosstab,
    "catalog_health": reports.catalog_health,
    "value_band_counts": reports.value_band_counts,
}


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= 1e-9 * max(1.0, abs(b)) or (math.isinf(a) and a == b)
    return a == b


def _norm(v):
    if hasattr(v, "tolist"):
        v = v.tolist()
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if hasattr(v, "date") and not isinstance(v, str) and hasattr(v, "hour"):
        return v.date()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    return v


def _rows(records, cols, keys):
    out = [tuple(_norm(r[c]) for c in cols) for r in records]
    idx = [cols.index(k) for k in keys]
    return sorted(out, key=lambda t: tuple(str(t[i]) for i in idx))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", list(KEYS))
def test_job_equals_reference_sql(spark, data_dir, folder, name):
    base = os.path.join(data_dir, folder)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in glob.glob(os.path.join(base, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM read_parquet('{f}')")
    ref = con.execute(build.reference_sql(name))
    cols = [d[0] for d in ref.description]
    ref_rows = [dict(zip(cols, r)) for r in ref.fetchall()]
    mine = JOBS[name](spark, base)
    assert mine.columns == cols
    got = _rows([r.asDict() for r in mine.collect()], cols, KEYS[name])
    exp = _rows(ref_rows, cols, KEYS[name])
    assert len(got) == len(exp)
    assert got == exp


def _views(base):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in glob.glob(os.path.join(base, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM read_parquet('{f}')")
    return con
