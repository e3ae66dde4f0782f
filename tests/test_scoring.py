"""Per-source scoring on a five-title worked example (as-of year 2025)."""

import pytest

from marquee.operators.cleaning import clean_listing_source
from marquee.operators.scoring import score_source
from marquee.sources.feeds import RAW_LISTING_COLUMNS

RAW_TYPES = {
    "source": "string", "id": "bigint", "content_type": "string", "title": "string",
    "original_title": "string", "genre_ids": "array<int>", "genre_names": "string",
    "original_language": "string", "popularity": "double", "vote_average": "double", "vote_count": "bigint",
    "release_date": "date", "release_year": "int", "overview": "string", "adult": "boolean",
    "origin_country": "string", "status": "string", "runtime": "double", "number_of_seasons": "int",
    "number_of_episodes": "int", "original_name": "string", "homepage": "string", "imdb_id": "string",
    "production_companies": "string", "production_countries": "string", "spoken_languages": "string",
    "ingest_seq": "bigint",
}


def raw_listing(spark, rows):
    """Raw listing rows from dicts; absent columns are NULL."""
    schema = ", ".join(f"{c} {RAW_TYPES[c]}" for c in RAW_LISTING_COLUMNS)
    full = [tuple(r.get(c) for c in RAW_LISTING_COLUMNS) for r in rows]
    return spark.createDataFrame(full, schema)


EXAMPLE = [
    # id, popularity, votes, rating, year
    (1, 100.0, 1000, 8.0, 2025),
    (2, 80.0, None, 4.0, 2015),
    (3, 0.0, 500, 9.0, 2005),
    (4, 20.0, 100, 5.0, 2020),
    (5, None, 200, 11.0, None),
]

EXPECTED = {
    1: (100, 100, 80, 1.0, 96.0, "High Visibility / High Engagement", 0, 1),
    2: (80, 0, 0, 0.5, 37.0, "High Visibility / Low Engagement", 0, 0),
    3: (0, 50, 100, 0.0, 35.0, "Low Visibility / High Engagement", 1, 0),
    4: (20, 10, 20, 0.75, 22.5, "Low Visibility / Low Engagement", 0, 0),
    5: (50, 20, 50, 0.625, 42.25, "High Visibility / High Engagement", 0, 0),
}


@pytest.fixture(scope="module")
def scored(spark):
    rows = [dict(source="listing", id=i, content_type="movie", title=f"T{i}", popularity=p, vote_count=v,
                 vote_average=r, release_year=y, ingest_seq=i) for i, p, v, r, y in EXAMPLE]
    clean = clean_listing_source(raw_listing(spark, rows))
    return {r["id"]: r for r in score_source(clean, "listing", "popularity", as_of_year=2025).collect()}


def test_scores_match_worked_example(scored):
    for i, (vis, eng, rec, fresh, value, seg, gem, tent) in EXPECTED.items():
        r = scored[i]
        assert r["visibility_score"] == pytest.approx(vis)
        assert r["engagement_score"] == pytest.approx(eng)
        assert r["audience_reception_score"] == pytest.approx(rec)
        assert r["freshness_score"] == pytest.approx(fresh)
        assert r["business_value_score"] == pytest.approx(value)
        assert r["marketing_segment"] == seg
        assert (r["hidden_gem"], r["tentpole_content"]) == (gem, tent)


def test_fills_and_age(scored):
    assert scored[5]["popularity"] == pytest.approx(50.0)
    assert scored[5]["vote_average"] == pytest.approx(6.5)
    assert scored[5]["title_age"] == pytest.approx(7.5)
    assert scored[2]["vote_count"] == 0
    assert [scored[i]["is_recent"] for i in range(1, 6)] == [1, 0, 0, 1, 0]


def test_constant_show_measures_score_fifty(spark):
    from marquee.operators.cleaning import clean_show_source
    from marquee.sources.feeds import RAW_SHOW_COLUMNS
    types = {"average_runtime": "double", "network": "string", "web_channel": "string",
             "official_site": "string", "tvdb_id": "bigint", **RAW_TYPES}
    schema = ", ".join(f"{c} {types[c]}" for c in RAW_SHOW_COLUMNS)
    rows = [tuple({"source": "show", "id": i, "content_type": "tv", "title": f"S{i}", "vote_average": float(i),
                   "release_year": 2000 + i, "ingest_seq": i}.get(c) for c in RAW_SHOW_COLUMNS) for i in range(1, 5)]
    clean = clean_show_source(spark.createDataFrame(rows, schema))
    out = score_source(clean, "show", "visibility_score").collect()
    assert {r["visibility_score"] for r in out} == {50.0}
    assert {r["engagement_score"] for r in out} == {50.0}
    assert {r["marketing_segment"] for r in out} == {"High Visibility / High Engagement"}


def test_dirty_values_become_null_before_fills(spark):
    rows = [dict(source="listing", id=1, content_type="movie", title="  None  ", ingest_seq=1),
            dict(source="listing", id=2, content_type="movie", title="\tKeep\n", vote_average=-1.0,
                 popularity=float("nan"), vote_count=-5, ingest_seq=2),
            dict(source="listing", id=3, content_type="movie", title="Also", vote_average=10.0,
                 popularity=4.0, vote_count=3, ingest_seq=3, status="null", overview=""),
            dict(source="listing", id=4, content_type="movie", title=None, ingest_seq=4)]
    out = {r["id"]: r for r in clean_listing_source(raw_listing(spark, rows)).collect()}
    assert set(out) == {2, 3}
    assert out[2]["title"] == "Keep"
    assert out[2]["vote_average"] == 10.0 and out[2]["popularity"] == 4.0 and out[2]["vote_count"] == 0
    assert out[3]["status"] == "Unknown" and out[3]["overview"] == "No overview available"
    assert out[3]["original_language"] == "unknown"
