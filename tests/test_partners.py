"""Partner reports, catalog changes and valuations keep their laws on the odd tables."""

import datetime
import os

import pytest
from pyspark.sql import functions as F
from marquee.plans import build, modeling, partners
from marquee.sources.tables import read_table


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def test_lookup_matches_cleaned_ids(spark, odd):
    wanted = {r.row_id: r.imdb_id.strip() for r in read_table(spark, odd, "partner_viewing").collect() if r.imdb_id}
    titles = {}
    for r in build.catalog(spark, odd).select("title_id", "imdb_id").collect():
        if r.imdb_id is not None:
            titles.setdefault(r.imdb_id, set()).add(r.title_id)
    expected = {(row, t) for row, i in wanted.items() for t in titles.get(i, ())}
    rows = [(r.row_id, r.title_id) for r in partners.title_lookup_by_imdb(spark, odd).collect()]
    assert len(rows) == len(expected) and set(rows) == expected


def test_score_correlations_are_bounded(spark, odd):
    rows = partners.value_score_validation(spark, odd).collect()
    assert len(rows) == 4 * len({r.content_type for r in rows})
    assert all(r.correlation is None or -1 <= r.correlation <= 1 for r in rows)


def test_theme_model_covers_the_catalog(spark, odd):
    rows = modeling.theme_value_model(spark, odd)
    assert rows.count() == build.catalog(spark, odd).count()
    low, high = rows.where("not is_test").agg(F.min("label"), F.max("label")).first()
    assert rows.where(~F.col("predicted_forest").between(low - 1e-9, high + 1e-9)).count() == 0
    r2 = modeling.M.regression_metrics(rows.where("is_test"), "label", {"forest": "predicted_forest"}).first().r2
    assert r2 >= 0.8
