"""CSV export of the catalog and the single-command refresh of every stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import reports as R
from marquee.operators.catalog import CATALOG_COLUMNS
from marquee.plans import build, modeling, reports, themes
from marquee.plans.store import output_path, stage, stage_root, stages_in
from marquee.sources.csv_io import read_csv, write_csv

EXPORT_TYPES = ["movie"]
EXPORT_YEARS = (2000, 2026)
CSV_COLUMNS = [c for c in CATALOG_COLUMNS if c != "genre_clean"]


def _csv_schema(df: DataFrame):
    return df.select(*CSV_COLUMNS).schema


def export_filtered_catalog(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Filter the catalog (movies, 2000-2026, every source and language) and export it as headed CSV.

    Returns the rows read back from the export.
    """
    cat = build.catalog(spark, base)
    rows = R.filter_catalog(cat, EXPORT_TYPES, "All", "All", EXPORT_YEARS).select(*CSV_COLUMNS)
    path = path or output_path(spark, base, "exports/filtered_catalog")
    write_csv(rows, path)
    return read_csv(spark, path, _csv_schema(cat))


def catalog_csv_roundtrip(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Write the whole catalog as headed CSV and read it back with the catalog's declared types."""
    cat = build.catalog(spark, base)
    path = path or output_path(spark, base, "exports/catalog_csv")
    write_csv(cat.select(*CSV_COLUMNS), path)
    return read_csv(spark, path, _csv_schema(cat))


def end_to_end_refresh(spark: SparkSession, base: str, run_dir: str | None = None) -> DataFrame:
    """Refresh every stage from the landed feeds, in dependency order, and report rows written.

    Each stage writes its table under ``run_dir`` (by default the stage folder
    of the present input) and reads those of the stages before it from there.
    Finished tables are kept, so a run that follows a stop, also in another
    application, resumes at the first unfinished stage.
    """
    run_dir = (run_dir or stage_root(spark, base)).rstrip("/")
    stages = {
        "raw_listing": build.raw_listing,
        "raw_show": build.raw_show,
        "catalog": build.catalog,
        "serving": themes.serving,
        "clustered": modeling.clustered,
        "predictions": modeling.predict_value,
    }
    with stages_in(base, run_dir):
        counts = [(name, job(spark, base).count()) for name, job in stages.items()]
        written = stage(spark, base, "reports", lambda: reports.sql_insight_reports(spark, base))
        counts.append(("reports", int(written.agg(F.sum("rows")).first()[0] or 0)))
    return spark.createDataFrame(counts, "stage string, rows bigint")
