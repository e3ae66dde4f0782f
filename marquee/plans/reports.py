"""Report jobs over the catalog built from folder ``base``.

Each function takes ``(spark, base)`` and returns the report as a DataFrame;
the catalog itself is built once per application (see ``plans.build``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import reports as R
from marquee.plans.build import catalog
from marquee.plans.store import output_path

# Default dashboard filter and export settings.
FILTER_TYPE = "tv"
FILTER_SOURCE = "All"
FILTER_LANGUAGES = ["English", "Korean"]
FILTER_YEARS = (2010, 2026)


def content_type_overview(spark: SparkSession, base: str) -> DataFrame:
    """Per content type: titles, mean scores, and shares of hidden gems and tentpoles."""
    return R.content_type_overview(catalog(spark, base))


def top_value_titles(spark: SparkSession, base: str) -> DataFrame:
    """The 20 titles with the highest business value."""
    return R.top_value_titles(catalog(spark, base))


def top_hidden_gems(spark: SparkSession, base: str) -> DataFrame:
    """The 20 hidden gems with the most engagement, then the best reception."""
    return R.top_hidden_gems(catalog(spark, base))


def top_tentpoles(spark: SparkSession, base: str) -> DataFrame:
    """The 20 tentpoles with the most visibility, then the highest value."""
    return R.top_tentpoles(catalog(spark, base))


def segment_performance(spark: SparkSession, base: str) -> DataFrame:
    """Per marketing segment: titles and mean scores."""
    return R.segment_performance(catalog(spark, base))


def genre_potential(spark: SparkSession, base: str) -> DataFrame:
    """Per genre with at least 10 titles: titles and mean scores."""
    return R.genre_potential(catalog(spark, base))


def category_counts(spark: SparkSession, base: str) -> DataFrame:
    """Titles per value of type, segment, hidden-gem flag and tentpole flag."""
    return R.category_counts(catalog(spark, base))


def top_categories(spark: SparkSession, base: str) -> DataFrame:
    """The ten most frequent languages, origin countries, sources and segments."""
    return R.top_categories(catalog(spark, base))


def releases_per_year(spark: SparkSession, base: str) -> DataFrame:
    """Titles released in each year."""
    return R.releases_per_year(catalog(spark, base))


def top_genres_by_volume(spark: SparkSession, base: str) -> DataFrame:
    """The ten genres with the most titles."""
    return R.top_genres_by_volume(catalog(spark, base))


def top_genres_by_metric(spark: SparkSession, base: str) -> DataFrame:
    """The ten genres with the highest mean of each score."""
    return R.top_genres_by_metric(catalog(spark, base))


def top_languages_by_metric(spark: SparkSession, base: str) -> DataFrame:
    """The ten languages with the highest mean visibility and mean business value."""
    return R.top_languages_by_metric(catalog(spark, base))


def movie_vs_tv(spark: SparkSession, base: str) -> DataFrame:
    """Mean popularity, engagement and business value per content type."""
    return R.movie_vs_tv(catalog(spark, base))


def annual_trends(spark: SparkSession, base: str) -> DataFrame:
    """Mean visibility, engagement and business value per release year."""
    return R.annual_trends(catalog(spark, base))


def annual_value_by_type(spark: SparkSession, base: str) -> DataFrame:
    """Year by content type table of mean business value."""
    return R.annual_value_by_type(catalog(spark, base))


def source_type_crosstab(spark: SparkSession, base: str) -> DataFrame:
    """Title counts by source and content type, empty cells as zero."""
    return R.source_type_crosstab(catalog(spark, base))


def value_by_source(spark: SparkSession, base: str) -> DataFrame:
    """Mean business value per source."""
    return R.value_by_source(catalog(spark, base))


def recent_vs_older(spark: SparkSession, base: str) -> DataFrame:
    """Mean business value of recent against older titles."""
    return R.recent_vs_older(catalog(spark, base))


def metric_histograms(spark: SparkSession, base: str) -> DataFrame:
    """30-bin histograms of popularity, votes, rating, runtime, value and reception."""
    return R.metric_histograms(catalog(spark, base))


def correlation_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Pairwise Pearson correlations among eight catalog measures."""
    return R.correlation_matrix(catalog(spark, base))


def kpi_summary(spark: SparkSession, base: str) -> DataFrame:
    """Headline KPIs of the default dashboard view."""
    return R.kpi_summary(catalog(spark, base))


def catalog_health(spark: SparkSession, base: str) -> DataFrame:
    """Rows, types, sources and year span of the catalog."""
    return R.catalog_health(catalog(spark, base))


def filter_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Titles passing the default dashboard filter (tv, English or Korean, 2010-2026)."""
    df = R.filter_catalog(catalog(spark, base), FILTER_TYPE, FILTER_SOURCE, FILTER_LANGUAGES, FILTER_YEARS)
    return df.select("title_id", "title", "content_type", "original_language", "release_year")


def top_flagged(spark: SparkSession, base: str) -> DataFrame:
    """Top ten hidden gems by reception and top ten tentpoles by business value."""
    return R.top_flagged(catalog(spark, base))


def top_by_metric(spark: SparkSession, base: str) -> DataFrame:
    """Leaders on popularity and on each of the four scores."""
    return R.top_by_metric(catalog(spark, base))


def leaderboard(spark: SparkSession, base: str) -> DataFrame:
    """The 25 leading titles by value, then visibility, then rating."""
    return R.leaderboard(catalog(spark, base))


def overexposed_titles(spark: SparkSession, base: str) -> DataFrame:
    """High visibility, low engagement against catalog-wide medians."""
    return R.overexposed_titles(catalog(spark, base))


def underexposed_titles(spark: SparkSession, base: str) -> DataFrame:
    """Low visibility, high engagement against catalog-wide medians."""
    return R.underexposed_titles(catalog(spark, base))


def engaging_low_value_titles(spark: SparkSession, base: str) -> DataFrame:
    """Top-quartile engagement with bottom-quartile value among complete rows."""
    return R.engaging_low_value_titles(catalog(spark, base))


def browse_catalog(spark: SparkSession, base: str) -> DataFrame:
    """The first 200 rows of the explorer, by business value."""
    return R.browse_catalog(catalog(spark, base))


def sample_points(spark: SparkSession, base: str) -> DataFrame:
    """Seeded sample of up to 5,000 popularity and value pairs for a scatter view."""
    return R.sample_points(catalog(spark, base))


def value_band_counts(spark: SparkSession, base: str) -> DataFrame:
    """Titles per commercial-potential band."""
    return R.value_band_counts(catalog(spark, base))


def top_gems_per_genre(spark: SparkSession, base: str) -> DataFrame:
    """Five hidden gems per genre by engagement, then reception."""
    return R.top_gems_per_genre(catalog(spark, base))


def genre_segment_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Titles and mean value for every genre and segment pair."""
    return R.genre_segment_matrix(catalog(spark, base))


def yearly_top_titles(spark: SparkSession, base: str) -> DataFrame:
    """The three highest-value titles of every release year."""
    return R.yearly_top_titles(catalog(spark, base))


def genre_year_trends(spark: SparkSession, base: str) -> DataFrame:
    """Titles and mean business value per genre and release year, for trend views."""
    return R.genre_year_trends(catalog(spark, base))


def language_type_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Counts, mean scores and flag shares per language and type."""
    return R.language_type_kpis(catalog(spark, base))


def performance_label(spark: SparkSession, base: str) -> DataFrame:
    """Rule-based performance label per title."""
    return R.performance_label(catalog(spark, base)).select("title_id", "cluster_label")


def label_score_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per performance label: titles and mean value, visibility and engagement."""
    return R.label_score_summary(R.performance_label(catalog(spark, base)))


#: The six insight reports, each a function of the catalog.
INSIGHT_REPORTS = {
    "content_type_overview": R.content_type_overview,
    "top_value_titles": R.top_value_titles,
    "top_hidden_gems": R.top_hidden_gems,
    "top_tentpoles": R.top_tentpoles,
    "segment_performance": R.segment_performance,
    "genre_potential": R.genre_potential,
}


def sql_insight_reports(spark: SparkSession, base: str, table: str = "titles") -> DataFrame:
    """Register the catalog as a SQL table and write the six insight reports computed from it.

    Returns one row per report with the number of rows it has.
    """
    catalog(spark, base).createOrReplaceTempView(table)
    rows = []
    for name, report in INSIGHT_REPORTS.items():
        out = output_path(spark, base, f"reports/{name}")
        report(spark.table(table)).write.mode("overwrite").parquet(out)
        rows.append((name, spark.read.parquet(out).count()))
    return spark.createDataFrame(rows, "report string, rows bigint")
