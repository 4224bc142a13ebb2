"""Published chart views: naming, the manifest, the view outputs and the refresh.

A refresh computes the hourly series once, derives every view from it
(overall, top 5 and one per category), writes one output per view together
with the manifest of views and the refresh time into a new run, and then
publishes that run. Readers always read the newest published run, so it
replaces everything the previous refresh published, without deleting it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollwise.functions import views as V
from pollwise.operators import ranking
from pollwise.operators.forecast import DEFAULT_HORIZON, linear_trend_forecast
from pollwise.plans.activity import SERIES_48H_SQL as _SERIES, DEFAULT_AS_OF, all_views, category_series, series_of
from pollwise.sources.sinks import new_run_id, publish_run, read_latest, write_run
from pollwise.sources.storage import cut_lineage, fresh_dir
from pollwise.sources.tables import read_snapshots

VIEW_COLUMNS = ("view", "hour", "category", "calls", "hourly_calls")


def view_manifest(series: DataFrame) -> DataFrame:
    """(kind_order, category, view, file_name, title, label) in menu order.

    Two fixed rows (overall, top 5) and one row per category of the series.
    """
    fixed = series.sparkSession.createDataFrame(
        [(0, None, V.OVERALL_VIEW, V.OVERALL_TITLE), (1, None, V.TOP5_VIEW, V.TOP5_TITLE)],
        "kind_order int, category string, view string, title string")
    per_category = ranking.distinct_categories(series).select(
        F.lit(2).alias("kind_order"), "category", V.category_view("category").alias("view"),
        V.category_title("category").alias("title"))
    rows = fixed.unionByName(per_category)
    return rows.select("kind_order", "category", "view", V.view_file_name("view").alias("file_name"), "title",
                       V.view_label(V.view_file_name("view")).alias("label"))


def view_manifest_of(spark: SparkSession, data_dir: str, as_of: str | datetime = DEFAULT_AS_OF) -> DataFrame:
    """The menu of published views for the trailing 48-hour series."""
    return view_manifest(series_of(spark, data_dir, as_of))


def view_file_names(spark: SparkSession, data_dir: str, as_of: str | datetime = DEFAULT_AS_OF) -> DataFrame:
    """File name of each category's view."""
    cats = ranking.distinct_categories(series_of(spark, data_dir, as_of))
    return cats.select("category", V.view_file_name(V.category_view("category")).alias("file_name"))


def view_titles(spark: SparkSession, data_dir: str, as_of: str | datetime = DEFAULT_AS_OF) -> DataFrame:
    """Chart title of each category's view."""
    cats = ranking.distinct_categories(series_of(spark, data_dir, as_of))
    return cats.select("category", V.category_title("category").alias("title"))


def view_labels(spark: SparkSession, data_dir: str, as_of: str | datetime = DEFAULT_AS_OF) -> DataFrame:
    """Menu label of each published view file."""
    files = view_manifest(series_of(spark, data_dir, as_of)).select("file_name").distinct()
    return files.select("file_name", V.view_label("file_name").alias("label"))


def generated_at(spark: SparkSession, data_dir: str, as_of: str | datetime = DEFAULT_AS_OF,
                 zone: str = V.DISPLAY_ZONE) -> DataFrame:
    """The refresh time stamped on views made from the stored table, in ``zone``.

    One row whatever the table holds (a global aggregate always yields one).
    """
    return read_snapshots(spark, data_dir).agg(F.count(F.lit(1)).alias("n")).select(
        V.generated_at(as_of, zone).alias("generated_at"))


def write_views(views: DataFrame, root: str, run_id: str | None = None) -> str:
    """Publish every view's rows under ``root``: one ``view=`` folder per view in a new run.

    The new run replaces the previous one for every reader (see
    :func:`read_views`); nothing earlier is deleted. Returns the run id.
    """
    run_id = run_id or new_run_id()
    write_run(views.select(*VIEW_COLUMNS), root, run_id, "views", partition="view")
    publish_run(views.sparkSession, root, run_id)
    return run_id


def read_views(spark: SparkSession, root: str) -> DataFrame:
    """The newest published view rows; the view name comes from its folder."""
    df = read_latest(spark, root, "views")
    return df.select(F.col("view").cast("string").alias("view"), "hour", "category", "calls", "hourly_calls")


def view_sink(spark: SparkSession, data_dir: str, as_of: str | datetime = DEFAULT_AS_OF) -> DataFrame:
    """Write every view's rows to its own output and read them back."""
    root = fresh_dir(spark, "views")
    write_views(all_views(series_of(spark, data_dir, as_of)), root)
    return read_views(spark, root)


def refresh_charts(snapshots: DataFrame, root: str, as_of: str | datetime,
                   zone: str = V.DISPLAY_ZONE, k: int = 5) -> str:
    """The periodic refresh: one series, every view, the manifest and the refresh time.

    The series is materialised once in the shared checkpoint folder, so the
    views and the manifest read it instead of recomputing it from history.
    All outputs use the same ``as_of`` and are written into one new run,
    which is published (made the one readers see) only after all three
    datasets are written. Returns the run id.
    """
    spark = snapshots.sparkSession
    series = cut_lineage(category_series(snapshots, as_of))
    run_id = new_run_id()
    write_run(all_views(series, k).select(*VIEW_COLUMNS), root, run_id, "views", partition="view")
    write_run(view_manifest(series), root, run_id, "manifest")
    refreshed = spark.range(1).select(V.generated_at(as_of, zone).alias("generated_at"),
                                      F.lit(str(as_of)).alias("as_of"))
    write_run(refreshed, root, run_id, "refreshed")
    publish_run(spark, root, run_id)
    return run_id


def read_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The view manifest of the newest published refresh."""
    return read_latest(spark, root, "manifest")


def read_refreshed(spark: SparkSession, root: str) -> DataFrame:
    """The refresh time and as_of of the newest published refresh."""
    return read_latest(spark, root, "refreshed")


def refresh_chart_data(spark: SparkSession, data_dir: str, as_of: str | datetime = DEFAULT_AS_OF) -> DataFrame:
    """Run one refresh into a fresh output folder and return the published views read back."""
    root = fresh_dir(spark, "refresh")
    refresh_charts(read_snapshots(spark, data_dir), root, as_of)
    return read_views(spark, root)


def forecast_hourly_calls(spark: SparkSession, data_dir: str, as_of: str | datetime = DEFAULT_AS_OF,
                          horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Linear-trend forecast of each category's calls for the next ``horizon`` hours."""
    return linear_trend_forecast(series_of(spark, data_dir, as_of), horizon)


VIEW_MANIFEST_SQL = _SERIES + f"""
SELECT 0 AS kind_order, NULL AS category, '{V.OVERALL_VIEW}' AS view, '{V.OVERALL_VIEW}.html' AS file_name,
       '{V.OVERALL_TITLE}' AS title, 'overall' AS label
UNION ALL
SELECT 1, NULL, '{V.TOP5_VIEW}', '{V.TOP5_VIEW}.html', '{V.TOP5_TITLE}', 'top 5 categories'
UNION ALL
SELECT 2, category, 'category_' || replace(category, ' ', '_'), 'category_' || replace(category, ' ', '_') || '.html',
       'Hourly Calls: ' || category, replace('category_' || replace(category, ' ', '_'), '_', ' ')
FROM (SELECT DISTINCT category FROM series)"""
VIEW_FILE_NAME_SQL = _SERIES + """
SELECT DISTINCT category, 'category_' || replace(category, ' ', '_') || '.html' AS file_name FROM series"""
VIEW_TITLE_SQL = _SERIES + "\nSELECT DISTINCT category, 'Hourly Calls: ' || category AS title FROM series"
VIEW_LABEL_SQL = _SERIES + """, files AS (
  SELECT 'overall.html' AS file_name UNION SELECT 'top_5_categories.html'
  UNION SELECT 'category_' || replace(category, ' ', '_') || '.html' FROM series
)
SELECT file_name, replace(replace(file_name, '.html', ''), '_', ' ') AS label FROM files"""
GENERATED_AT_SQL = """
SELECT strftime(timezone('America/New_York', TIMESTAMPTZ '2026-02-28 12:30:00+00'), '%Y-%m-%d %H:%M:%S') AS generated_at"""
