"""Hourly activity per category and the chart views built on it.

``hourly_activity`` is the flagship: how did each category's call counter
change, hour by hour, over the trailing 48 hours before ``as_of``? Every job
takes one explicit ``as_of``; the wall clock is never read, so reruns and
replays give the same answer.

Each ``*_SQL`` constant states the same result in DuckDB SQL over the stored
tables registered as views under their own names; the tests compare both.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pollwise.functions.categories import categories_valid
from pollwise.functions.categories import decode_categories as decode_category_list
from pollwise.functions.timestamps import floor_hour, format_in_zone, parse_stamp, utc_date
from pollwise.functions.views import (
    CATEGORY_TITLE_PREFIX,
    OVERALL_VIEW,
    TOP5_VIEW,
    category_title,
    category_view,
)
from pollwise.operators import ranking
from pollwise.operators.series import (
    DEFAULT_LOOKBACK_HOURS,
    counter_diff,
    fill_zero,
    forward_fill,
    hourly_max,
    hourly_series,
    non_null_groups,
    snapshot_rows,
    trailing_window,
    with_category,
)
from pollwise.sources.tables import read_snapshots

DEFAULT_AS_OF = "2026-02-28T12:30:00Z"
DEFAULT_CATEGORY = "Housing"
DEFAULT_FILTER_CATEGORY = "Transit"
DEFAULT_KEPT_CATEGORIES = ("Housing", "Unknown", "Niñez y Familia")
WEEK_HOURS = 168
MONTH_HOURS = 720


def category_series(snapshots: DataFrame, as_of: str | datetime = DEFAULT_AS_OF,
                    hours: int = DEFAULT_LOOKBACK_HOURS) -> DataFrame:
    """(hour, category, calls, hourly_calls) over the trailing ``hours`` before ``as_of``.

    ``calls`` is the category's largest issue counter in the hour (not a sum),
    forward-filled; ``hourly_calls`` is its change from the previous observed
    hour, 0 on the first row. Works on the text and the native layout.
    """
    return hourly_series(snapshot_rows(snapshots, as_of, hours), "category")


# --- DuckDB statements of the same results ----------------------------------

# Stored stamp text -> naive UTC TIMESTAMP, null unless a strict ISO-8601 instant.
_STAMP_SQL = r"""
CASE WHEN regexp_full_match({c}, '\d{{4}}-\d{{2}}-\d{{2}}[T ]\d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,6}})?(Z|[+-]\d{{2}}:\d{{2}})?')
     THEN timezone('UTC', try_cast(CASE WHEN regexp_matches({c}, '(Z|[+-]\d{{2}}:\d{{2}})$') THEN {c} ELSE {c} || '+00:00' END AS TIMESTAMPTZ))
END"""

# Categories JSON text -> first listed name; Unknown when there is no list entry.
_CATEGORY_SQL = """
CASE WHEN {c} IS NULL OR NOT json_valid({c}) OR json_type({c}) <> 'ARRAY' OR json_array_length({c}) = 0
     THEN 'Unknown' ELSE json_extract_string({c}, '$[0].name') END"""


def stamp_sql(column: str) -> str:
    return _STAMP_SQL.format(c=column)


def category_sql(column: str) -> str:
    return _CATEGORY_SQL.format(c=column)


def _window_rows_sql(hours: int, as_of: str = DEFAULT_AS_OF) -> str:
    cutoff = f"TIMESTAMP '{as_of[:19].replace('T', ' ')}' - INTERVAL {hours} HOUR"
    return f"""
parsed AS (
  SELECT id, name, calls, categories, inserted_at_utc, {stamp_sql('inserted_at_utc')} AS ts,
         {category_sql('categories')} AS category
  FROM flat_data
), windowed AS (
  SELECT * FROM parsed WHERE ts >= {cutoff}
)"""


def _series_sql(hours: int, key: str = "category") -> str:
    return f"""
WITH {_window_rows_sql(hours)}, peaks AS (
  SELECT date_trunc('hour', ts) AS hour, {key}, max(calls) AS calls
  FROM windowed WHERE {key} IS NOT NULL GROUP BY 1, 2
), filled AS (
  SELECT hour, {key}, last_value(calls IGNORE NULLS) OVER (
           PARTITION BY {key} ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS calls
  FROM peaks
), series AS (
  SELECT hour, {key}, calls,
         coalesce(calls - lag(calls) OVER (PARTITION BY {key} ORDER BY hour), 0) AS hourly_calls
  FROM filled
)"""


HOURLY_ACTIVITY_SQL = _series_sql(DEFAULT_LOOKBACK_HOURS) + "\nSELECT hour, category, calls, hourly_calls FROM series"
SEVEN_DAY_ACTIVITY_SQL = _series_sql(WEEK_HOURS) + "\nSELECT hour, category, calls, hourly_calls FROM series"
MONTHLY_ACTIVITY_SQL = _series_sql(MONTH_HOURS) + "\nSELECT hour, category, calls, hourly_calls FROM series"
ISSUE_HOURLY_SERIES_SQL = (
    _series_sql(DEFAULT_LOOKBACK_HOURS, key="id") + "\nSELECT hour, id, calls, hourly_calls FROM series"
)
SERIES_48H_SQL = _series_sql(DEFAULT_LOOKBACK_HOURS)
_SERIES = SERIES_48H_SQL

TRAILING_WINDOW_SQL = f"WITH {_window_rows_sql(DEFAULT_LOOKBACK_HOURS)}\n" \
    "SELECT id, calls, categories, inserted_at_utc, ts FROM windowed"
PARSE_TIMESTAMP_SQL = (
    f"SELECT DISTINCT inserted_at_utc, {stamp_sql('inserted_at_utc')} AS ts FROM flat_data "
    "WHERE inserted_at_utc IS NOT NULL"
)
FLOOR_HOUR_SQL = (
    f"SELECT inserted_at_utc, date_trunc('hour', ts) AS hour FROM (SELECT DISTINCT inserted_at_utc, "
    f"{stamp_sql('inserted_at_utc')} AS ts FROM flat_data) WHERE ts IS NOT NULL"
)
PRIMARY_CATEGORY_SQL = (
    f"SELECT DISTINCT categories, {category_sql('categories')} AS category FROM flat_data WHERE categories IS NOT NULL"
)
PROJECT_COUNTERS_SQL = "SELECT calls, categories, inserted_at_utc FROM flat_data"
HOURLY_MAX_SQL = f"WITH {_window_rows_sql(DEFAULT_LOOKBACK_HOURS)}\n" \
    "SELECT date_trunc('hour', ts) AS hour, category, max(calls) AS calls FROM windowed " \
    "WHERE category IS NOT NULL GROUP BY 1, 2"
FORWARD_FILL_SQL = f"WITH {_window_rows_sql(DEFAULT_LOOKBACK_HOURS)}" + """, peaks AS (
  SELECT date_trunc('hour', ts) AS hour, category, max(calls) AS raw_calls
  FROM windowed WHERE category IS NOT NULL GROUP BY 1, 2
)
SELECT hour, category, raw_calls,
       last_value(raw_calls IGNORE NULLS) OVER (
         PARTITION BY category ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS calls
FROM peaks"""
COUNTER_DIFF_SQL = _SERIES + """
SELECT hour, category, calls, calls - lag(calls) OVER (PARTITION BY category ORDER BY hour) AS diff FROM filled"""
FILL_ZERO_SQL = HOURLY_ACTIVITY_SQL
SORT_SERIES_SQL = _SERIES + """
SELECT hour, category, calls, hourly_calls,
       row_number() OVER (ORDER BY category COLLATE "C" ASC, hour ASC) AS ord FROM series"""
CATEGORY_TOTALS_SQL = _SERIES + """
SELECT category, CAST(sum(hourly_calls) AS BIGINT) AS total_calls FROM series GROUP BY category"""
_TOTALS = _SERIES + """, totals AS (
  SELECT category, CAST(sum(hourly_calls) AS BIGINT) AS total_calls FROM series GROUP BY category
)"""


def _top_sql(k: int) -> str:
    return _TOTALS + f""", ranked AS (
  SELECT category, total_calls,
         CAST(row_number() OVER (ORDER BY total_calls DESC, category COLLATE "C" ASC) AS INTEGER) AS rank
  FROM totals
)"""


TOP_CATEGORIES_SQL = _top_sql(5) + "\nSELECT category, total_calls, rank FROM ranked WHERE rank <= 5"
TOP_ACTIVITY_SQL = _top_sql(5) + """
SELECT hour, category, calls, hourly_calls FROM series
WHERE category IN (SELECT category FROM ranked WHERE rank <= 5)"""
TOP10_ACTIVITY_SQL = _top_sql(10) + """
SELECT hour, category, calls, hourly_calls FROM series
WHERE category IN (SELECT category FROM ranked WHERE rank <= 10)"""
DISTINCT_CATEGORIES_SQL = _SERIES + "\nSELECT DISTINCT category FROM series"
FILTER_CATEGORY_SQL = _SERIES + f"\nSELECT hour, category, calls, hourly_calls FROM series " \
    f"WHERE category = '{DEFAULT_FILTER_CATEGORY}'"
KEEP_CATEGORIES_SQL = _SERIES + "\nSELECT hour, category, calls, hourly_calls FROM series WHERE category IN (" + \
    ", ".join("'" + n.replace("'", "''") + "'" for n in DEFAULT_KEPT_CATEGORIES) + ")"
CATEGORY_ACTIVITY_SQL = _SERIES + f"""
SELECT hour, category, calls, hourly_calls, 'category_' || replace(category, ' ', '_') AS view,
       '{CATEGORY_TITLE_PREFIX}' || category AS title
FROM series WHERE category = '{DEFAULT_CATEGORY}'"""
CATEGORY_SHARE_OF_GROWTH_SQL = _TOTALS + """
SELECT category, total_calls,
       CASE WHEN sum(total_calls) OVER () <> 0
            THEN CAST(total_calls AS DOUBLE) / sum(total_calls) OVER () END AS share
FROM totals"""
ALL_VIEWS_SQL = _top_sql(5) + f"""
SELECT '{OVERALL_VIEW}' AS view, hour, category, calls, hourly_calls FROM series
UNION ALL
SELECT '{TOP5_VIEW}', hour, category, calls, hourly_calls FROM series
WHERE category IN (SELECT category FROM ranked WHERE rank <= 5)
UNION ALL
SELECT 'category_' || replace(category, ' ', '_'), hour, category, calls, hourly_calls FROM series"""
SERIES_EASTERN_TIME_SQL = _SERIES + """
SELECT hour, category, calls, hourly_calls,
       strftime(timezone('America/New_York', timezone('UTC', hour)), '%Y-%m-%d %H:%M') AS hour_eastern
FROM series"""
CHART_SUMMARY_TABLE_SQL = _SERIES + """
SELECT category, min(hour) AS first_hour, max(hour) AS last_hour, count(*) AS n_points,
       CAST(sum(hourly_calls) AS BIGINT) AS total_calls,
       arg_min(hour, struct_pack(a := -hourly_calls, b := hour)) AS peak_hour,
       max(hourly_calls) AS peak_calls,
       arg_max(calls, hour) AS last_calls
FROM series GROUP BY category"""
MISSING_HOURS_SQL = _SERIES + """, spans AS (
  SELECT category, min(hour) AS first_hour, max(hour) AS last_hour FROM series GROUP BY category
), spine AS (
  SELECT category, unnest(generate_series(first_hour + INTERVAL 1 HOUR, last_hour - INTERVAL 1 HOUR,
                                          INTERVAL 1 HOUR)) AS hour
  FROM spans WHERE last_hour - first_hour > INTERVAL 1 HOUR
)
SELECT category, hour FROM spine
EXCEPT SELECT category, hour FROM series"""
CATEGORY_ISSUE_COUNTS_SQL = f"WITH {_window_rows_sql(DEFAULT_LOOKBACK_HOURS)}\n" \
    "SELECT date_trunc('hour', ts) AS hour, category, count(DISTINCT id) AS n_issues, count(*) AS n_rows " \
    "FROM windowed WHERE category IS NOT NULL GROUP BY 1, 2"



# --- DataFrame jobs ------------------------------------------------------------

def series_of(spark: SparkSession, data_dir: str, as_of: str | datetime = DEFAULT_AS_OF,
              hours: int = DEFAULT_LOOKBACK_HOURS) -> DataFrame:
    return category_series(read_snapshots(spark, data_dir), as_of, hours)


def hourly_activity(spark: SparkSession, data_dir: str, as_of: str | datetime = DEFAULT_AS_OF) -> DataFrame:
    """The flagship chart data: hourly change per category over the trailing 48 hours."""
    return series_of(spark, data_dir, as_of)


def seven_day_activity(spark: SparkSession, data_dir: str, as_of: str | datetime = DEFAULT_AS_OF) -> DataFrame:
    """The week range of the chart: the same series over the trailing 168 hours."""
    return series_of(spark, data_dir, as_of, WEEK_HOURS)


def monthly_activity(spark: SparkSession, data_dir: str, as_of: str | datetime = DEFAULT_AS_OF) -> DataFrame:
    """The month range of the chart: the same series over the trailing 720 hours."""
    return series_of(spark, data_dir, as_of, MONTH_HOURS)


def daily_activity(spark: SparkSession, data_dir: str, as_of: str | datetime = DEFAULT_AS_OF) -> DataFrame:
    """The month chart by UTC day: each category's last counter of the day and the day's change."""
    days = monthly_activity(spark, data_dir, as_of).groupBy(utc_date("hour").alias("day"), "category")
    last = F.max(F.struct("hour", "calls"))["calls"]
    return days.agg(last.alias("calls"), F.sum("hourly_calls").alias("daily_calls"))


def issue_hourly_series(spark: SparkSession, data_dir: str, as_of: str | datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each issue's own hourly change, the growth a category's maximum hides."""
    flat = read_snapshots(spark, data_dir).select("id", "calls", "inserted_at_utc")
    rows = trailing_window(flat, as_of)
    return hourly_series(rows, "id").select("hour", "id", "calls", "hourly_calls")


def trailing_window_rows(spark: SparkSession, data_dir: str, as_of: str | datetime = DEFAULT_AS_OF) -> DataFrame:
    """Stored rows stamped at or after as_of - 48 h, with the parsed instant ``ts``."""
    flat = read_snapshots(spark, data_dir).select("id", "calls", "categories", "inserted_at_utc")
    return trailing_window(flat, as_of)


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct stored stamp text with the UTC instant it names."""
    stamps = read_snapshots(spark, data_dir).select("inserted_at_utc").where(F.col("inserted_at_utc").isNotNull())
    return stamps.distinct().withColumn("ts", parse_stamp("inserted_at_utc"))


def floor_hour_of_stamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct parseable stamp text with the start of its UTC hour."""
    stamps = read_snapshots(spark, data_dir).select("inserted_at_utc").distinct()
    parsed = stamps.withColumn("ts", parse_stamp("inserted_at_utc")).where(F.col("ts").isNotNull())
    return parsed.select("inserted_at_utc", floor_hour("ts").alias("hour"))


def primary_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct categories text with the category it names."""
    texts = read_snapshots(spark, data_dir).select("categories").where(F.col("categories").isNotNull()).distinct()
    return with_category(texts)


def decode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct categories text, its decoded list and whether it is valid JSON."""
    texts = read_snapshots(spark, data_dir).select("categories").where(F.col("categories").isNotNull()).distinct()
    return texts.select("categories", decode_category_list("categories").alias("decoded"),
                        categories_valid("categories").alias("valid"))


def project_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the counter, categories and stamp columns; the scan reads just those."""
    return read_snapshots(spark, data_dir).select("calls", "categories", "inserted_at_utc")


def hourly_max_of_window(spark: SparkSession, data_dir: str, as_of: str | datetime = DEFAULT_AS_OF) -> DataFrame:
    """Largest counter per UTC hour and category inside the trailing window."""
    rows = snapshot_rows(read_snapshots(spark, data_dir), as_of)
    return hourly_max(rows).select("hour", "category", "calls")


def forward_filled(spark: SparkSession, data_dir: str, as_of: str | datetime = DEFAULT_AS_OF) -> DataFrame:
    """Hourly maxima with null counters carried forward per category."""
    rows = snapshot_rows(read_snapshots(spark, data_dir), as_of)
    peaks = hourly_max(rows).withColumnRenamed("calls", "raw_calls")
    return forward_fill(peaks, "category", "hour", "raw_calls", out="calls").select(
        "hour", "category", "raw_calls", "calls")


def counter_differences(spark: SparkSession, data_dir: str, as_of: str | datetime = DEFAULT_AS_OF) -> DataFrame:
    """Filled hourly counters with their raw difference from the previous observed hour."""
    rows = snapshot_rows(read_snapshots(spark, data_dir), as_of)
    filled = forward_fill(hourly_max(rows))
    return counter_diff(filled).select("hour", "category", "calls", "diff")


def zero_filled_differences(spark: SparkSession, data_dir: str, as_of: str | datetime = DEFAULT_AS_OF) -> DataFrame:
    """Differences with missing values replaced by 0; the counter stays as it is."""
    diffs = counter_differences(spark, data_dir, as_of)
    return diffs.select("hour", "category", "calls", fill_zero("diff").alias("hourly_calls"))


def sorted_series(spark: SparkSession, data_dir: str, as_of: str | datetime = DEFAULT_AS_OF) -> DataFrame:
    """The series in chart order with its 1-based position."""
    return ranking.sort_series(series_of(spark, data_dir, as_of))


def category_totals(spark: SparkSession, data_dir: str, as_of: str | datetime = DEFAULT_AS_OF) -> DataFrame:
    """Total growth per category over the trailing 48 hours."""
    return ranking.category_totals(series_of(spark, data_dir, as_of))


def top_categories(spark: SparkSession, data_dir: str, as_of: str | datetime = DEFAULT_AS_OF,
                   k: int = 5) -> DataFrame:
    """The k categories that grew most, ranked; ties by name."""
    return ranking.top_categories(ranking.category_totals(series_of(spark, data_dir, as_of)), k)


def top_activity(spark: SparkSession, data_dir: str, as_of: str | datetime = DEFAULT_AS_OF, k: int = 5) -> DataFrame:
    """Full series of the k categories that grew most."""
    return ranking.top_activity(series_of(spark, data_dir, as_of), k)


def top10_activity(spark: SparkSession, data_dir: str, as_of: str | datetime = DEFAULT_AS_OF) -> DataFrame:
    """Full series of the ten categories that grew most."""
    return top_activity(spark, data_dir, as_of, k=10)


def distinct_categories(spark: SparkSession, data_dir: str, as_of: str | datetime = DEFAULT_AS_OF) -> DataFrame:
    """Categories present in the trailing 48-hour series."""
    return ranking.distinct_categories(series_of(spark, data_dir, as_of))


def filter_category(spark: SparkSession, data_dir: str, as_of: str | datetime = DEFAULT_AS_OF,
                    name: str = DEFAULT_FILTER_CATEGORY) -> DataFrame:
    """Series rows of one category (exact match). The filter moves below the windows."""
    return ranking.filter_category(series_of(spark, data_dir, as_of), name)


def keep_categories(spark: SparkSession, data_dir: str, as_of: str | datetime = DEFAULT_AS_OF,
                    names: Iterable[str] = DEFAULT_KEPT_CATEGORIES) -> DataFrame:
    """Series rows of a chosen set of categories."""
    return ranking.keep_categories(series_of(spark, data_dir, as_of), names)


def category_activity(spark: SparkSession, data_dir: str, as_of: str | datetime = DEFAULT_AS_OF,
                      name: str = DEFAULT_CATEGORY) -> DataFrame:
    """One category's series with its view name and chart title."""
    rows = ranking.filter_category(series_of(spark, data_dir, as_of), name)
    return rows.withColumn("view", category_view("category")).withColumn("title", category_title("category"))


def category_share_of_growth(spark: SparkSession, data_dir: str, as_of: str | datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each category's share of all counter growth over the trailing 48 hours."""
    return ranking.share_of_growth(ranking.category_totals(series_of(spark, data_dir, as_of)))


def chart_series(spark: SparkSession, data_dir: str, as_of: str | datetime = DEFAULT_AS_OF) -> DataFrame:
    """One hour-ordered trace of hourly changes per category."""
    return ranking.chart_series(series_of(spark, data_dir, as_of))


def series_eastern_time(spark: SparkSession, data_dir: str, as_of: str | datetime = DEFAULT_AS_OF) -> DataFrame:
    """The series with each hour also shown in US Eastern time (daylight saving applied)."""
    series = series_of(spark, data_dir, as_of)
    return series.withColumn("hour_eastern", format_in_zone("hour", "America/New_York", "yyyy-MM-dd HH:mm"))


def all_views(series: DataFrame, k: int = 5) -> DataFrame:
    """Every view's rows in one pass: overall, top k, and one per category.

    Each series row is tagged with the views it belongs to and exploded, so
    the series is computed once. The top-k membership comes from a k-row
    ranking that is broadcast (its size is bounded by k).
    """
    top = ranking.top_categories(ranking.category_totals(series), k).select(
        "category", F.lit(True).alias("in_top"))
    tagged = series.join(F.broadcast(top), on="category", how="left")
    views = F.array(
        F.lit(OVERALL_VIEW),
        F.when(F.col("in_top"), F.lit(TOP5_VIEW)),
        category_view("category"),
    )
    exploded = tagged.select(F.explode(views).alias("view"), "hour", "category", "calls", "hourly_calls")
    return exploded.where(F.col("view").isNotNull())


def all_views_of(spark: SparkSession, data_dir: str, as_of: str | datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every chart view's rows from one series, tagged by view."""
    return all_views(series_of(spark, data_dir, as_of))


def chart_summary(series: DataFrame) -> DataFrame:
    """Per category: span, points, total growth, busiest hour (earliest on ties) and last counter."""
    busiest = F.min_by(F.col("hour"), F.struct(-F.col("hourly_calls"), F.col("hour")))
    return series.groupBy("category").agg(
        F.min("hour").alias("first_hour"),
        F.max("hour").alias("last_hour"),
        F.count(F.lit(1)).alias("n_points"),
        F.sum("hourly_calls").alias("total_calls"),
        busiest.alias("peak_hour"),
        F.max("hourly_calls").alias("peak_calls"),
        F.max_by("calls", "hour").alias("last_calls"),
    )


def chart_summary_table(spark: SparkSession, data_dir: str, as_of: str | datetime = DEFAULT_AS_OF) -> DataFrame:
    """The summary table shown beside the charts."""
    return chart_summary(series_of(spark, data_dir, as_of))


def missing_hours(series: DataFrame) -> DataFrame:
    """Whole UTC hours strictly inside each category's span with no series row.

    Consecutive rows are paired with ``lead`` and only the gaps are
    expanded, so the work grows with the number of missing hours, not with a
    calendar spine.
    """
    w = Window.partitionBy("category").orderBy("hour")
    pairs = series.select("category", "hour", F.lead("hour").over(w).alias("next_hour"))
    gaps = pairs.where(F.col("next_hour") > F.col("hour") + F.expr("INTERVAL 1 HOUR"))
    hours = F.sequence(F.col("hour") + F.expr("INTERVAL 1 HOUR"), F.col("next_hour") - F.expr("INTERVAL 1 HOUR"),
                       F.expr("INTERVAL 1 HOUR"))
    return gaps.select("category", F.explode(hours).alias("hour"))


def missing_hours_of(spark: SparkSession, data_dir: str, as_of: str | datetime = DEFAULT_AS_OF) -> DataFrame:
    """Hours inside each category's span where the series has no row."""
    return missing_hours(series_of(spark, data_dir, as_of))


def category_issue_counts(spark: SparkSession, data_dir: str, as_of: str | datetime = DEFAULT_AS_OF) -> DataFrame:
    """Distinct issues and rows behind each category in each hour of the window."""
    flat = read_snapshots(spark, data_dir).select("id", "calls", "categories", "inserted_at_utc")
    rows = with_category(trailing_window(flat, as_of))
    counts = rows.groupBy(floor_hour("ts").alias("hour"), "category").agg(
        F.countDistinct("id").alias("n_issues"), F.count(F.lit(1)).alias("n_rows"))
    return non_null_groups(counts, "category", "n_rows")


def approx_distinct_issues(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct issues per category over the whole history (HyperLogLog++).

    One pass with a fixed-size sketch per category and task; the estimate's
    relative standard deviation is ``rsd``. Categories themselves are exact.
    """
    rows = with_category(read_snapshots(spark, data_dir).select("id", "categories"))
    counts = rows.groupBy("category").agg(F.approx_count_distinct("id", rsd).cast("double").alias("n_issues_est"),
                                          F.count(F.lit(1)).alias("_rows"))
    return non_null_groups(counts, "category", "_rows").drop("_rows")


def approx_call_quantiles(spark: SparkSession, data_dir: str, as_of: str | datetime = DEFAULT_AS_OF,
                          accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of the counters per category in the window.

    Rows repeated by retried appends count once: repeats are removed on a
    64-bit fingerprint of the whole row together with its id, stamp and
    counter, so only those few columns are shuffled, not the row's long
    texts. ``percentile_approx`` keeps a bounded sketch per group; its rank
    error is at most 1/``accuracy`` of the group's count.
    """
    flat = read_snapshots(spark, data_dir)
    columns = [F.col(f"`{c}`") for c in flat.columns]
    # Spark's hash skips nulls, so null flags keep (null, 'x') and ('x', null) apart.
    fingerprint = F.xxhash64(*columns, *[c.isNull() for c in columns])
    kept = trailing_window(flat, as_of).select("id", "inserted_at_utc", "calls", "categories",
                                                fingerprint.alias("row_hash"))
    distinct = kept.dropDuplicates(["row_hash", "id", "inserted_at_utc", "calls"])
    rows = with_category(distinct.where(F.col("calls").isNotNull()))
    q = F.percentile_approx("calls", [0.5, 0.9], accuracy)
    grouped = rows.groupBy("category").agg(q.alias("q"), F.count(F.lit(1)).alias("_rows"))
    return non_null_groups(grouped, "category", "_rows").select(
        "category", F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p90"))


def top_issues(spark: SparkSession, data_dir: str, as_of: str | datetime = DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    """The k issues whose own counters grew most over the trailing 48 hours, ranked.

    Growth is the sum of the issue's hourly changes (as in its own hourly
    series); ties break by id. Name and category come from the issue's
    latest row in the window. Only the k ranked ids (broadcast, bounded by
    k) are looked up for names.
    """
    flat = read_snapshots(spark, data_dir).select("id", "name", "categories", "calls", "inserted_at_utc")
    rows = trailing_window(flat, as_of)
    totals = ranking.category_totals(hourly_series(rows, "id"), "id")
    ranked = ranking.top_categories(totals, k, "id")
    latest = with_category(rows.join(F.broadcast(ranked.select("id")), on="id", how="left_semi"))
    labels = latest.groupBy("id").agg(
        F.max_by("name", F.struct("ts", F.col("name").isNotNull(), F.coalesce("name", F.lit("")))).alias("name"),
        F.max_by("category", F.struct("ts", F.col("category").isNotNull(),
                                      F.coalesce("category", F.lit("")))).alias("category"))
    return ranked.join(labels, on="id").select("rank", "id", "name", "category", "total_calls")


TOP_ISSUES_SQL = _series_sql(DEFAULT_LOOKBACK_HOURS, key="id") + """, totals AS (
  SELECT id, CAST(sum(hourly_calls) AS BIGINT) AS total_calls FROM series GROUP BY id
), ranked AS (
  SELECT id, total_calls, CAST(row_number() OVER (ORDER BY total_calls DESC, id ASC) AS INTEGER) AS rank FROM totals
), named AS (
  SELECT id,
         arg_max(struct_pack(x := name), struct_pack(t := ts, k := name IS NOT NULL, v := coalesce(name, ''))).x AS name,
         arg_max(struct_pack(x := category),
                 struct_pack(t := ts, k := category IS NOT NULL, v := coalesce(category, ''))).x AS category
  FROM windowed GROUP BY id
)
SELECT r.rank, r.id, n.name, n.category, r.total_calls FROM ranked r JOIN named n USING (id) WHERE r.rank <= 10"""
