"""Jobs that inspect, check and maintain the stored snapshot history.

Each ``*_SQL`` constant states the same result in DuckDB SQL over the stored
tables registered as views under their own names; the tests compare both.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollwise.functions.timestamps import format_stamp, parse_stamp, to_utc_datetime
from pollwise.functions.categories import primary_category
from pollwise.operators import history, inspection, quality
from pollwise.operators.series import stamp_bounds, trailing_window
from pollwise.plans.activity import DEFAULT_AS_OF, stamp_sql
from pollwise.plans.ingest import replay_rows
from pollwise.sources.sinks import micros_timestamps
from pollwise.sources.storage import fresh_dir
from pollwise.sources.tables import SNAPSHOT_TABLE, read_archive, read_snapshots, read_table, table_path

RETENTION_DAYS = 14
STORED_SPAN = ("2026-02-01T00:00:00Z", "2026-03-01T00:00:00Z")

_PARSED = f"""
WITH parsed AS (SELECT *, {stamp_sql('inserted_at_utc')} AS ts FROM flat_data)"""

TABLE_SCAN_SQL = "SELECT * FROM flat_data"
ROW_COUNT_SQL = "SELECT count(*) AS n_rows FROM flat_data"
DEDUPE_SNAPSHOTS_SQL = "SELECT DISTINCT * FROM flat_data"
LATEST_ISSUE_STATE_SQL = _PARSED + """
SELECT id,
       arg_max(struct_pack(x := name), struct_pack(t := ts, k := name IS NOT NULL, v := coalesce(name, ''))).x AS name,
       arg_max(struct_pack(x := category),
               struct_pack(t := ts, k := category IS NOT NULL, v := coalesce(category, ''))).x AS category,
       arg_max(calls, struct_pack(t := ts, c := calls)) FILTER (WHERE calls IS NOT NULL) AS calls,
       max(ts) FILTER (WHERE calls IS NOT NULL) AS calls_at,
       max(ts) AS last_seen
FROM (SELECT *, CASE WHEN categories IS NULL OR NOT json_valid(categories) OR json_type(categories) <> 'ARRAY'
                           OR json_array_length(categories) = 0 THEN 'Unknown'
                      ELSE json_extract_string(categories, '$[0].name') END AS category FROM parsed)
WHERE ts IS NOT NULL GROUP BY id"""
ISSUE_LIFETIMES_SQL = _PARSED + """
SELECT id, min(ts) AS first_seen, max(ts) AS last_seen, count(DISTINCT ts) AS n_polls, max(calls) AS max_calls
FROM parsed WHERE ts IS NOT NULL GROUP BY id"""
ISSUE_VERSIONS_SQL = _PARSED + f""", polls AS (
  SELECT id, ts, {', '.join(history.DETAILS)}, struct_pack({', '.join(f'{c} := {c}' for c in history.DETAILS)}) AS details
  FROM parsed WHERE ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, ts ORDER BY {', '.join(f'{c} ASC NULLS LAST' for c in history.DETAILS)}) = 1
), steps AS (SELECT *, lag(details) OVER (PARTITION BY id ORDER BY ts) AS previous FROM polls)
SELECT id, ts AS valid_from, lead(ts) OVER (PARTITION BY id ORDER BY ts) AS valid_to, {', '.join(history.DETAILS)}
FROM steps WHERE details IS DISTINCT FROM previous"""
COUNTER_RESETS_SQL = _PARSED + """, per_poll AS (
  SELECT id, ts, max(calls) AS calls FROM parsed WHERE ts IS NOT NULL AND calls IS NOT NULL GROUP BY 1, 2
), steps AS (
  SELECT id, ts AS "at", lag(calls) OVER (PARTITION BY id ORDER BY ts) AS previous_calls, calls FROM per_poll
)
SELECT id, "at", previous_calls, calls FROM steps WHERE calls < previous_calls"""
MISSED_POLLS_SQL = _PARSED + """, seen AS (SELECT DISTINCT date_trunc('hour', ts) AS hour FROM parsed WHERE ts IS NOT NULL)
SELECT hour FROM (SELECT unnest(generate_series(TIMESTAMP '2026-02-01 00:00:00', TIMESTAMP '2026-02-28 23:00:00',
                                                INTERVAL 1 HOUR)) AS hour)
WHERE hour NOT IN (SELECT hour FROM seen)"""
CATEGORY_NAME_VARIANTS_SQL = r"""
WITH names AS (
  SELECT CASE WHEN json_valid(categories) AND json_type(categories) = 'ARRAY'
              THEN json_extract_string(categories, '$[0].name') END AS name
  FROM flat_data
), exact AS (SELECT name, count(*) AS n FROM names WHERE name IS NOT NULL GROUP BY name)
SELECT lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS normalised,
       list_sort(list(name COLLATE "C")) AS variants, sum(n)::BIGINT AS n_rows
FROM exact GROUP BY 1 HAVING count(*) >= 2"""
VALIDATE_SNAPSHOTS_SQL = _PARSED + """
SELECT id, categories, calls, inserted_at_utc,
       CASE WHEN ts IS NULL THEN 'bad_stamp' ELSE 'no_category_name' END AS reason
FROM parsed
WHERE ts IS NULL
   OR (categories IS NOT NULL AND json_valid(categories) AND json_type(categories) = 'ARRAY'
       AND json_array_length(categories) > 0 AND json_extract_string(categories, '$[0].name') IS NULL)"""
RETAIN_TWO_WEEKS_SQL = _PARSED + """
SELECT id, name, slug, reason, script, categories, contactAreas, outcomeModels, active, createdAt, calls,
       inserted_at_utc, DATE '2026-02-28' AS version_date
FROM parsed WHERE ts >= TIMESTAMP '2026-02-28 12:30:00' - INTERVAL 14 DAY"""
FORMAT_TIMESTAMP_SQL = _PARSED + r"""
SELECT DISTINCT ts, regexp_replace(strftime(ts, '%Y-%m-%dT%H:%M:%S.%f'), '\.000000$', '') || '+00:00' AS text
FROM parsed WHERE ts IS NOT NULL"""
# The other stored columns, in table order, break ties left by id and stamp.
_TIE_KEYS = ", ".join(f"{c} ASC NULLS LAST" for c in (
    "name", "slug", "reason", "script", "categories", "contactAreas", "outcomeModels", "active", "createdAt", "calls"))
HEAD_BY_ID_SQL = _PARSED + f"""
SELECT * EXCLUDE (ts), CAST(row_number() OVER (ORDER BY id ASC NULLS LAST, ts ASC NULLS LAST,
                                                  inserted_at_utc ASC NULLS LAST, {_TIE_KEYS}) AS INTEGER) AS pos
FROM parsed QUALIFY pos <= 25"""
TAIL_BY_ID_SQL = _PARSED + f"""
SELECT * EXCLUDE (ts), CAST(row_number() OVER (ORDER BY id DESC NULLS LAST, ts ASC NULLS LAST,
                                                  inserted_at_utc ASC NULLS LAST, {_TIE_KEYS}) AS INTEGER) AS pos
FROM parsed QUALIFY pos <= 25"""
UPSERT_SNAPSHOTS_SQL = _PARSED + f""", stored AS (
  SELECT id, ts AS inserted_at_utc, max(calls) AS calls FROM parsed WHERE ts IS NOT NULL GROUP BY 1, 2
), archived AS (
  SELECT CAST(payload AS JSON) AS j,
         {stamp_sql("regexp_extract(file_name, '^data_(.+)[.]json$', 1)")} AS ts
  FROM payload_archive WHERE json_valid(payload)
), records AS (
  SELECT ts, unnest(CASE WHEN json_type(j) = 'ARRAY' THEN json_extract(j, '$[*]')
                         WHEN json_type(j) = 'OBJECT' THEN [j] END) AS rec
  FROM archived WHERE ts IS NOT NULL
), replayed AS (
  SELECT TRY_CAST(json_extract_string(rec, '$.id') AS BIGINT) AS id, ts AS inserted_at_utc,
         max(TRY_CAST(json_extract_string(rec, '$.stats.calls') AS BIGINT)) AS calls
  FROM records GROUP BY 1, 2
)
SELECT id, inserted_at_utc, calls, 'stored' AS source FROM stored
UNION ALL
SELECT r.id, r.inserted_at_utc, r.calls, 'replayed' AS source
FROM replayed r ANTI JOIN stored s ON r.id = s.id AND r.inserted_at_utc = s.inserted_at_utc"""


def _parsed(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    flat = read_snapshots(spark, data_dir)
    flat = flat.select(*columns) if columns else flat
    return flat.withColumn("ts", parse_stamp("inserted_at_utc")).where(F.col("ts").isNotNull())


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored row and column as stored."""
    return read_table(spark, table_path(data_dir, SNAPSHOT_TABLE))


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of stored rows."""
    return inspection.row_count(read_snapshots(spark, data_dir))


def random_sample(spark: SparkSession, data_dir: str, n: int = 50, seed: int = 0) -> DataFrame:
    """A uniform random sample of stored rows for a person to read."""
    return inspection.random_sample(read_snapshots(spark, data_dir), n, seed)


def head_by_id(spark: SparkSession, data_dir: str, n: int = 25) -> DataFrame:
    """The stored rows with the smallest issue ids."""
    return inspection.head_by_id(read_snapshots(spark, data_dir), n)


def tail_by_id(spark: SparkSession, data_dir: str, n: int = 25) -> DataFrame:
    """The stored rows with the largest issue ids, largest first."""
    return inspection.tail_by_id(read_snapshots(spark, data_dir), n)


def inspect_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample, head, tail and row count of the stored table in one result."""
    return inspection.inspection_report(read_snapshots(spark, data_dir))


def print_inspection(spark: SparkSession, path: str, n_sample: int = 50, n_edge: int = 25) -> None:
    """Print the inspection of a stored table (the command-line use)."""
    df = read_table(spark, path)
    print("Columns:", df.columns)
    for title, part in (("Random sample", inspection.random_sample(df, n_sample)),
                        ("Head", inspection.head_by_id(df, n_edge)),
                        ("Tail", inspection.tail_by_id(df, n_edge))):
        print(title)
        part.show(n=max(n_sample, n_edge), truncate=40)
    print("Row count:", inspection.row_count(df).first()[0])


def category_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issues whose first category changed between polls."""
    rows = _parsed(spark, data_dir, "id", "categories", "inserted_at_utc")
    return history.category_switches(rows.withColumn("category", primary_category("categories")))


def latest_issue_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest known state of every issue."""
    return history.latest_issue_state(_parsed(spark, data_dir, "id", "name", "categories", "calls", "inserted_at_utc"))


def issue_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each issue was first and last seen, in how many polls, and its largest counter."""
    return history.issue_lifetimes(_parsed(spark, data_dir, "id", "calls", "inserted_at_utc"))


def issue_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each issue's texts once per edit, with the time each version held, written as a table of their own."""
    versions = history.issue_versions(_parsed(spark, data_dir, "id", "inserted_at_utc", *history.DETAILS))
    path = fresh_dir(spark, "issue-versions")
    with micros_timestamps(spark):
        versions.write.parquet(path)
    return read_table(spark, path)


def counter_resets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polls where an issue's counter went down from its previous observation."""
    return history.counter_resets(_parsed(spark, data_dir, "id", "calls", "inserted_at_utc"))


def missed_polls(spark: SparkSession, data_dir: str, start: str = STORED_SPAN[0], end: str = STORED_SPAN[1]) -> DataFrame:
    """Hours of the stored span with no stored snapshot (poller or append outages)."""
    flat = read_snapshots(spark, data_dir).select("inserted_at_utc")
    flat = flat.where(stamp_bounds(flat, "inserted_at_utc", to_utc_datetime(start), to_utc_datetime(end)))
    instants = flat.withColumn("ts", parse_stamp("inserted_at_utc")).where(F.col("ts").isNotNull())
    return quality.missing_poll_hours(spark, instants, start, end)


def category_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category names differing only in case or surrounding spaces."""
    return quality.name_variants(read_snapshots(spark, data_dir).select("categories"))


def dedupe_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows with whole-row repeats removed."""
    return quality.dedupe_rows(read_snapshots(spark, data_dir))


def quarantine(df: DataFrame, path: str) -> DataFrame:
    """Write the rows the hourly series cannot use to their own table; return the usable rows."""
    usable, bad = quality.split_usable(df)
    bad.write.mode("append").parquet(path)
    return usable


def validate_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine unusable stored rows with a reason; returns the quarantine table read back."""
    path = fresh_dir(spark, "quarantine")
    quarantine(read_snapshots(spark, data_dir), path)
    return spark.read.parquet(path).select("id", "categories", "calls", "inserted_at_utc", "reason")


def retain_window(df: DataFrame, as_of: str | datetime, days: int = RETENTION_DAYS) -> DataFrame:
    """Rows stamped at or after as_of minus ``days``, tagged with ``version_date`` (UTC date of as_of)."""
    kept = trailing_window(df, as_of, hours=days * 24).drop("ts")
    return kept.withColumn("version_date", F.lit(to_utc_datetime(as_of).date()))


def retain_two_weeks(spark: SparkSession, data_dir: str, as_of: str | datetime = DEFAULT_AS_OF) -> DataFrame:
    """Keep the last two weeks as a dated version; returns the version read back."""
    path = fresh_dir(spark, "versions")
    retain_window(read_snapshots(spark, data_dir), as_of).write.mode("errorifexists").partitionBy(
        "version_date").parquet(path)
    return spark.read.parquet(path)


def format_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct stored instant spelt in the feed's stamp format."""
    instants = _parsed(spark, data_dir, "inserted_at_utc").select("ts").distinct()
    return instants.withColumn("text", format_stamp("ts"))


def upsert_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge replayed archive rows into stored history; writes the merged table and returns it."""
    stored = _parsed(spark, data_dir, "id", "calls", "inserted_at_utc").select(
        "id", F.col("ts").alias("inserted_at_utc"), "calls")
    replayed = replay_rows(read_archive(spark, data_dir))
    path = fresh_dir(spark, "merged")
    with micros_timestamps(spark):
        history.merge_snapshots(stored, replayed).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


