"""Audit of the raw archive against stored history, to know what a replay must repair."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pollwise.functions.json import with_json
from pollwise.operators.series import stamp_bounds, with_instant
from pollwise.plans.activity import stamp_sql
from pollwise.sources.archive import stamp_from_file_name
from pollwise.sources.responses import payload_records, record_field
from pollwise.sources.tables import read_archive, read_snapshots

ARCHIVE_AUDIT_SQL = rf"""
WITH stored AS (
  SELECT DISTINCT id, calls, {stamp_sql('inserted_at_utc')} AS ts FROM flat_data
), named AS (
  SELECT file_name, payload, nullif(regexp_extract(file_name, '^data_(.+)\.json$', 1), '') AS stamp FROM payload_archive
), files AS (
  SELECT file_name, {stamp_sql('stamp')} AS ts, CASE WHEN json_valid(payload) THEN CAST(payload AS JSON) END AS j FROM named
), records AS (
  SELECT file_name, ts, unnest(CASE WHEN json_type(j) = 'ARRAY' THEN json_extract(j, '$[*]') WHEN json_type(j) = 'OBJECT' THEN [j] END) AS rec
  FROM files
), issues AS (
  SELECT DISTINCT file_name, ts, TRY_CAST(json_extract_string(rec, '$.id') AS BIGINT) AS id,
         TRY_CAST(json_extract_string(rec, '$.stats.calls') AS BIGINT) AS calls
  FROM records
), compared AS (
  SELECT i.file_name, i.id, bool_or(s.id IS NOT NULL) AS found, bool_or(s.id IS NOT NULL AND s.calls IS NOT DISTINCT FROM i.calls) AS same
  FROM issues i LEFT JOIN stored s ON s.id = i.id AND s.ts = i.ts WHERE i.id IS NOT NULL GROUP BY ALL
), counted AS (
  SELECT file_name, count(*) AS n, count(*) FILTER (NOT found) AS missing, count(*) FILTER (found AND NOT same) AS changed FROM compared GROUP BY 1
)
SELECT file_name, ts AS inserted_at_utc, CASE WHEN j IS NOT NULL THEN coalesce(n, 0) END AS n_issues,
       CASE WHEN j IS NOT NULL THEN coalesce(missing, 0) END AS n_missing, CASE WHEN j IS NOT NULL THEN coalesce(changed, 0) END AS n_changed
FROM files LEFT JOIN counted USING (file_name)"""


def audit_archive(archive: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per archived file: how many of its issues history lacks, or has with another counter.

    Only history around the archive's own time is read. All counts are null for a
    payload that is not valid JSON. A file name without an instant matches nothing.
    """
    files = with_json(archive.select("file_name", stamp_from_file_name("file_name").alias("ts"), "payload"), "payload", "parsed")
    valid = F.col("parsed").isNotNull()
    record = F.explode_outer(payload_records(F.col("parsed"), F.col("payload"))).alias("record")
    issues = files.select("file_name", "ts", valid.alias("valid"), record).select(
        "file_name", "ts", "valid", record_field(F.col("record"), ["id"], "bigint").alias("id"),
        record_field(F.col("record"), ["stats", "calls"], "bigint").alias("archived")).distinct()

    first, last = archive.select(stamp_from_file_name("file_name").alias("ts")).agg(F.min("ts"), F.max("ts")).first()
    near = with_instant(snapshots).where(stamp_bounds(snapshots, "inserted_at_utc", start=first, end=last))
    # One row per issue and instant; a struct keeps a null counter in the set.
    stored = near.where("ts is not null").groupBy(F.col("id").alias("stored_id"), F.col("ts").alias("stored_ts")).agg(
        F.collect_set(F.struct("calls")).alias("stored"))
    matched = issues.join(stored, (F.col("id") == F.col("stored_id")) & (F.col("ts") == F.col("stored_ts")), "left")
    same = F.exists("stored", lambda row: row["calls"].eqNullSafe(F.col("archived")))
    per_issue = matched.groupBy("file_name", "ts", "valid", "id").agg(
        F.bool_or(F.col("stored").isNotNull()).alias("found"), F.coalesce(F.bool_or(same), F.lit(False)).alias("same"))

    def count(condition: Column) -> Column:
        return F.when(F.col("valid"), F.count_if(F.col("id").isNotNull() & condition))

    return per_issue.groupBy("file_name", F.col("ts").alias("inserted_at_utc"), "valid").agg(
        count(F.lit(True)).alias("n_issues"), count(~F.col("found")).alias("n_missing"),
        count(F.col("found") & ~F.col("same")).alias("n_changed")).drop("valid")


def archive_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every archived payload compared with the stored history."""
    return audit_archive(read_archive(spark, data_dir), read_snapshots(spark, data_dir))
