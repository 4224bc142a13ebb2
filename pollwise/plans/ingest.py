"""Ingest: landed responses -> stored snapshot rows, archive, mirror and audit.

The ingest of one set of responses runs in this order:

1. report rejected responses (status not 200, no status, body not JSON);
2. archive each accepted body unflattened under its poll stamp, *before*
   any table append, so a failed append never loses a payload;
3. flatten records: nested objects become columns named by path joined
   with ``_``, ``stats_calls`` becomes ``calls``, lists stay whole and the
   two opaque list fields are kept as JSON text; every record of a poll is
   stamped with the response's fetch time (never the job's clock);
4. append the rows to the primary table, then to the backup, both
   partitioned by ``ingest_date``;
5. append an audit count of rows per poll stamp.

Every step adds only what its target lacks, so a rerun over the same
responses adds no rows and a retry completes polls that were stored in part.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pollwise.functions.categories import decode_categories
from pollwise.functions.timestamps import floor_hour, format_stamp, parse_stamp, utc_date
from pollwise.operators.drift import drift_report
from pollwise.operators.flatten import flatten_records, rename_if_present
from pollwise.operators.series import hourly_series, snapshot_rows as windowed_rows
from pollwise.sources import archive as arch
from pollwise.sources import responses as resp
from pollwise.sources.sinks import (
    append_in_place,
    append_new_keys,
    append_snapshots,
    micros_timestamps,
    mirrored_append,
    new_run_id,
    publish_run,
    touched_dates,
    write_run,
)
from pollwise.sources.storage import fresh_dir
from pollwise.sources.tables import read_archive, read_responses, read_snapshots

JSON_TEXT_FIELDS = ("contactAreas", "outcomeModels")
RESPONSES_AS_OF = "2026-03-02T23:30:00Z"

# Column order of stored snapshot rows in the native layout.
SNAPSHOT_COLUMNS = (
    "id", "name", "slug", "reason", "script", "categories", "contactAreas", "outcomeModels", "active",
    "createdAt", "calls", "meta_source_region", "meta_priority", "urgency", "inserted_at_utc", "ingest_date",
)


def records_to_rows(records: DataFrame, schema: str | StructType = resp.ISSUE_RECORD_SCHEMA, stamp: str = "fetched_at",
                    json_fields: tuple[str, ...] = JSON_TEXT_FIELDS) -> DataFrame:
    """Record variants -> flat snapshot rows in the native layout.

    ``inserted_at_utc`` is the poll's fetch instant and ``ingest_date`` its
    UTC date. Fields missing from a record are null; ``json_fields`` hold
    JSON text whose parsed value equals the record's (``null`` for null).
    """
    typed = records.select(stamp, "record", resp.typed_record("record", schema).alias("r"))
    fields = [f.name for f in typed.schema["r"].dataType.fields]
    columns = [
        resp.field_json("record", f).alias(f) if f in json_fields else F.col("r").getField(f).alias(f)
        for f in fields
    ]
    flat = flatten_records(typed.select(*columns, F.col(stamp).alias("inserted_at_utc")))
    flat = rename_if_present(flat, "stats_calls", "calls")
    flat = flat.withColumn("ingest_date", utc_date("inserted_at_utc"))
    ordered = [c for c in SNAPSHOT_COLUMNS if c in flat.columns]
    return flat.select(*ordered, *[c for c in flat.columns if c not in ordered])


def response_rows(responses: DataFrame, schema: str = resp.ISSUE_RECORD_SCHEMA) -> DataFrame:
    """Stored snapshot rows of every ingestible response (nothing written)."""
    return records_to_rows(resp.response_records(responses), schema)


@dataclass(frozen=True)
class IngestTargets:
    """Where one ingest writes: tables and audits, all Parquet folders."""

    primary: str
    backup: str
    archive: str
    audit: str
    rejected: str

    @classmethod
    def under(cls, root: str) -> "IngestTargets":
        return cls(*(f"{root}/{name}" for name in ("primary", "backup", "archive", "audit", "rejected")))


@dataclass(frozen=True)
class IngestReport:
    rejected: int
    archived: int
    appended: list[int]
    audited: int


def ingest_responses(responses: DataFrame, targets: IngestTargets, schema: str | None = None) -> IngestReport:
    """Run the whole ingest of a set of landed responses into ``targets``.

    Fields that the feed adds become new columns, which readers merge with
    ``mergeSchema``: text, as their type may still change, and under a name of
    their own where the table needs theirs. To store certain
    fields only, name them in ``schema``, the record's struct type.
    """
    tagged = resp.triaged(responses).withColumn("ingest_date", utc_date("fetched_at")).persist()
    try:
        dates = touched_dates(tagged)
        rejected = append_new_keys(tagged.where("reason is not null").drop("payload"), targets.rejected,
                                   ["fetched_at", "status_code"], "ingest_date", dates)
        accepted = resp.ingestible(tagged, already_triaged=True)
        archived = append_snapshots(arch.raw_archive_rows(accepted), targets.archive, dates=dates)
        records = accepted.select("fetched_at", F.explode(
            resp.payload_records(F.col("payload"), F.col("body"))).alias("record"))
        rows = records_to_rows(records, schema or resp.open_record_schema(records, taken=SNAPSHOT_COLUMNS)).persist()
        try:
            appended = mirrored_append(rows, [targets.primary, targets.backup], dates=dates)
            audit = rows.groupBy("inserted_at_utc", "ingest_date").agg(F.count(F.lit(1)).alias("n_rows"))
            audited = append_new_keys(audit, targets.audit, ["inserted_at_utc"], "ingest_date", dates)
        finally:
            rows.unpersist()
    finally:
        tagged.unpersist()
    return IngestReport(rejected, archived, appended, audited)


def _ingested(spark: SparkSession, data_dir: str) -> tuple[SparkSession, IngestTargets]:
    targets = IngestTargets.under(fresh_dir(spark, "ingest"))
    ingest_responses(read_responses(spark, data_dir), targets)
    return spark, targets


# --- DuckDB statements of the same results ----------------------------------

# Distinct accepted responses with valid JSON bodies, one row per record (rec JSON).
_RECORDS_SQL = """
WITH responses AS (
  SELECT DISTINCT timezone('UTC', fetched_at) AS fetched_at, status_code, body FROM poll_responses
), accepted AS (
  SELECT fetched_at, CAST(body AS JSON) AS j FROM responses WHERE status_code = 200 AND json_valid(body)
), records AS (
  SELECT fetched_at, unnest(CASE WHEN json_type(j) = 'ARRAY' THEN json_extract(j, '$[*]')
                                 WHEN json_type(j) = 'OBJECT' THEN [j] END) AS rec
  FROM accepted
), rows AS (
  SELECT fetched_at, TRY_CAST(json_extract_string(rec, '$.id') AS BIGINT) AS id,
         TRY_CAST(json_extract_string(rec, '$.stats.calls') AS BIGINT) AS calls,
         CASE WHEN json_type(rec, '$.categories') IS DISTINCT FROM 'ARRAY'
                   OR json_array_length(rec, '$.categories') = 0 THEN 'Unknown'
              ELSE json_extract_string(rec, '$.categories[0].name') END AS category,
         CAST(fetched_at AS DATE) AS ingest_date
  FROM records
)"""

STATUS_GATE_SQL = """
SELECT DISTINCT timezone('UTC', fetched_at) AS fetched_at, status_code,
       coalesce(status_code = 200, false) AS accepted
FROM (SELECT DISTINCT * FROM poll_responses)"""
RENAME_IF_PRESENT_SQL = _RECORDS_SQL + "\nSELECT id, fetched_at, calls FROM rows"
STAMP_INGEST_TIME_SQL = _RECORDS_SQL + """
SELECT id, fetched_at AS inserted_at_utc,
       regexp_replace(strftime(fetched_at, '%Y-%m-%dT%H:%M:%S.%f'), '\\.000000$', '') || '+00:00' AS inserted_at_text
FROM rows"""
INGEST_COUNTS_SQL = _RECORDS_SQL + "\nSELECT fetched_at AS inserted_at_utc, count(*) AS n_rows FROM rows GROUP BY 1"
MIRRORED_APPEND_SQL = _RECORDS_SQL + """, per_date AS (SELECT ingest_date, count(*) AS n_rows FROM rows GROUP BY 1)
SELECT 'primary' AS target, ingest_date, n_rows FROM per_date
UNION ALL
SELECT 'backup' AS target, ingest_date, n_rows FROM per_date"""
RESPONSE_STATUS_COUNTS_SQL = """
SELECT date_trunc('hour', timezone('UTC', fetched_at)) AS hour, status_code, count(*) AS n_responses
FROM (SELECT DISTINCT * FROM poll_responses) GROUP BY 1, 2"""
RESPONSES_TO_ACTIVITY_SQL = _RECORDS_SQL + """, peaks AS (
  SELECT date_trunc('hour', fetched_at) AS hour, category, max(calls) AS calls
  FROM rows WHERE fetched_at >= TIMESTAMP '2026-03-02 23:30:00' - INTERVAL 48 HOUR AND category IS NOT NULL
  GROUP BY 1, 2
), filled AS (
  SELECT hour, category, last_value(calls IGNORE NULLS) OVER (
           PARTITION BY category ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS calls
  FROM peaks
)
SELECT hour, category, calls,
       coalesce(calls - lag(calls) OVER (PARTITION BY category ORDER BY hour), 0) AS hourly_calls
FROM filled"""
ARCHIVE_FILE_STAMPS_SQL = r"""
WITH named AS (
  SELECT file_name, regexp_extract(file_name, '^data_(.+)\.json$', 1) AS s FROM payload_archive
), stamped AS (
  SELECT file_name,
         CASE WHEN regexp_full_match(s, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
              THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(s, '(Z|[+-]\d{2}:\d{2})$') THEN s
                                                 ELSE s || '+00:00' END AS TIMESTAMPTZ)) END AS inserted_at_utc
  FROM named
)
SELECT file_name, inserted_at_utc, CAST(inserted_at_utc AS DATE) AS ingest_date FROM stamped"""
REJECTED_RESPONSES_SQL = """
SELECT timezone('UTC', fetched_at) AS fetched_at, status_code, body,
       CASE WHEN status_code IS DISTINCT FROM 200 THEN 'bad_status' ELSE 'invalid_json' END AS reason
FROM (SELECT DISTINCT * FROM poll_responses)
WHERE status_code IS DISTINCT FROM 200 OR body IS NULL OR NOT json_valid(body)"""
INVALID_ARCHIVE_PAYLOADS_SQL = "SELECT file_name FROM payload_archive WHERE NOT json_valid(payload)"


# --- jobs over the landed responses -------------------------------------------

def status_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct response with its status and whether it is accepted; the rejected ones are also stored."""
    responses = read_responses(spark, data_dir).select("fetched_at", "status_code", "body")
    return gate_responses(responses, fresh_dir(spark, "rejected") + "/responses")


def gate_responses(responses: DataFrame, rejected_path: str) -> DataFrame:
    """Write the responses whose status is not 200 to ``rejected_path``, a new folder, and return all with the decision."""
    accepted, rejected = resp.status_gate(responses)
    with micros_timestamps(responses.sparkSession):
        rejected.drop("accepted").write.parquet(rejected_path)
    return accepted.union(rejected).select("fetched_at", "status_code", "accepted")


def rejected_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed responses that are not ingested, with why: bad_status or invalid_json."""
    return resp.rejected_responses(read_responses(spark, data_dir))


def snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted bodies as nested records, one row per record, stamped with fetched_at."""
    records = resp.response_records(read_responses(spark, data_dir))
    typed = records.select("fetched_at", resp.typed_record("record").alias("r"))
    return typed.select("fetched_at", "r.id", "r.name", "r.categories", "r.stats", "r.meta", "r.urgency")


def flatten_response_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with nested objects flattened into path-named columns, lists kept whole."""
    records = resp.response_records(read_responses(spark, data_dir))
    flat = flatten_records(records.select("fetched_at", resp.typed_record("record").alias("r")).select(
        "fetched_at", "r.*"))
    return flat.select("fetched_at", "id", "active", "urgency", "categories", "contactAreas", "outcomeModels",
                       "stats_calls", "meta_source_region", "meta_priority")


def stamp_ingest_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record stamped with its response's fetch time, also as stored ISO-8601 text."""
    records = resp.response_records(read_responses(spark, data_dir))
    return records.select(
        resp.typed_record("record")["id"].alias("id"),
        F.col("fetched_at").alias("inserted_at_utc"),
        format_stamp("fetched_at").alias("inserted_at_text"),
    )


def rename_counter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flattened counter stats_calls renamed to calls (a no-op when absent)."""
    records = resp.response_records(read_responses(spark, data_dir))
    flat = flatten_records(records.select("fetched_at", resp.typed_record("record").alias("r")).select(
        "fetched_at", "r.*"))
    return rename_if_present(flat, "stats_calls", "calls").select("id", "fetched_at", "calls")


def encode_json_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three nested record fields as JSON text (``null`` for null or missing)."""
    records = resp.response_records(read_responses(spark, data_dir))
    return records.select(
        resp.typed_record("record")["id"].alias("id"),
        "fetched_at",
        *[resp.field_json("record", f).alias(f) for f in ("categories", "contactAreas", "outcomeModels")],
    )


def ingest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed responses into fresh tables; returns the primary table read back."""
    _, targets = _ingested(spark, data_dir)
    return spark.read.parquet(targets.primary).select(*SNAPSHOT_COLUMNS)


def raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw archive written by an ingest, read back."""
    _, targets = _ingested(spark, data_dir)
    return spark.read.parquet(targets.archive).select("inserted_at_utc", "ingest_date", "payload")


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of rows appended per poll stamp, read back."""
    _, targets = _ingested(spark, data_dir)
    return spark.read.parquet(targets.audit).select("inserted_at_utc", "n_rows")


def mirrored_append_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (target, ingest_date) of the primary and backup tables after one ingest."""
    _, targets = _ingested(spark, data_dir)
    sides = [spark.read.parquet(p).select(F.lit(name).alias("target"), "ingest_date")
             for name, p in (("primary", targets.primary), ("backup", targets.backup))]
    both = sides[0].unionByName(sides[1])
    return both.groupBy("target", "ingest_date").agg(F.count(F.lit(1)).alias("n_rows"))


def response_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct landed responses per UTC hour and HTTP status (null status is its own group)."""
    distinct = resp.distinct_responses(read_responses(spark, data_dir).select("fetched_at", "status_code", "body"))
    return distinct.groupBy(floor_hour("fetched_at").alias("hour"), "status_code").agg(
        F.count(F.lit(1)).alias("n_responses"))


def responses_to_activity(spark: SparkSession, data_dir: str, as_of: str | datetime = RESPONSES_AS_OF) -> DataFrame:
    """The hourly category series computed straight from landed responses."""
    rows = response_rows(read_responses(spark, data_dir))
    return hourly_series(windowed_rows(rows, as_of), "category")


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field path seen in landed records, with when it first and last appeared."""
    return drift_report(resp.response_records(read_responses(spark, data_dir)))


def convert_text_history(flat: DataFrame, table: str, rejected: str) -> tuple[int, int]:
    """Rewrite stored text-layout history into the native layout, once.

    Stamps are parsed to UTC instants and categories decoded to lists here,
    so later refreshes read ``ingest_date`` partitions and typed columns
    instead of re-parsing text on every run. Rows whose stamp does not
    parse cannot be placed in a date partition; they are published unchanged
    as a new run under ``rejected`` (read the newest with
    ``read_latest(spark, rejected, "rows")``). Returns (rows converted, rows
    rejected); rerunning skips polls already converted.
    """
    parsed = flat.withColumn("_ts", parse_stamp("inserted_at_utc"))
    bad = parsed.where(F.col("_ts").isNull()).drop("_ts")
    good = parsed.where(F.col("_ts").isNotNull()).select(
        *[decode_categories("categories").alias("categories") if c == "categories"
          else F.col("_ts").alias("inserted_at_utc") if c == "inserted_at_utc" else F.col(f"`{c}`")
          for c in flat.columns],
        utc_date("_ts").alias("ingest_date"),
    )
    n_bad = bad.count()
    if n_bad:
        run_id = new_run_id()
        write_run(bad, rejected, run_id, "rows")
        publish_run(flat.sparkSession, rejected, run_id)
    return append_snapshots(good, table, append=append_in_place), n_bad


def native_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored text-layout history rewritten once in the native layout, read back.

    Stamps are instants, categories are lists, and the table is partitioned
    by ``ingest_date``; rows with unusable stamps are set aside.
    """
    root = fresh_dir(spark, "native")
    convert_text_history(read_snapshots(spark, data_dir), f"{root}/snapshots", f"{root}/bad_stamps")
    return spark.read.parquet(f"{root}/snapshots")


# --- jobs over the raw archive --------------------------------------------------

def archive_file_stamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch instant and UTC date recovered from each archived file name."""
    return arch.archive_file_stamps(read_archive(spark, data_dir).select("file_name"))


def replay_rows(archive: DataFrame, schema: str = resp.ISSUE_RECORD_SCHEMA) -> DataFrame:
    """Snapshot rows rebuilt from archived payloads, stamped from their file names."""
    return records_to_rows(arch.archive_records(archive), schema)


REPLAY_COLUMNS = ("id", "name", "categories", "calls", "meta_source_region", "meta_priority", "urgency",
                  "inserted_at_utc", "ingest_date")


def replay(archive: DataFrame, table: str, invalid: str) -> int:
    """Add the polls of archived payloads that ``table`` lacks, and list files that aren't valid JSON in ``invalid``.

    Returns the number of rows added.
    """
    if "file_name" in archive.columns:
        append_new_keys(arch.invalid_payloads(archive), invalid, ["file_name"])
    return append_snapshots(replay_rows(archive), table)


def replay_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive into a fresh snapshot table by ingest_date; returns it read back."""
    root = fresh_dir(spark, "replay")
    replay(read_archive(spark, data_dir), f"{root}/snapshots", f"{root}/invalid")
    return spark.read.parquet(f"{root}/snapshots").select(*REPLAY_COLUMNS)


def invalid_archive_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived files whose payload is not valid JSON."""
    return arch.invalid_payloads(read_archive(spark, data_dir))
