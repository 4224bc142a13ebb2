"""Streaming ingest, hourly maxima, view refresh and archive replay."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from pollwise.functions.timestamps import instant_literal, to_utc_datetime, utc_date
from pollwise.operators.series import (
    DEFAULT_LOOKBACK_HOURS,
    counter_diff_column,
    fill_zero,
    forward_fill_column,
    hourly_max,
    non_null_groups,
    with_category,
)
from pollwise.plans.activity import all_views
from pollwise.plans.ingest import IngestTargets, ingest_responses, records_to_rows, replay
from pollwise.plans.views import write_views
from pollwise.sources import responses as resp
from pollwise.sources.archive import ARCHIVE_FILE_GLOB, archive_rows_of_files
from pollwise.sources.sinks import append_snapshots, micros_timestamps, new_run_id, read_if_exists

RESPONSE_SCHEMA = "fetched_at timestamp, status_code int, body string"
ARCHIVE_SCHEMA = "file_name string, payload string"
DEFAULT_LATENESS = f"{DEFAULT_LOOKBACK_HOURS} hours"


def _trigger(writer, once: bool, interval: str | None):
    return writer.trigger(availableNow=True) if once or interval is None else writer.trigger(processingTime=interval)


def _start(spark: SparkSession, writer, state_partitions: int | None) -> StreamingQuery:
    """Start a query; ``state_partitions`` sets its shuffle (and state store) partition count.

    A streaming query fixes that count at its first start (it is kept in the
    checkpoint), so it is chosen for the size of the query's state and
    batches, not taken from whatever the session happens to use.
    """
    if state_partitions is None:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, previous)


def read_landed(spark: SparkSession, path: str, schema: str, max_files: int | None = None) -> DataFrame:
    """Files landed under ``path`` (any depth) as a stream, oldest first."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


# --- continuous ingest ----------------------------------------------------------

def start_ingest(spark: SparkSession, landing: str, targets: IngestTargets, checkpoint: str,
                 once: bool = True, interval: str | None = None, max_files: int | None = None,
                 state_partitions: int | None = None) -> StreamingQuery:
    """Ingest responses as they land, with the same stored rows as the batch ingest.

    Every micro-batch runs the batch ingest (reject report, archive, primary,
    backup, audit). Each writer adds only what its target lacks, so a batch
    that is retried after a partial write completes what is missing, and a
    response landed twice, even in different batches, is stored once.
    """
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        ingest_responses(batch, targets)

    writer = read_landed(spark, landing, RESPONSE_SCHEMA, max_files).writeStream.foreachBatch(each_batch)
    return _start(spark, _trigger(writer.option("checkpointLocation", checkpoint), once, interval), state_partitions)


# --- hourly maxima ----------------------------------------------------------------

def stream_rows(responses: DataFrame) -> DataFrame:
    """Stored rows of streamed responses with their category (no cross-batch dedupe)."""
    records = resp.response_records(responses, dedupe=False)
    rows = records_to_rows(records).select("inserted_at_utc", "categories", "calls")
    return with_category(rows).withColumnRenamed("inserted_at_utc", "ts")


def hourly_maxima_stream(responses: DataFrame, lateness: str | None = DEFAULT_LATENESS) -> DataFrame:
    """Largest counter per (UTC hour, category), kept up to date as responses land.

    Tumbling one-hour event-time windows with a watermark of ``lateness``
    (default: the 48-hour lookback, so no row the chart can still show is
    dropped); state of hours older than the watermark is removed. With
    ``lateness=None`` no row is ever too late, at the cost of state that
    grows with the number of hours seen. Null categories are removed after
    aggregation.
    """
    rows = stream_rows(responses)
    if lateness is not None:
        rows = rows.withWatermark("ts", lateness)
    grouped = rows.groupBy(F.window("ts", "1 hour"), "category").agg(
        F.max("calls").alias("calls"), F.count(F.lit(1)).alias("_rows"))
    return non_null_groups(grouped, "category", "_rows").select(F.col("window.start").alias("hour"), "category", "calls")


def start_hourly_maxima(spark: SparkSession, landing: str, table: str, checkpoint: str,
                        lateness: str | None = DEFAULT_LATENESS, once: bool = True,
                        interval: str | None = None, max_files: int | None = None,
                        state_partitions: int | None = None) -> StreamingQuery:
    """Append each micro-batch's updated groups to ``table``; read it with :func:`read_hourly_maxima`.

    Updates are tagged with their batch id. A retried batch may append its
    updates again, which is harmless: a maximum taken twice is the same.
    """
    def each_batch(updates: DataFrame, batch_id: int) -> None:
        append_updates(updates, table, batch_id)

    stream = hourly_maxima_stream(read_landed(spark, landing, RESPONSE_SCHEMA, max_files), lateness)
    writer = stream.writeStream.outputMode("update").foreachBatch(each_batch)
    return _start(spark, _trigger(writer.option("checkpointLocation", checkpoint), once, interval), state_partitions)


def append_updates(updates: DataFrame, table: str, batch_id: int) -> None:
    """Append updated hourly maxima, partitioned by the UTC date of their hour."""
    tagged = updates.withColumn("batch_id", F.lit(batch_id)).withColumn("hour_date", utc_date("hour"))
    with micros_timestamps(updates.sparkSession):
        tagged.write.mode("append").partitionBy("hour_date").parquet(table)


def read_hourly_maxima(spark: SparkSession, table: str, since: str | datetime | None = None) -> DataFrame:
    """The current hourly maxima: the largest of all updates per (hour, category).

    With ``since``, only date partitions that can hold hours at or after it
    are read.
    """
    updates = spark.read.parquet(table)
    if since is not None:
        start = to_utc_datetime(since)
        updates = updates.where((F.col("hour_date") >= F.lit(start.date())) & (F.col("hour") >= instant_literal(
            start.replace(minute=0, second=0, microsecond=0))))
    return updates.groupBy("hour", "category").agg(F.max("calls").alias("calls"))


# --- view refresh from the hourly maxima ----------------------------------------------

def series_from_maxima(maxima: DataFrame, partial_rows: DataFrame, as_of: str | datetime,
                       hours: int = DEFAULT_LOOKBACK_HOURS) -> DataFrame:
    """The hourly series at ``as_of`` from hourly maxima plus the rows of the cut hour.

    Hours that start at or after the cutoff come from the maxima; the hour
    holding the cutoff, when the cutoff is not on the hour, is rebuilt from
    ``partial_rows`` (ts, category, calls) stamped at or after the cutoff.
    """
    cutoff = to_utc_datetime(as_of) - timedelta(hours=hours)
    cut_hour = cutoff.replace(minute=0, second=0, microsecond=0)
    whole = maxima.where(F.col("hour") >= instant_literal(cutoff))
    if cut_hour != cutoff:
        part = partial_rows.where(
            (F.col("ts") >= instant_literal(cutoff)) & (F.col("ts") < instant_literal(cut_hour + timedelta(hours=1)))
            & F.col("category").isNotNull()
        ).groupBy("category").agg(F.max("calls").alias("calls")).select(
            instant_literal(cut_hour).alias("hour"), "category", "calls")
        whole = whole.unionByName(part)
    filled = whole.withColumn("calls", forward_fill_column("calls", "category", "hour"))
    return filled.select("hour", "category", "calls",
                         fill_zero(counter_diff_column("calls", "category", "hour")).alias("hourly_calls"))


def latest_stamp(spark: SparkSession, rows_path: str) -> datetime | None:
    """The latest fetch instant stored so far (one aggregate row)."""
    stored = read_if_exists(spark, rows_path, StructType.fromDDL("ts timestamp, ingest_date date"))
    if stored is None:
        return None
    # Spark answers the first question from the folder names alone.
    newest = stored.agg(F.max("ingest_date")).first()[0]
    return stored.where(F.col("ingest_date") == F.lit(newest)).agg(F.max("ts")).first()[0]


def start_view_refresh(spark: SparkSession, landing: str, root: str, checkpoint: str,
                       as_of: str | datetime | Callable[[DataFrame], datetime] | None = None,
                       once: bool = True, interval: str | None = None,
                       max_files: int | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Keep published views current as responses land.

    Each micro-batch folds the batch's hourly maxima into ``root/hourly``
    (max again, safe on replay), stores the rows of the batch under
    ``root/rows`` by date (for the partially cut first hour, skipping polls
    already stored), then recomputes differences and every view at ``as_of``
    from the small hourly table and publishes them as a new run of
    ``root/views`` (read with :func:`pollwise.plans.views.read_views`).
    Without an ``as_of`` each refresh uses the latest fetch instant stored
    so far.
    """
    hourly, rows_path, views_path = f"{root}/hourly", f"{root}/rows", f"{root}/views"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        rows = stream_rows(batch).withColumn("ingest_date", utc_date("ts")).persist()
        try:
            updates = hourly_max(rows)
            append_updates(updates, hourly, batch_id)
            append_snapshots(rows, rows_path, stamp="ts")
        finally:
            rows.unpersist()
        session = batch.sparkSession  # the stream's own session and settings
        if read_if_exists(session, hourly) is None:
            return
        at = as_of(batch) if callable(as_of) else as_of
        if at is None:
            at = latest_stamp(session, rows_path)
            if at is None:
                return
        cutoff = to_utc_datetime(at) - timedelta(hours=DEFAULT_LOOKBACK_HOURS)
        maxima = read_hourly_maxima(session, hourly, since=cutoff)
        partial = read_if_exists(session, rows_path)
        partial = partial.where(F.col("ingest_date") >= F.lit(cutoff.date()))
        # A retried batch publishes a newer run with the same batch prefix.
        write_views(all_views(series_from_maxima(maxima, partial, at)), views_path, new_run_id(prefix=batch_id))

    writer = read_landed(spark, landing, RESPONSE_SCHEMA, max_files).writeStream.foreachBatch(each_batch)
    return _start(spark, _trigger(writer.option("checkpointLocation", checkpoint), once, interval), state_partitions)


# --- archive replay -----------------------------------------------------------------

def start_archive_replay(spark: SparkSession, landing: str, table: str, invalid_table: str, checkpoint: str,
                         once: bool = True, interval: str | None = None,
                         max_files: int | None = None, files: bool = False,
                         state_partitions: int | None = None) -> StreamingQuery:
    """Replay archived payload files into the snapshot table as they are added.

    ``landing`` holds either Parquet rows of (file_name, payload) or, with
    ``files=True``, the archived ``data_<ISO-8601>.json`` payload files
    themselves.

    The checkpoint records which files are done, so none is replayed twice;
    rows are appended by ingest_date, skipping polls already stored, and
    files whose payload is not valid JSON are listed in ``invalid_table``.
    """
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        # Reading the files again costs less than keeping their unpacked payloads.
        replay(batch, table, invalid_table)

    if files:
        reader = spark.readStream.option("wholetext", "true").option("pathGlobFilter", ARCHIVE_FILE_GLOB)
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        source = archive_rows_of_files(reader.text(landing))
    else:
        source = read_landed(spark, landing, ARCHIVE_SCHEMA, max_files)
    writer = source.writeStream.foreachBatch(each_batch)
    return _start(spark, _trigger(writer.option("checkpointLocation", checkpoint), once, interval), state_partitions)
