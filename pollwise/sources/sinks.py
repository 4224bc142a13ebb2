"""Writers for snapshot tables, the raw archive, audits and view outputs.

Appends are keyed by the poll stamp. A poll that a target holds whole is
skipped, and one that it holds in part, because a write stopped half-way, gets
the rows it lacks. So rerunning an ingest over the same responses adds nothing,
and retrying it completes whatever was missed. The check counts rows per stamp
and reads only that column, of the date partitions the batch touches.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from datetime import date, datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PARTITION_COLUMN = "ingest_date"
PUBLISHED = "run_id string, published_at timestamp"
_TIMESTAMP_TYPE = "spark.sql.parquet.outputTimestampType"
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def _setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def micros_timestamps(spark: SparkSession) -> AbstractContextManager[None]:
    """Write timestamps as Parquet TIMESTAMP_MICROS while the block runs.

    Spark's default, INT96, carries no usable min/max statistics, so filters
    on stamps could not skip row groups of the tables written here.
    """
    return _setting(spark, _TIMESTAMP_TYPE, "TIMESTAMP_MICROS")


def read_if_exists(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The Parquet dataset at ``path``, or None when nothing was written there yet.

    With a ``schema`` no file is opened to learn the columns; those that a file
    lacks are null. Without one, the columns of all files are merged.
    """
    reader = spark.read.option("mergeSchema", "true") if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def append_rows(batch: DataFrame, path: str, partition: str = PARTITION_COLUMN) -> None:
    """Plain append to a table partitioned by ``partition``, created when absent; existing rows stay.

    Rows are first dealt by partition into files of about the session's
    advisory size, so that neither many small files nor one huge task results.
    """
    with micros_timestamps(batch.sparkSession):
        batch.hint("rebalance", F.col(partition)).write.mode("append").partitionBy(partition).parquet(path)


def append_in_place(batch: DataFrame, path: str, partition: str = PARTITION_COLUMN, open_files: int = 40) -> None:
    """Like :func:`append_rows`, but every task writes the rows it reads, so that none are shuffled.

    This suits a whole history, whose tasks read many rows of each date. A task
    keeps up to ``open_files`` dates open; it sorts the rows of any further ones.
    """
    spark = batch.sparkSession
    with micros_timestamps(spark), _setting(spark, _OPEN_FILES, str(open_files)):
        batch.write.mode("append").partitionBy(partition).parquet(path)


def touched_dates(batch: DataFrame, partition: str = PARTITION_COLUMN) -> list[date | None]:
    """The date partitions that ``batch`` has rows for."""
    return [row[0] for row in batch.select(partition).distinct().collect()]


def quoted(name: str) -> str:
    """A column's name, so that it stands for that column whatever its characters."""
    return "`" + name.replace("`", "``") + "`"


def _within(partition: str, dates: list[date | None]) -> Column:
    inside = F.col(partition).isin([d for d in dates if d is not None])
    return inside | F.col(partition).isNull() if None in dates else inside


def append_snapshots(batch: DataFrame, path: str, stamp: str = "inserted_at_utc",
                     partition: str = PARTITION_COLUMN, dates: list[date | None] | None = None,
                     append: Callable[[DataFrame, str, str], None] = append_rows) -> int:
    """Append the rows of ``batch`` that the table at ``path`` lacks, creating it when absent.

    Nothing is deduplicated within the batch. A poll (all rows of one
    ``stamp``) with as many rows in the table as in the batch is skipped; of one
    with fewer, the rows not yet stored are added, repeats counted. ``dates``
    are the batch's date partitions, if known, and ``append`` writes the rows.
    Returns how many rows were lacking.
    """
    stored = read_if_exists(batch.sparkSession, path, batch.schema)
    if stored is None:
        n = batch.count()
        if n:
            append(batch, path, partition)
        return n
    stored = stored.where(_within(partition, touched_dates(batch, partition) if dates is None else dates))
    wanted = batch.groupBy(F.col(stamp).alias("_poll")).agg(F.count("*").alias("_rows"))
    known = stored.groupBy(F.col(stamp).alias("_known")).agg(F.count("*").alias("_stored"))
    lacking = (
        wanted.join(known, F.col("_poll").eqNullSafe(F.col("_known")), "left")
        .select("_poll", "_rows", F.coalesce("_stored", F.lit(0)).alias("_stored"))
        .where("_rows > _stored")
    )
    n, in_part = lacking.agg(F.sum(F.col("_rows") - F.col("_stored")), F.count_if(F.col("_stored") > 0)).first()
    if not n:
        return 0

    def of_polls(rows: DataFrame, polls: DataFrame) -> DataFrame:
        return rows.join(polls, F.col(stamp).eqNullSafe(F.col("_poll")), "left_semi")

    fresh = of_polls(batch, lacking.where("_stored = 0"))
    if in_part:
        partly = lacking.where("_stored > 0")
        fresh = fresh.union(of_polls(batch, partly).exceptAll(of_polls(stored.select([quoted(c) for c in batch.columns]), partly)))
    append(fresh, path, partition)
    return n


def mirrored_append(batch: DataFrame, paths: Sequence[str], stamp: str = "inserted_at_utc",
                    partition: str = PARTITION_COLUMN, dates: list[date | None] | None = None) -> list[int]:
    """Append the same batch to a primary and then each backup table.

    Each target is checked on its own, so a retry fills in whatever a failed
    run did not reach. Persist a batch that is costly to compute.
    """
    if dates is None:
        dates = touched_dates(batch, partition)
    return [append_snapshots(batch, path, stamp, partition, dates) for path in paths]


def append_new_keys(batch: DataFrame, path: str, keys: Sequence[str], partition: str | None = None,
                    dates: list[date | None] | None = None) -> int:
    """Append rows whose key is not yet stored at ``path`` (audit and reject tables); nulls match nulls.

    With a ``partition``, only the stored rows of the batch's dates are compared.
    """
    stored = read_if_exists(batch.sparkSession, path, batch.schema)
    fresh = batch
    if stored is not None:
        if partition:
            stored = stored.where(_within(partition, touched_dates(batch, partition) if dates is None else dates))
        # Null-safe key equality: a response with no status is still the same response.
        known = stored.select(*[F.col(k).alias(f"_known_{k}") for k in keys]).distinct()
        condition = F.lit(True)
        for k in keys:
            condition = condition & F.col(k).eqNullSafe(F.col(f"_known_{k}"))
        fresh = batch.join(known, on=condition, how="left_anti")
    fresh = fresh.persist()
    try:
        n = fresh.count()
        if n and partition:
            append_rows(fresh, path, partition)
        elif n:
            with micros_timestamps(fresh.sparkSession):
                fresh.write.mode("append").parquet(path)
        return n
    finally:
        fresh.unpersist()


def new_run_id(prefix: int | None = None) -> str:
    """A fresh, sortable run id: optional zero-padded prefix, wall-clock micros, random suffix."""
    now = datetime.now(timezone.utc)
    micros = int(now.timestamp()) * 1_000_000 + now.microsecond
    head = f"{prefix:012d}-" if prefix is not None else ""
    return f"{head}{micros:020d}-{uuid.uuid4().hex[:8]}"


def run_path(root: str, run_id: str) -> str:
    return f"{root.rstrip('/')}/runs/run_id={run_id}"


def publish_run(spark: SparkSession, root: str, run_id: str) -> None:
    """Mark a fully written run as the newest published one (append-only log)."""
    log = spark.createDataFrame([(run_id, datetime.now(timezone.utc))], PUBLISHED)
    with micros_timestamps(spark):
        log.coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/published")


def published_runs(spark: SparkSession, root: str) -> DataFrame | None:
    """The log of publications under ``root``: run_id, published_at (None before the first)."""
    return read_if_exists(spark, f"{root.rstrip('/')}/published", StructType.fromDDL(PUBLISHED))


def latest_run(spark: SparkSession, root: str) -> str | None:
    """The run published last under ``root``, whatever its id (None before the first publication)."""
    log = published_runs(spark, root)
    return None if log is None else log.agg(F.max(F.struct("published_at", "run_id"))).first()[0]["run_id"]


def superseded_runs(spark: SparkSession, root: str, before: datetime) -> list[str]:
    """Folders of runs that were published before ``before`` and that readers no longer see.

    Nothing is deleted here. Remove these folders with your storage's own tools
    once no query that started earlier can still be reading them.
    """
    log = published_runs(spark, root)
    if log is None:
        return []
    last = log.groupBy("run_id").agg(F.max("published_at").alias("published_at"))
    old = last.where((F.col("published_at") < F.lit(before)) & (F.col("run_id") != latest_run(spark, root)))
    return [run_path(root, row.run_id) for row in old.orderBy("published_at", "run_id").collect()]


def write_run(df: DataFrame, root: str, run_id: str, name: str, partition: str | None = None) -> str:
    """Write one dataset of a run into its own new folder (never over an existing one)."""
    path = f"{run_path(root, run_id)}/{name}"
    writer = df.write.mode("errorifexists")
    writer = writer.partitionBy(partition) if partition else writer
    with micros_timestamps(df.sparkSession):
        writer.parquet(path)
    return path


def read_latest(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Dataset ``name`` of the newest published run under ``root``.

    Each publication writes a new run and then logs it, so a reader sees
    either the whole previous run or the whole new one. Earlier runs are
    kept, never deleted; what a newer run lacks is simply not read.
    """
    run_id = latest_run(spark, root)
    if run_id is None:
        raise FileNotFoundError(f"nothing published under {root}")
    path = f"{run_path(root, run_id)}/{name}"
    return spark.read.option("basePath", path).parquet(path)
