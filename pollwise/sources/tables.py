"""Locations and readers of the stored tables.

A data folder holds one Parquet dataset per table: ``flat_data`` (stored
snapshot history in the text layout), ``poll_responses`` (landed raw HTTP
responses) and ``payload_archive`` (archived raw payloads keyed by file name).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SNAPSHOT_TABLE = "flat_data"
RESPONSES_TABLE = "poll_responses"
ARCHIVE_TABLE = "payload_archive"


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored table with all its columns; schemas of appended files are merged."""
    return spark.read.option("mergeSchema", "true").parquet(path)


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored snapshot history (text layout)."""
    return spark.read.parquet(table_path(data_dir, SNAPSHOT_TABLE))


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed feed responses: fetched_at, status_code, body."""
    return spark.read.parquet(table_path(data_dir, RESPONSES_TABLE))


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived raw payloads: file_name, payload."""
    return spark.read.parquet(table_path(data_dir, ARCHIVE_TABLE))
