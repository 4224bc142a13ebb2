"""The raw archive: every accepted payload kept unflattened under its poll stamp.

Archived payloads are named ``data_<fetch instant>.json`` with the instant as
ISO-8601 text (offset included, microseconds left out when zero); the name
is the only place the stamp is kept. Replaying the archive rebuilds the
snapshot rows of those polls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollwise.functions.json import with_json
from pollwise.functions.timestamps import parse_stamp, utc_date
from pollwise.sources.responses import payload_records

FILE_NAME_PATTERN = r"^data_(.+)\.json$"
ARCHIVE_FILE_GLOB = "data_*.json"


def read_archive_files(spark, folder: str) -> DataFrame:
    """A folder of archived payload files (``data_<ISO-8601>.json``), one row per file.

    Each file is read whole (it is one poll's payload, a bounded unit of
    work) and keeps its name as written, ``:`` and ``+`` included. On a
    local filesystem such names need Hadoop's raw local filesystem
    (``spark.hadoop.fs.file.impl=org.apache.hadoop.fs.RawLocalFileSystem``
    at start-up, or ``fs.file.impl`` plus ``fs.file.impl.disable.cache=true``
    in the session), because the checksumming wrapper cannot build a path
    for them.
    """
    files = spark.read.option("wholetext", "true").option("pathGlobFilter", ARCHIVE_FILE_GLOB).text(folder)
    return archive_rows_of_files(files)


def archive_rows_of_files(files: DataFrame) -> DataFrame:
    """Whole-text file rows -> (file_name, payload)."""
    return files.select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("payload"))


def stamp_from_file_name(file_name: Column | str) -> Column:
    """The fetch instant written in ``data_<ISO-8601>.json``; null for other names."""
    file_name = F.col(file_name) if isinstance(file_name, str) else file_name
    inner = F.regexp_extract(file_name, FILE_NAME_PATTERN, 1)
    return parse_stamp(F.when(inner != "", inner))


def archive_file_stamps(archive: DataFrame) -> DataFrame:
    """file_name -> (inserted_at_utc, ingest_date); the payload is not read."""
    stamped = archive.select("file_name", stamp_from_file_name("file_name").alias("inserted_at_utc"))
    return stamped.withColumn("ingest_date", utc_date("inserted_at_utc"))


def invalid_payloads(archive: DataFrame) -> DataFrame:
    """Archived files whose payload is not valid JSON."""
    return with_json(archive.select("file_name", "payload"), "payload", "parsed").where("parsed is null").select("file_name")


def archive_records(archive: DataFrame) -> DataFrame:
    """One row per record of each valid archived payload, with the poll's stamp.

    Accepts both archive shapes: rows of (file_name, payload), where the
    stamp is recovered from the file name, and the archive this library
    writes, (inserted_at_utc, ingest_date, payload), where it is stored.
    ``[]`` and invalid payloads give no rows; every row comes from one
    archived payload.
    """
    if "inserted_at_utc" in archive.columns:
        source = F.col("inserted_at_utc").cast("string").alias("file_name")
        stamp = F.col("inserted_at_utc").alias("fetched_at")
    else:
        source = F.col("file_name")
        stamp = stamp_from_file_name("file_name").alias("fetched_at")
    parsed = with_json(archive.select(source, stamp, "payload"), "payload", "parsed")
    records = payload_records(F.col("parsed"), F.col("payload"))
    return parsed.where(F.col("parsed").isNotNull() & F.col("fetched_at").isNotNull()).select(
        "file_name", "fetched_at", F.explode(records).alias("record"))


def raw_archive_rows(accepted: DataFrame) -> DataFrame:
    """Accepted responses as archive rows: (inserted_at_utc, ingest_date, payload text)."""
    return accepted.select(
        F.col("fetched_at").alias("inserted_at_utc"),
        utc_date("fetched_at").alias("ingest_date"),
        F.col("body").alias("payload"),
    )
