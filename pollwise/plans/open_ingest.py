"""Ingest of whatever the feed sends, into a table that is the only copy.

No field is named beforehand and no raw archive is kept. Every field that a record
holds, at any depth of nested objects, becomes a column of JSON text: 5 and "5" stay
apart, and a later batch may change a field's type. A field gets its column when it
first appears; earlier rows have null there.

Spark doesn't tell column names apart by case, and some characters are awkward in
them. So columns are named by :func:`column_of`, and :func:`stored_records` gives
back the feed's own names.
"""

from __future__ import annotations

import json
import re
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollwise.functions.timestamps import utc_date
from pollwise.operators.drift import nesting_depth, record_leaves
from pollwise.sources.responses import response_records
from pollwise.sources.sinks import append_snapshots, quoted
from pollwise.sources.tables import read_table

#: Columns that the ingest adds to those of the feed. A feed's own field never has these names: capitals are marked.
STAMP, DATE = "INSERTED_AT_UTC", "INGEST_DATE"
#: Fields that the stored table calls by a shorter name.
RENAMED = {"stats.calls": "calls"}


def column_of(path: str) -> str:
    """The column of a field: odd characters in percent form, and the places of its capitals after a ``~``.

    Two fields never share a column, even if Spark ignores case.
    """
    capitals = [str(i) for i, c in enumerate(path) if c != c.lower()]
    name = re.sub(r"[^\w.\\-]|[^\x00-\x7F]", lambda c: quote(c[0], safe=""), path).replace("~", "%7E")
    return name + ("~" + ".".join(capitals) if capitals or not name else "")


def field_of(column: str) -> str:
    """The field that a column holds, by its path joined with dots."""
    path = unquote(column.rsplit("~", 1)[0])
    return RENAMED.get(path, re.sub(r"\\(.)", r"\1", path))


def ingest_open(responses: DataFrame, table: str) -> int:
    """Append the records of landed responses to ``table`` with all their fields; returns the rows added.

    Polls that the table holds already are skipped, so a rerun adds nothing.
    """
    records = response_records(responses)
    depth = records.agg(F.max(nesting_depth(F.col("record")))).first()[0]
    if not depth:
        return 0
    leaves = records.select("fetched_at", F.map_from_entries(record_leaves(F.col("record"), depth)).alias("leaves")).persist()
    try:
        # As many as the feed has fields.
        paths = sorted(r.path for r in leaves.select(F.explode(F.map_keys("leaves")).alias("path")).distinct().collect())
        fields = [F.try_element_at("leaves", F.lit(path)).alias(column_of(path)) for path in paths]
        rows = leaves.select(F.col("fetched_at").alias(STAMP), *fields, utc_date("fetched_at").alias(DATE))
        return append_snapshots(rows, table, stamp=STAMP, partition=DATE)
    finally:
        leaves.unpersist()


def stored_records(spark: SparkSession, table: str) -> DataFrame:
    """The table's records: id, inserted_at_utc, field_names (sorted), and fields, a JSON object of all that they hold."""
    rows = read_table(spark, table)
    columns = [c for c in rows.columns if c not in (STAMP, DATE)]
    held = [F.col(quoted(c)).isNotNull() for c in columns]
    names = [F.when(there, F.lit(field_of(c))) for there, c in zip(held, columns, strict=True)]
    members = [F.concat(F.lit(json.dumps(field_of(c), ensure_ascii=False) + ":"), F.col(quoted(c))) for c in columns]
    record_id = F.col("id").try_cast("bigint") if "id" in columns else F.lit(None).cast("bigint")
    return rows.select(
        record_id.alias("id"), F.col(STAMP).alias("inserted_at_utc"), F.array_sort(F.array_compact(F.array(*names))).alias("field_names"),
        F.concat(F.lit("{"), F.concat_ws(",", *members), F.lit("}")).alias("fields"))
