"""Field paths seen in landed records, to catch fields that appear or vanish."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nesting_depth(record: Column) -> Column:
    """How deep the value's own objects and lists are nested."""
    brackets = F.regexp_extract_all(F.schema_of_variant(record), F.lit("([<>])"))
    start = F.struct(F.lit(0).alias("now"), F.lit(0).alias("most"))

    def follow(depth: Column, bracket: Column) -> Column:
        now = depth["now"] + F.when(bracket == "<", 1).otherwise(-1)
        return F.struct(now.alias("now"), F.greatest(depth["most"], now).alias("most"))

    return F.aggregate(brackets, start, follow, lambda depth: depth["most"])


def _paths(value: Column, prefix: Column, depth: int) -> Column:
    """Dotted paths of every key under ``value`` down to ``depth`` object levels (lists not opened)."""
    entries = F.coalesce(F.map_entries(F.try_variant_get(value, "$", "map<string,variant>")),
                         F.array().cast("array<struct<key:string,value:variant>>"))
    own = F.transform(entries, lambda e: F.concat(prefix, e["key"]))
    if depth <= 1:
        return own
    nested = F.flatten(F.transform(entries, lambda e: _paths(e["value"], F.concat(prefix, e["key"], F.lit(".")),
                                                           depth - 1)))
    return F.concat(own, nested)


def _joined(prefix: Column, name: Column) -> Column:
    """A path as one text: names joined by dots, with dots and backslashes inside a name escaped."""
    escaped = F.replace(F.replace(name, F.lit("\\"), F.lit("\\\\")), F.lit("."), F.lit("\\."))
    return F.concat(prefix, escaped)


def record_leaves(value: Column, depth: int, prefix: Column | None = None) -> Column:
    """All fields of a record that hold something: array of (path, json), objects opened down to ``depth`` levels.

    ``json`` is the value as JSON text, and lists stay whole. Names within a path
    are joined by dots; a dot or backslash of a name's own has a backslash before it.
    """
    prefix = F.lit("") if prefix is None else prefix
    entries = F.map_entries(F.try_variant_get(value, "$", "map<string,variant>"))

    def opened(entry: Column) -> Column:
        path = _joined(prefix, entry["key"])
        leaf = F.array(F.struct(path.alias("path"), F.to_json(entry["value"]).alias("json")))
        if depth <= 1:
            return leaf
        return F.coalesce(record_leaves(entry["value"], depth - 1, F.concat(path, F.lit("."))), leaf)

    return F.filter(F.flatten(F.transform(entries, opened)), lambda leaf: leaf["json"] != "null")


def field_paths(records: DataFrame, stamp: str = "fetched_at", record: str = "record") -> DataFrame:
    """One row per (record, dotted field path present in it), with the record's stamp.

    Objects are opened level by level (a key counts as present even when its
    value is null); lists are one field and are not opened. The number of
    levels is that of the deepest record (one aggregate), so a field that is an
    object in some records only is opened there; all paths of a record are then
    listed by one nested expression.
    """
    depth = records.agg(F.max(nesting_depth(F.col(record)))).first()[0]
    if not depth:
        return records.select(stamp, F.lit(None).cast("string").alias("path")).limit(0)
    return records.select(stamp, F.explode(_paths(F.col(record), F.lit(""), depth)).alias("path"))


def drift_report(records: DataFrame, stamp: str = "fetched_at", record: str = "record") -> DataFrame:
    """Per field path: first and last stamp of records having it, and how many do."""
    return field_paths(records, stamp, record).groupBy(F.col("path").alias("field")).agg(
        F.min(stamp).alias("first_seen"), F.max(stamp).alias("last_seen"), F.count(F.lit(1)).alias("n_records"))
