"""Data-quality checks on stored snapshot rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollwise.functions.categories import first_category_name, primary_category
from pollwise.functions.timestamps import epoch_micros, floor_hour, parse_stamp
from pollwise.operators.series import non_null_groups

# How many groups the polls are put into when repeated rows are looked for.
POLL_GROUPS = 65_536


def dedupe_rows(df: DataFrame, stamp: str = "inserted_at_utc") -> DataFrame:
    """Whole-row repeats removed; nulls equal nulls.

    Retried appends repeat the rows of a few polls. A comparison of short hashes
    finds the groups of polls that may hold repeats, and only their rows are
    then compared whole. All other rows stay where they are. ``df`` is read
    three times, so it should be a stored table.
    """
    # Equal rows have equal stamps. Grouping the stamps bounds what every task is sent.
    tagged = df.withColumn("_polls", F.pmod(F.xxhash64(stamp), F.lit(POLL_GROUPS)).cast("int"))
    hashes = tagged.groupBy("_polls", F.xxhash64(*df.columns).alias("_row")).count()
    repeated = F.broadcast(hashes.where("count > 1").select("_polls").distinct())
    single = tagged.join(repeated, "_polls", "left_anti").drop("_polls")
    return single.union(tagged.join(repeated, "_polls", "left_semi").drop("_polls").distinct())


def quarantine_reason(stamp: str = "inserted_at_utc", categories: str = "categories"):
    """Why the hourly series cannot use a row: bad_stamp, no_category_name, or null when usable."""
    return F.when(parse_stamp(stamp).isNull(), F.lit("bad_stamp")).when(
        primary_category(categories).isNull(), F.lit("no_category_name"))


def split_usable(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable rows unchanged, quarantined rows with ``reason``)."""
    tagged = df.withColumn("reason", quarantine_reason())
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def missing_poll_hours(spark: SparkSession, instants: DataFrame, start: str | datetime, end: str | datetime,
                       ts: str = "ts") -> DataFrame:
    """UTC hours in [start, end) in which no instant falls.

    The hour spine comes from ``spark.range`` over the span (its size is set
    by the span, not the data); observed hours are aggregated first, so the
    anti-join compares two tables of at most one row per hour.
    """
    first = epoch_micros(start) // 3_600_000_000
    last = epoch_micros(end) // 3_600_000_000
    spine = spark.range(first, last).select(F.timestamp_seconds(F.col("id") * 3600).alias("hour"))
    seen = instants.select(floor_hour(ts).alias("hour")).where(F.col("hour").isNotNull()).distinct()
    return spine.join(seen, on="hour", how="left_anti")


def name_variants(rows: DataFrame, categories: str = "categories") -> DataFrame:
    """Category names that differ only in case or surrounding white space.

    Rows are first counted per exact first name (partial aggregation), then
    grouped by the normalised name; the list of spellings per group is
    bounded by the number of distinct spellings.
    """
    exact = non_null_groups(rows.select(first_category_name(categories).alias("name")).groupBy("name").agg(F.count(F.lit(1)).alias("n")),
                            "name", "n")
    normalised = F.lower(F.regexp_replace("name", r"^\s+|\s+$", ""))
    grouped = exact.groupBy(normalised.alias("normalised")).agg(
        F.sort_array(F.collect_list("name")).alias("variants"), F.sum("n").alias("n_rows"))
    return grouped.where(F.size("variants") >= 2)
