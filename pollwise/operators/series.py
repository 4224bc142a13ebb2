"""From snapshot rows to the hourly activity series.

The order of steps matters and follows the chart's definition:

1. name each row's category (first listed name, ``Unknown`` when none);
2. keep rows stamped at or after ``as_of - hours`` (no upper bound), *then*
   floor the stamp to the UTC hour, so the first bucket may be partial;
3. per (hour, key) take the **maximum** counter - a category's counter is
   its largest issue's counter, not a sum;
4. per key in hour order, carry the last non-null counter forward (leading
   nulls stay; missing hours are not created);
5. subtract the previous row's counter; a missing difference becomes 0 and
   negative differences (resets, an issue leaving the feed) are kept.

Physically this is one scan with partial aggregation, one shuffle on
(hour, key) and one on key; forward fill and difference share one sort. A
window partition holds one row per hour of the lookback, so a hot category
cannot skew it.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampType

from pollwise.functions.categories import (
    primary_category,
    primary_category_of_list,
)
from pollwise.functions.timestamps import (
    floor_hour,
    instant_literal,
    parse_stamp,
    to_utc_datetime,
)

DEFAULT_LOOKBACK_HOURS = 48


def _dtype(df: DataFrame, name: str):
    return df.schema[name].dataType


def with_instant(df: DataFrame, stamp: str = "inserted_at_utc", out: str = "ts") -> DataFrame:
    """Add the parsed UTC instant of the stamp column (text or timestamp)."""
    if isinstance(_dtype(df, stamp), StringType):
        return df.withColumn(out, parse_stamp(stamp))
    return df.withColumn(out, F.col(stamp).cast(TimestampType()))


def with_category(df: DataFrame, categories: str = "categories", out: str = "category") -> DataFrame:
    """Add each row's category from JSON text or from an already decoded list."""
    named = primary_category if isinstance(_dtype(df, categories), StringType) else primary_category_of_list
    return df.withColumn(out, named(categories))


def trailing_window(
    df: DataFrame,
    as_of: str | datetime,
    hours: int = DEFAULT_LOOKBACK_HOURS,
    stamp: str = "inserted_at_utc",
    out: str = "ts",
) -> DataFrame:
    """Rows stamped at or after ``as_of - hours`` (inclusive, to the microsecond), no upper bound.

    Adds ``out``, the parsed instant; rows with a null or invalid stamp drop.
    For a text stamp a conservative text bound is added as well: the stored
    text starts with the local date, which is never more than a day before
    the UTC date, so ``text >= cutoff_date - 2 days`` loses no kept row and is
    pushed into the Parquet scan to skip row groups of old history. For a
    native layout with an ``ingest_date`` partition the date bound prunes
    partitions.
    """
    cutoff = to_utc_datetime(as_of) - timedelta(hours=hours)
    rows = with_instant(df, stamp, out)
    rows = rows.where(stamp_bounds(df, stamp, start=cutoff))
    return rows.where(F.col(out) >= instant_literal(cutoff))


def stamp_bounds(df: DataFrame, stamp: str, start: datetime | None = None, end: datetime | None = None) -> Column:
    """A cheap predicate that keeps every row whose instant lies in [start, end).

    For text stamps it compares the text itself: stored text begins with
    the local date, which is within a day of the UTC date, so two days of
    margin lose nothing; Parquet row-group statistics then skip old or new
    history. For a native layout it bounds the ``ingest_date`` partition.
    Rows it keeps still need the exact instant test.
    """
    cond = F.lit(True)
    if isinstance(_dtype(df, stamp), StringType):
        if start is not None:
            cond = cond & (F.col(stamp) >= F.lit((start - timedelta(days=2)).date().isoformat()))
        if end is not None:
            cond = cond & (F.col(stamp) < F.lit((end + timedelta(days=2)).date().isoformat()))
    elif "ingest_date" in df.columns:
        if start is not None:
            cond = cond & (F.col("ingest_date") >= F.lit(start.date()))
        if end is not None:
            cond = cond & (F.col("ingest_date") <= F.lit(end.date()))
    return cond


def hourly_max(rows: DataFrame, key: str = "category", ts: str = "ts", value: str = "calls") -> DataFrame:
    """Largest non-null counter per (UTC hour, key); null when all are null.

    Rows with a null key are dropped. Partial aggregation collapses each
    task's rows before the shuffle, so repeated rows and hot keys cost little.
    The null key is dropped after aggregation, and the condition also names
    the group's row count (never negative), so Catalyst cannot push it below
    the aggregate: pushed down, the key expression (a JSON decode) would be
    copied into the scan filter and evaluated twice per row.
    """
    grouped = rows.groupBy(floor_hour(ts).alias("hour"), F.col(key)).agg(
        F.max(value).alias(value), F.count(F.lit(1)).alias("_rows"))
    return non_null_groups(grouped, key, "_rows").drop("_rows")


def non_null_groups(grouped: DataFrame, key: str, count_col: str) -> DataFrame:
    """Drop the null-key group of an aggregate, keeping the drop above the aggregate.

    ``count_col`` is the group's row count; naming it (it is never negative)
    stops Catalyst from pushing the condition below the aggregate, where it
    would copy an expensive key expression (such as a JSON decode) into the
    scan filter and evaluate it twice per row.
    """
    return grouped.where(F.col(key).isNotNull() | (F.col(count_col) < 0))


def _ordered(keys: str | list[str], order: str):
    keys = [keys] if isinstance(keys, str) else list(keys)
    return Window.partitionBy(*keys).orderBy(order)


def forward_fill_column(value: str, keys: str | list[str], order: str) -> Column:
    """Last non-null ``value`` at or before the current row, per key in ``order``."""
    frame = _ordered(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.last(value, ignorenulls=True).over(frame)


def forward_fill(
    df: DataFrame, keys: str | list[str] = "category", order: str = "hour", value: str = "calls", out: str | None = None
) -> DataFrame:
    """Carry each key's last known value forward over rows whose value is null."""
    return df.withColumn(out or value, forward_fill_column(value, keys, order))


def counter_diff_column(value: str, keys: str | list[str], order: str) -> Column:
    """``value`` minus the previous row's, per key in ``order``; null on the first row."""
    return F.col(value) - F.lag(value).over(_ordered(keys, order))


def counter_diff(
    df: DataFrame, keys: str | list[str] = "category", order: str = "hour", value: str = "calls", out: str = "diff"
) -> DataFrame:
    """Difference from the previous observed row, whatever the gap; never clamped."""
    return df.withColumn(out, counter_diff_column(value, keys, order))


def fill_zero(c: Column | str) -> Column:
    """A missing difference becomes 0."""
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(0).cast("bigint"))


def hourly_series(rows: DataFrame, key: str = "category", ts: str = "ts", value: str = "calls") -> DataFrame:
    """(hour, key, calls, hourly_calls) from windowed snapshot rows.

    Forward fill and difference are computed over one window specification,
    so Spark sorts each key's rows once.
    """
    peaks = hourly_max(rows, key, ts, value)
    filled = peaks.withColumn(value, forward_fill_column(value, key, "hour"))
    return filled.select(
        "hour",
        key,
        F.col(value).alias("calls"),
        fill_zero(counter_diff_column(value, key, "hour")).alias("hourly_calls"),
    )


def snapshot_rows(df: DataFrame, as_of: str | datetime, hours: int = DEFAULT_LOOKBACK_HOURS) -> DataFrame:
    """Windowed rows with ``ts`` and ``category``, from the text or the native layout."""
    rows = trailing_window(df.select("calls", "categories", "inserted_at_utc", *(
        ["ingest_date"] if "ingest_date" in df.columns else [])), as_of, hours)
    return with_category(rows)
