"""Totals, top-k rankings and category selections over an hourly series."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def category_totals(series: DataFrame, key: str = "category") -> DataFrame:
    """Total growth per key: the sum of its hourly differences (may be negative)."""
    return series.groupBy(key).agg(F.sum("hourly_calls").alias("total_calls"))


def top_categories(totals: DataFrame, k: int = 5, key: str = "category") -> DataFrame:
    """The k largest totals, all when fewer; ties break by name (code point order).

    ``orderBy().limit(k)`` plans as TakeOrderedAndProject: each task keeps its
    own k best rows, so only k rows per task reach the final merge. ``rank``
    is numbered over those k rows only.
    """
    best = totals.orderBy(F.desc("total_calls"), F.asc(key)).limit(k)
    order = Window.orderBy(F.desc("total_calls"), F.asc(key))
    return best.withColumn("rank", F.row_number().over(order).cast("int"))


def keep_categories(series: DataFrame, names: Iterable[str], key: str = "category") -> DataFrame:
    """Series rows whose key equals one of ``names`` exactly (each row once)."""
    wanted = sorted(set(names))
    return series.where(F.col(key).isin(wanted))


def keep_ranked(series: DataFrame, ranked: DataFrame, key: str = "category") -> DataFrame:
    """Series rows of the ranked keys; ``ranked`` holds at most k rows, so it is broadcast."""
    return series.join(F.broadcast(ranked.select(key)), on=key, how="left_semi")


def top_activity(series: DataFrame, k: int = 5, key: str = "category") -> DataFrame:
    """Full series of the k keys whose totals are largest."""
    return keep_ranked(series, top_categories(category_totals(series, key), k, key), key)


def filter_category(series: DataFrame, name: str, key: str = "category") -> DataFrame:
    """Rows of one category, exact match; an unknown name gives no rows."""
    return series.where(F.col(key) == F.lit(name))


def distinct_categories(series: DataFrame, key: str = "category") -> DataFrame:
    """Categories present in the series."""
    return series.select(key).distinct()


def sort_series(series: DataFrame, key: str = "category") -> DataFrame:
    """Chart order with a 1-based position ``ord``: by key, then hour.

    Positions come from per-key row counts turned into running offsets (one
    row per key) plus each row's number inside its key, so no step puts the
    whole series in one partition.
    """
    counts = series.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(key, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = F.row_number().over(Window.partitionBy(key).orderBy("hour"))
    numbered = series.withColumn("_within", within)
    return numbered.join(offsets, on=key).withColumn(
        "ord", (F.col("_offset") + F.col("_within")).cast("bigint")).drop("_offset", "_within")


def chart_series(series: DataFrame, key: str = "category") -> DataFrame:
    """One hour-ordered list of (hour, hourly_calls) per key.

    Each list holds one element per series row of the key, bounded by the
    number of hours in the lookback.
    """
    points = F.sort_array(F.collect_list(F.struct("hour", "hourly_calls")))
    return series.groupBy(key).agg(points.alias("points"))


def share_of_growth(totals: DataFrame) -> DataFrame:
    """Each total divided by the sum of all totals; null when that sum is 0.

    ``totals`` holds one row per category, so the whole-table sum is a
    window over that small table.
    """
    all_calls = F.sum("total_calls").over(Window.partitionBy())
    share = F.when(all_calls != 0, F.col("total_calls") / all_calls)
    return totals.select("category", "total_calls", share.cast("double").alias("share"))
