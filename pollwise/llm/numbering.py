"""Consecutive row numbers over a whole table, without bringing it into one task."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollwise.sources.storage import cut_lineage


def numbered(rows: DataFrame, *order: str, name: str = "number") -> DataFrame:
    """``rows`` sorted by ``order`` over the whole table, with a number from 0 up in column ``name``.

    Rows are sorted in range partitions, which are kept as they are; only the
    size of each partition passes through the driver. Rows equal in ``order``
    are numbered in any order, so name columns that tell rows apart.
    """
    kept = cut_lineage(rows.repartitionByRange(*order).sortWithinPartitions(*order))
    placed = kept.withColumn("_at", F.monotonically_increasing_id())
    partition = F.shiftright("_at", 33)
    sizes = sorted((row.partition, row["count"]) for row in placed.groupBy(partition.alias("partition")).count().collect())
    starts = accumulate((n for _, n in sizes), initial=0)
    bounds = rows.sparkSession.createDataFrame(
        [(partition, start) for (partition, _), start in zip(sizes, starts, strict=False)], "_partition int, _start bigint"
    )
    # One short row per partition: a table of a proven size.
    joined = placed.join(F.broadcast(bounds), partition.cast("int") == F.col("_partition"))
    number = F.col("_start") + F.col("_at").bitwiseAND((1 << 33) - 1)
    return joined.select(*rows.columns, number.alias(name))
