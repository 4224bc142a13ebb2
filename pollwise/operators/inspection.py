"""Looking at a stored table: a random sample, head and tail by id, row count.

All are bounded top-k plans (TakeOrderedAndProject): each task keeps its own
n best rows, so no task or the driver ever holds more than n rows per task.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pollwise.functions.timestamps import parse_stamp


def random_sample(df: DataFrame, n: int = 50, seed: int = 0) -> DataFrame:
    """Exactly min(n, rows) rows drawn uniformly without replacement.

    Every row, repeats included, gets a key from the seed and its place in the
    table's files, and the n smallest keys win. The same seed and files thus
    give the same rows, however the files are split among tasks. Rows that do
    not come straight from files get a seeded random key instead.
    """
    try:
        keyed = df.withColumn("_key", F.xxhash64(F.lit(seed), F.col("_metadata.file_path"), F.col("_metadata.row_index")))
    except AnalysisException:
        keyed = df.withColumn("_key", F.rand(seed))
    return keyed.orderBy("_key").limit(n).drop("_key")


def _by_id(df: DataFrame, n: int, id_col: str, id_order: Column, stamp: str) -> DataFrame:
    ts = parse_stamp(stamp) if dict(df.dtypes)[stamp] == "string" else F.col(stamp)
    keyed = df.withColumn("_ts", ts)
    # Remaining columns break the last ties, so the same rows come back on every run.
    rest = [F.asc_nulls_last(f"`{c}`") for c in df.columns if c not in (stamp, id_col)]
    order = [id_order, F.asc_nulls_last("_ts"), F.asc_nulls_last(stamp), *rest]
    top = keyed.orderBy(*order).limit(n)
    pos = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.withColumn("pos", pos).drop("_ts")


def head_by_id(df: DataFrame, n: int = 25, id_col: str = "id", stamp: str = "inserted_at_utc") -> DataFrame:
    """The n rows with the smallest ids (then earliest stamp, then the other columns), numbered 1..n."""
    return _by_id(df, n, id_col, F.asc_nulls_last(id_col), stamp)


def tail_by_id(df: DataFrame, n: int = 25, id_col: str = "id", stamp: str = "inserted_at_utc") -> DataFrame:
    """The n rows with the largest ids, largest first (then earliest stamp, then the other columns), numbered 1..n."""
    return _by_id(df, n, id_col, F.desc_nulls_last(id_col), stamp)


def row_count(df: DataFrame) -> DataFrame:
    """One row holding the number of rows; reads no columns."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"))


def inspection_report(df: DataFrame, n_sample: int = 50, n_edge: int = 25, seed: int = 0) -> DataFrame:
    """Sample, head, tail and count together: (section, pos, n_rows, row as JSON text)."""
    as_row = F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]))
    sample = random_sample(df, n_sample, seed).select(
        F.lit("sample").alias("section"), F.lit(None).cast("int").alias("pos"), as_row.alias("row"))
    sample = sample.withColumn("pos", F.row_number().over(Window.orderBy("row")).cast("int"))
    head = head_by_id(df, n_edge)
    tail = tail_by_id(df, n_edge)
    parts = [
        sample,
        head.select(F.lit("head").alias("section"), "pos", F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])).alias("row")),
        tail.select(F.lit("tail").alias("section"), "pos", F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])).alias("row")),
    ]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2]).withColumn("n_rows", F.lit(None).cast("bigint"))
    count = row_count(df).select(F.lit("count").alias("section"), F.lit(None).cast("int").alias("pos"),
                                 F.lit(None).cast("string").alias("row"), "n_rows")
    return rows.unionByName(count)
