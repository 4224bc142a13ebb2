"""Tables the corpus jobs read, and how they keep intermediate results.

A data folder holds ``documents`` (doc_id, text, lang, source, n_chars),
``benchmark`` (item_id, text), ``embeddings`` (vec_id, embedding) and
``conversations`` (conv_id, turn, role, text).
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollwise.sources.storage import fresh_dir
from pollwise.sources.tables import table_path

#: Bytes of text that a Python worker handles at once; a longer text is handled alone.
SLICE_BYTES = 1 << 19


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under the cluster's shared folder and read back.

    Later steps then survive lost executors, do no work twice, and the planner
    knows the table's size when it chooses how to join it.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_text(docs: DataFrame, text: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` with ``text`` (key, text) in place of their own text, and n_chars brought up to date."""
    changed = docs.drop("text").join(text, key)
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(docs.columns)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows with at most ``SLICE_BYTES`` of text each, one row at least."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False)
        start = total = 0
        for row, size in enumerate(sizes):
            if row > start and total + size > SLICE_BYTES:
                yield batch.slice(start, row - start)
                start, total = row, 0
            total += int(size)
        if len(batch) > start:
            yield batch.slice(start)
