"""From raw documents to training tokens: the corpus jobs in a row.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written as Parquet and read back as the next stage's documents. All stages but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pollwise.llm.bpe import token_digests, tokenizer_spec
from pollwise.llm.decontamination import without_benchmark
from pollwise.llm.language import with_known_language
from pollwise.llm.lines import without_boilerplate
from pollwise.llm.near_duplicates import without_near_duplicates
from pollwise.llm.tables import read, stored


def language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents whose language can be told."""
    return with_known_language(docs)


def boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the lines that a source repeats over its pages."""
    return without_boilerplate(docs)


def duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold passages of the benchmark."""
    return without_benchmark(docs, read(spark, data_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode what is left: doc_id, n_tokens, ids, and checksums of the ids and of the text decoded from them."""
    return token_digests(docs, tokenizer_spec(spark), with_ids=True)


STAGES = [
    ("language", language),
    ("boilerplate", boilerplate),
    ("duplicates", duplicates),
    ("decontamination", decontamination),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"stage-{name}")
    return docs
