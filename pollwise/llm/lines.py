"""Removal of boilerplate lines: lines that many pages of one site share.

A line's share is the number of the site's pages that hold it, divided by the
site's pages. Pages with the same lines count once, so copies of a page don't
make its text boilerplate. Lines above the limit go, from that site's pages
only. Lines are compared without the blanks around them, by a 64-bit hash; blank
lines stay.

A page has few lines, so the lines of one site that can exceed the limit are
few as well: at most its mean number of lines per page divided by the limit.
They are therefore kept as one list per site, and texts are edited in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pollwise.llm.tables import read, stored

#: Share of a site's pages above which a line is boilerplate.
BOILERPLATE_RATIO = 0.1
#: Pages that must hold the line, so that no site loses what two pages share.
LEAST_PAGES = 3


def _line_key(line: Column) -> Column:
    """Hash of a line without outer blanks; 0 for a blank line."""
    bare = F.trim(F.translate(line, "\t\r", "  "))
    return F.when(bare == "", F.lit(0).cast("long")).otherwise(F.xxhash64(bare))


def boilerplate_lines(
    docs: DataFrame, host: str = "source", ratio: float = BOILERPLATE_RATIO, least_pages: int = LEAST_PAGES
) -> DataFrame:
    """Per site the hashes of its boilerplate lines: host, lines. Pages without a host have none."""
    keys = F.array_distinct(F.transform(F.split("text", "\n"), _line_key))
    pages = docs.where(F.col(host).isNotNull()).select(F.col(host).alias("host"), keys.alias("keys")).distinct()
    pages = stored(pages, "pages")
    totals = pages.groupBy("host").agg(F.count("*").alias("n_pages"))
    counts = (
        pages.select("host", F.explode("keys").alias("line"))
        .where("line != 0")
        .groupBy("host", "line")
        .agg(F.count("*").alias("n_with"))
        .where(F.col("n_with") >= least_pages)
    )
    frequent = counts.join(totals, "host").where(F.col("n_with") > ratio * F.col("n_pages"))
    return frequent.groupBy("host").agg(F.collect_list("line").alias("lines"))


def without_boilerplate(
    docs: DataFrame, host: str = "source", ratio: float = BOILERPLATE_RATIO, least_pages: int = LEAST_PAGES
) -> DataFrame:
    """``docs`` with the boilerplate lines of each site cut from the texts of its pages.

    Every row and column stays; ``n_chars`` follows the text. Null texts stay
    null, and a text of boilerplate alone becomes empty.
    """
    found = stored(boilerplate_lines(docs, host, ratio, least_pages), "boilerplate")
    site = "_site" + "_" * max(map(len, docs.columns))  # longer than any column of the documents
    lines = found.select(F.struct(F.col("host").alias("host"), F.col("lines").alias("lines")).alias(site))
    joined = docs.join(lines, F.col(host) == F.col(f"{site}.host"), "left")
    kept = F.filter(F.split("text", "\n"), lambda line: ~F.array_contains(f"{site}.lines", _line_key(line)))
    text = F.when(F.col(site).isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    changed = joined.withColumn("text", text)
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(docs.columns)


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document, without the lines that its source repeats over its pages."""
    return without_boilerplate(read(spark, data_dir, "documents"))
