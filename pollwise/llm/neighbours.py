"""Approximate nearest neighbours by inner product, found along space-filling curves.

Vectors are projected onto a few random directions, shifted, and put in the
order of a Hilbert curve, several times with other directions and shifts. Near
vectors tend to lie close together on some of the curves. All curves are sorted
as one table in range partitions and cut into blocks of ``BLOCK`` rows; each
query looks at its own block and both next to it, and what it finds on all
curves is merged and ranked by the exact inner product. The more blocks a table
has, the more curves it gets, as each then shows a query a smaller share.

Equal vectors are treated as one until the end, so thousands of copies cost no
more than one. Keys use a vector's direction, not its length.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pollwise.llm.numbering import numbered
from pollwise.llm.tables import read, stored

NEIGHBOURS = 20
#: Curves at least, directions of each, bits per direction, and rows per block. More of any but the bits raises recall and cost.
CURVES, DIRECTIONS, BITS, BLOCK = 12, 8, 7, 4096


def curves_for(rows: int) -> int:
    """Curves that find over nine tenths of the neighbours among ``rows`` different vectors, even where these form no clusters."""
    return max(CURVES, math.ceil(1.3 * (rows / BLOCK) ** (2 / 3)))


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each cell (row of whole numbers below 2 ** ``bits``) on the Hilbert curve through all cells."""
    axes = cells.T.astype(np.int64)
    # From the largest cube to the smallest, undo the turns and swaps of the curve.
    for bit in range(bits - 1, 0, -1):
        side = 1 << bit
        below = side - 1
        for axis in axes:
            upper = axis & side != 0
            swap = np.where(upper, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(upper, below, swap)
            axis ^= swap
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    flips = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(axes[-1] & (1 << bit), (1 << bit) - 1, 0)
    axes ^= flips
    keys = np.zeros_like(flips)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | axis >> bit & 1
    return keys


def curve_keys(vectors: np.ndarray, curve: int, seed: int = 5) -> np.ndarray:
    """Keys of ``vectors`` on the curve with number ``curve``."""
    random = np.random.default_rng([seed, curve])
    width = vectors.shape[1]
    directions = np.linalg.qr(random.normal(size=(width, min(DIRECTIONS, width))))[0]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    # Projections of unit vectors mostly lie within 4 / sqrt(width) of 0; the shift moves the cells' borders.
    spread = unit @ directions * np.sqrt(width) / 4 + random.random(directions.shape[1]) / 2
    return hilbert_keys(np.clip((spread + 1) / 2.5 * (1 << BITS), 0, (1 << BITS) - 1).astype(np.int64), BITS)


def _on_curves(curves: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Each row once per curve, with its key there."""

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                vectors = np.stack(rows["vector"]).astype(np.float64)
                for curve in range(curves):
                    yield rows.assign(curve=curve, key=curve_keys(vectors, curve))

    return place


def _best_in_block(rows: pd.DataFrame) -> pd.DataFrame:
    """For each query that visits a block, its nearest vectors there."""
    queries, others = rows[rows["visits"]].drop_duplicates("id"), rows[~rows["visits"]].drop_duplicates("id").sort_values("id")
    if queries.empty or others.empty:
        return pd.DataFrame({"query": [], "id": [], "score": []})
    ids, vectors = others["id"].to_numpy(), np.stack(others["vector"]).astype(np.float64)
    parts = []
    for start in range(0, len(queries), 512):
        some = queries.iloc[start : start + 512]
        scores = np.stack(some["vector"]).astype(np.float64) @ vectors.T
        best = np.argsort(-scores, axis=1, kind="stable")[:, : NEIGHBOURS + 1]
        parts.append(
            pd.DataFrame({
                "query": np.repeat(some["id"].to_numpy(), best.shape[1]),
                "id": ids[best].ravel(),
                "score": np.take_along_axis(scores, best, axis=1).ravel(),
            })
        )
    return pd.concat(parts)


def nearest(vectors: DataFrame, queries: DataFrame) -> DataFrame:
    """The ``NEIGHBOURS`` nearest of ``vectors`` (vec_id, embedding) to those of them whose vec_id is in ``queries``.

    Returns query_id, rank (from 1), vec_id and score, nearest first and ties by
    vec_id; a query is no neighbour of its own. Vectors that are null, zero, or
    hold null or non-finite components take no part. All others have one width.
    """
    parts = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where("embedding is not null").where(finite & F.exists(parts, lambda x: x != 0))
    rows = usable.select(F.col("vec_id").cast("bigint"), F.col("embedding").alias("vector"))
    asked = rows.join(queries.select("vec_id", F.lit(True).alias("asked")), "vec_id", "left")

    # Of equal vectors, the smallest ids are all that a result can hold.
    nth = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    members = rows.withColumn("nth", nth).where(F.col("nth") <= NEIGHBOURS + 1)
    members = members.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("members"))
    one = asked.groupBy("vector").agg(F.min("vec_id").alias("id"), F.max("asked").alias("asked"))
    distinct = stored(one.join(members, "vector"), "vectors")

    schema = f"id bigint, asked boolean, vector {distinct.schema['vector'].dataType.simpleString()}"
    curves = distinct.select("id", "asked", "vector").mapInPandas(_on_curves(curves_for(distinct.count())), f"{schema}, curve int, key bigint")
    placed = numbered(curves, "curve", "key", "id").withColumn("block", F.floor(F.col("number") / BLOCK))
    visitors = placed.where("asked").withColumn("block", F.explode(F.sequence(F.col("block") - 1, F.col("block") + 1)))
    visits = visitors.select("block", "id", "vector", F.lit(True).alias("visits"))
    blocks = placed.select("block", "id", "vector", F.lit(False).alias("visits")).union(visits)
    found = blocks.groupBy("block").applyInPandas(_best_in_block, "query bigint, id bigint, score double")

    order = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    best = found.groupBy("query", "id").agg(F.max("score").alias("score")).withColumn("place", order).where(F.col("place") <= NEIGHBOURS + 1)
    each = best.join(distinct.select("id", "members"), "id")
    entry = F.transform("members", lambda m: F.struct((-F.col("score")).alias("far"), m.alias("vec_id")))
    lists = each.groupBy("query").agg(F.slice(F.sort_array(F.flatten(F.collect_list(entry))), 1, NEIGHBOURS + 1).alias("near"))
    lists = lists.join(distinct.select(F.col("id").alias("query"), "vector"), "query")
    own = asked.where("asked").select(F.col("vec_id").alias("query_id"), "vector").join(lists, "vector")
    others = F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("query_id")), 1, NEIGHBOURS)
    ranked = own.select("query_id", F.posexplode(others).alias("at", "found"))
    return ranked.select("query_id", (F.col("at") + 1).alias("rank"), "found.vec_id", (-F.col("found.far")).alias("score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest neighbours, among all embeddings, of those whose vec_id is divisible by 20."""
    vectors = read(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0").select("vec_id"))
