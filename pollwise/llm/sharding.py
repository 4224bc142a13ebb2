"""A reproducible shuffle of a whole corpus into shards, computed row by row.

Rows are numbered by id. A keyed Feistel network permutes the numbers: it maps
the numbers below a power of two onto themselves, and numbers that land beyond
the table are sent through again until they fall inside (cycle walking). The
new place gives the shard (its remainder) and the slot (its quotient), so shard
sizes differ by one row at most and no rows have to be moved to know them.
Anyone with the key can compute where a row went, and ``original`` turns a
place back into the row's number.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from pollwise.llm.numbering import numbered
from pollwise.llm.tables import read

SHARDS = 16
SEED = 2024
ROUNDS = 6


class Permutation:
    """A permutation of the numbers from 0 to ``size`` - 1, given by ``seed``."""

    def __init__(self, size: int, seed: int = SEED) -> None:
        self.size = size
        bits = max(2, (size - 1).bit_length())
        self.low, self.high = bits // 2, bits - bits // 2
        self.keys = np.random.SeedSequence(seed).generate_state(ROUNDS, np.uint64)

    def _mixed(self, half: np.ndarray, key: np.uint64, bits: int) -> np.ndarray:
        x = (half + key) * np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return (x ^ (x >> np.uint64(32))) & np.uint64((1 << bits) - 1)

    def _pass(self, x: np.ndarray, back: bool) -> np.ndarray:
        """Once through the network: in turn, each half is changed by a function of the other."""
        low_mask, shift = np.uint64((1 << self.low) - 1), np.uint64(self.low)
        low, high = x & low_mask, x >> shift
        for n in range(ROUNDS - 1, -1, -1) if back else range(ROUNDS):
            if n % 2:
                low = low ^ self._mixed(high, self.keys[n], self.low)
            else:
                high = high ^ self._mixed(low, self.keys[n], self.high)
        return high << shift | low

    def _walk(self, numbers: np.ndarray, back: bool) -> np.ndarray:
        out = self._pass(np.asarray(numbers).astype(np.uint64), back)
        while (outside := out >= self.size).any():
            out[outside] = self._pass(out[outside], back)
        return out.astype(np.int64)

    def place(self, numbers: np.ndarray) -> np.ndarray:
        """New places of row numbers."""
        return self._walk(numbers, back=False)

    def original(self, places: np.ndarray) -> np.ndarray:
        """Row numbers of places."""
        return self._walk(places, back=True)


def sharded(rows: DataFrame, key: str = "doc_id", shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """``rows`` with columns shard and slot: shuffled over ``shards`` shards, slots from 0 without gaps.

    ``key`` must tell rows apart; the same keys, shards and seed give the same result.
    Columns of the same names from an earlier run are replaced.
    """
    placed = numbered(rows, key, name="_number")
    permutation = Permutation(placed.count(), seed)

    @pandas_udf("bigint")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(permutation.place(numbers.to_numpy()))

    found = placed.withColumn("_place", place("_number"))
    shard, slot = (F.col("_place") % shards).cast("int"), F.floor(F.col("_place") / shards)
    return found.select(*[c for c in rows.columns if c not in ("shard", "slot")], shard.alias("shard"), slot.cast("bigint").alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, with its size in bytes and checksum.

    The law that holds is ``rows``: shards differ by one row at most. Nothing is
    promised about a grown number of shards, so grown_shard is null.
    """
    text = F.coalesce("text", F.lit(""))
    rows = read(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return sharded(rows).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
