"""Documents that hold passages of a benchmark, found by shared character q-grams.

An item of m characters that stands in a text with at most k edits shares at
least m - q + 1 - k * q of its q-grams with it (the q-gram lemma), and these lie
on neighbouring diagonals: the place in the text minus the place in the item
shifts by k at most. Shared q-grams are therefore counted in overlapping bands
of diagonals; only regions that reach the bound are aligned, inside the band,
which settles how many edits there are.

k edits touch k * q of an item's q-grams at most, so n of any k * q + n are left
in every match. The bands to count in are those with n of the k * q + n q-grams
of an item that the fewest items have. A prompt that all items begin with thus
leads nowhere.

Texts and items are compared as their UTF-8 bytes without ASCII blanks and
punctuation, with A to Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollwise.llm.shingles import text_bytes
from pollwise.llm.tables import read, slices

#: Characters of a q-gram, and edits allowed per character of an item.
Q = 12
EDIT_SHARE = 0.05
#: Bytes of benchmark text that are searched for in one pass over the documents.
BLOCK_BYTES = 16 << 20

_FOLD = np.zeros(256, np.uint8)
_FOLD[0x80:] = np.arange(0x80, 0x100)
for _first, _last in (b"09", b"az"):
    _FOLD[_first : _last + 1] = np.arange(_first, _last + 1)
_FOLD[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


def folded(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The compared characters of each text, and the new offsets."""
    data = _FOLD[data]
    kept = data != 0
    return data[kept], np.concatenate(([0], np.cumsum(kept)))[offsets]


def _grams(data: np.ndarray) -> np.ndarray:
    """A number for the q-gram at every place."""
    if len(data) < Q:
        return np.zeros(0, np.uint64)
    data = np.ascontiguousarray(data)
    eights = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    count = len(data) - Q + 1
    mixed = eights[:count] * np.uint64(0x9E3779B97F4A7C15) ^ eights[Q - 8 : Q - 8 + count] * np.uint64(0xC2B2AE3D27D4EB4F)
    return mixed ^ (mixed >> np.uint64(29))


class BenchmarkIndex:
    """The q-grams of a block of benchmark items, and the search for them in texts."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        data, offsets = folded(*text_bytes(pa.array([text for _, text in items], pa.string())))
        kept = np.flatnonzero(np.diff(offsets) >= Q)
        self.ids = [items[i][0] for i in kept]
        self.texts = [data[offsets[i] : offsets[i + 1]] for i in kept]
        self.sizes = np.array([len(x) for x in self.texts], np.int64)
        # The lemma needs a q-gram that all edits leave, which short items have with fewer edits only.
        self.edits = np.minimum((self.sizes * EDIT_SHARE).astype(np.int64), (self.sizes - Q) // Q)
        self.least = self.sizes - Q + 1 - self.edits * Q
        grams = np.concatenate([_grams(x) for x in self.texts] or [np.zeros(0, np.uint64)])
        item = np.repeat(np.arange(len(kept)), self.sizes - Q + 1)
        first = np.cumsum(self.sizes - Q + 1) - (self.sizes - Q + 1)
        _, same, times = np.unique(grams, return_inverse=True, return_counts=True)
        rarest = np.lexsort((times[same], item))
        self.left = np.minimum(self.least, Q)
        rarest = rarest[np.arange(len(grams)) - first[item] < (self.edits * Q + self.left)[item]]
        order = rarest[np.argsort(grams[rarest], kind="stable")]
        self.item, self.place = item[order], order - first[item[order]]
        self.grams, self.first, self.count = np.unique(grams[order], return_index=True, return_counts=True)
        bits = max(16, int(len(order) * 16).bit_length())
        self.shift = np.uint64(64 - bits)
        self.seen = np.zeros(1 << bits, bool)
        self.seen[self.grams >> self.shift] = True

    def search(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(text, item, edits) for every item that stands in a text within its edit budget."""
        data, offsets = folded(data, offsets)
        grams = _grams(data)
        at = np.flatnonzero(self.seen[grams >> self.shift]) if len(self.grams) else np.zeros(0, np.int64)
        found = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        equal = self.grams[found] == grams[at]
        at, found = at[equal], found[equal]
        text = np.searchsorted(offsets, at, side="right") - 1
        whole = at + Q <= offsets[text + 1]
        at, found, text = at[whole], found[whole], text[whole]
        times = self.count[found]
        nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        entry = np.repeat(self.first[found], times) + nth
        item, text = self.item[entry], np.repeat(text, times)
        diagonal = np.repeat(at, times) - self.place[entry]
        # Band b holds the diagonals from b to b + 2 widths: any run no wider than the budget lies in one band whole.
        band = diagonal // (self.edits[item] + 1)
        hits = np.concatenate([np.stack((text, item, band - overlap)) for overlap in (0, 1)], axis=1)
        hits = hits[:, np.lexsort(hits[::-1])]
        first = np.flatnonzero(np.any(np.diff(hits, axis=1, prepend=-1), axis=0))
        regions, counts = hits[:, first], np.diff(first, append=hits.shape[1])
        matched: dict[tuple[int, int], int] = {}
        for text, item, band in regions[:, counts >= self.left[regions[1]]].T.tolist():
            if matched.get((text, item)) == 0:
                continue
            width = int(self.edits[item]) + 1
            start = max(int(offsets[text]), band * width - width)
            end = min(int(offsets[text + 1]), (band + 3) * width + int(self.sizes[item]))
            if np.isin(_grams(self.texts[item]), grams[start : max(start, end - Q + 1)]).sum() < self.least[item]:
                continue
            edits = fewest_edits(self.texts[item], data[start:end])
            if edits <= self.edits[item]:
                matched[text, item] = min(edits, matched.get((text, item), edits))
        yield from ((text, self.ids[item], edits) for (text, item), edits in matched.items())


def fewest_edits(pattern: np.ndarray, region: np.ndarray) -> int:
    """Fewest insertions, deletions and substitutions that turn ``pattern`` into some part of ``region``.

    The region is one band of diagonals, little longer than the pattern. Cells
    are kept by diagonal, so each step is a few operations on one array.
    """
    if region.tobytes().find(pattern.tobytes()) >= 0:
        return 0
    m, width = len(pattern), max(1, len(region) - len(pattern) + 1) + 2 * int(len(pattern) * EDIT_SHARE) + 2
    lead = (width - (len(region) - len(pattern) + 1)) // 2
    padded = np.zeros(m + width + 1, np.uint8)
    padded[lead : lead + len(region)] = region[: len(padded) - lead]
    steps = np.arange(width)
    costs = np.zeros(width, np.int64)
    for i in range(m):
        straight = costs + (padded[i : i + width] != pattern[i])
        skipped = np.concatenate((costs[1:], [m])) + 1
        best = np.minimum(straight, skipped)
        costs = np.minimum.accumulate(best - steps) + steps
    return int(costs.min())


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The distinct items with text, in blocks of about ``BLOCK_BYTES``."""
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // BLOCK_BYTES)
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        yield [(row.item_id, row.text) for row in part.sort("item_id", "text").collect()]


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Each benchmark item found in each document: doc_id, item_id, edits (fewest in any place).

    Null texts match nothing, nor do items of under ``Q`` compared characters,
    such as "yes", which stand in texts of any origin. One pass over the documents searches for
    one block of items; only a block's index is sent to the executors.
    """
    spark = docs.sparkSession
    schema = "doc_id bigint, item_id bigint, edits bigint"
    found = spark.createDataFrame([], schema)
    for items in _blocks(benchmark):
        index = spark.sparkContext.broadcast(BenchmarkIndex(items))

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                rows = list(index.value.search(*text_bytes(batch["text"])))
                if rows:
                    text, item, edits = zip(*rows, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [batch["doc_id"].take(pa.array(text)), pa.array(item, pa.int64()), pa.array(edits, pa.int64())],
                        ["doc_id", "item_id", "edits"],
                    )

        texts = docs.select(F.col("doc_id").cast("bigint"), "text").where("text is not null")
        found = found.union(texts.mapInArrow(search, schema))
    return found


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark passage: doc_id, item_id, edits."""
    return benchmark_matches(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a passage of ``benchmark``."""
    return docs.join(benchmark_matches(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
