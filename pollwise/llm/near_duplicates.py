"""Near duplicates: an exact self-join of documents on the overlap of their word shingles.

Two documents are linked when the shingles they share are at least
``SIMILARITY`` percent of those that either has. The join is a prefix-tree join:

1. All shingles get one global order: frequent ones last, long ones first.
   Linked sets share some shingles among the first of each, about a quarter.
   Documents are grouped by these; most shingles belong to one document and
   fall away, and so do documents that share too few.
2. Each group puts its ordered sets in a prefix tree. Sets with a common
   beginning share the overlap counted so far, and a branch is left when what
   remains of the sets can't reach the similarity. Groups too large for one task
   are dealt out in blocks, and then in those pairs of blocks that still hold
   different components.
3. Links become components.

Equal sets are joined before all this by a 128-bit checksum, and shingles are
compared as 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pollwise.llm.components import components
from pollwise.llm.shingles import shingle_hashes, text_bytes
from pollwise.llm.tables import read, slices, stored

#: Shared shingles of two linked documents, in percent of all shingles of both.
SIMILARITY = 75
#: Frequent shingles that the global order knows by their count. It is an aid to speed: any order gives the same links.
FREQUENT = 100_000
#: Shingles that a task gathers before it counts them.
GATHERED = 4_000_000
#: What a task compares with each other at once: shingles, plus ``SET_WEIGHT`` for each set.
BLOCK_WEIGHT, SET_WEIGHT = 6_000_000, 1500
#: Cells of one table of sets by shared shingles; larger ones are cut in two.
TABLE_CELLS = 20_000_000


def _least_shared(size):
    """First shingles that linked sets of ``size`` and more have in common at least.

    Two sets that share c shingles in all share k of them among those that come
    first, the first size - c + k of each. More than one is asked of larger sets.
    """
    return 1 + (F.floor(size / 32) if isinstance(size, Column) else size // 32)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(doc_id, shingles, lengths) of each row."""
    for batch in slices(batches):
        data, offsets = text_bytes(batch["text"])
        for row, doc_id in enumerate(batch["doc_id"].to_pylist()):
            yield doc_id, *shingle_hashes(data[offsets[row] : offsets[row + 1]])


def _met_often(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that stand three times or more in ``tokens``, which are sorted in place, and how often."""
    tokens.sort()
    often = np.unique(tokens[2:][tokens[2:] == tokens[:-2]])
    return often, np.searchsorted(tokens, often, "right") - np.searchsorted(tokens, often)


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document with its set's size and checksum, and rows for shingles met often (token, n)."""
    rows, gathered, size = [], np.empty(GATHERED, np.uint64), 0

    def flush() -> pa.RecordBatch:
        tokens, counts = _met_often(gathered[:size])
        ids, sizes, high, low = zip(*rows, strict=True)
        nothing = pa.nulls(len(tokens), pa.int64())
        columns = [
            pa.concat_arrays([pa.array(ids, pa.int64()), nothing]),
            pa.concat_arrays([pa.nulls(len(ids), pa.int64()), pa.array(tokens.view(np.int64))]),
            pa.concat_arrays([pa.array(sizes, pa.int64()), pa.array(counts.astype(np.int64))]),
            pa.concat_arrays([pa.array(high, pa.int64()), nothing]),
            pa.concat_arrays([pa.array(low, pa.int64()), nothing]),
        ]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "token", "n", "high", "low"])

    for doc_id, tokens, _ in _sets(batches):
        if rows and size + len(tokens) > GATHERED:
            yield flush()
            rows, size = [], 0
        digest = np.frombuffer(hashlib.blake2b(tokens.tobytes(), digest_size=16).digest(), np.int64)
        rows.append((doc_id, len(tokens), *digest.tolist()))
        if len(tokens) <= GATHERED:  # a longer text has each shingle once, which tells nothing of their order
            gathered[size : size + len(tokens)] = tokens
            size += len(tokens)
    if rows:
        yield flush()


def _first_shingles(frequent: Broadcast):
    """The shingles of each set that a linked set must have among its own first ones: token, doc_id, n."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, ranks = frequent.value
        seen, parts, size = set(), [], 0

        def flush() -> pa.RecordBatch:
            tokens = np.concatenate([t for t, _, _ in parts]).view(np.int64)
            lengths = [len(t) for t, _, _ in parts]
            columns = [tokens, np.repeat([d for _, d, _ in parts], lengths), np.repeat([n for _, _, n in parts], lengths)]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["token", "doc_id", "n"])

        for doc_id, tokens, lengths in _sets(batches):
            digest = hashlib.blake2b(tokens.tobytes(), digest_size=16).digest()
            if not len(tokens) or digest in seen:
                continue  # an equal set of this task stands for it
            seen.add(digest)
            rank = np.zeros(len(tokens), np.int64)
            if len(common):
                at = np.minimum(np.searchsorted(common, tokens), len(common) - 1)
                rank = np.where(common[at] == tokens, ranks[at], 0)
            order = np.lexsort((tokens, -lengths, rank))
            first = len(tokens) - -(-SIMILARITY * len(tokens) // 100) + _least_shared(len(tokens))
            parts.append((tokens[order[:first]], doc_id, len(tokens)))
            size += len(parts[-1][0])
            if size > 500_000:
                yield flush()
                parts, size = [], 0
        if parts:
            yield flush()

    return emit


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compressed texts: a fraction of their shingles' size, so they travel in their place."""
    for batch in slices(batches):
        texts = [pa.compress(text, "zstd", asbytes=True) for text in batch["text"].cast(pa.binary()).to_pylist()]
        sizes = pa.compute.binary_length(batch["text"]).cast(pa.int64())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.binary()), sizes], ["id", "text", "size"])


def _unpacked(text: bytes, size: int) -> np.ndarray:
    return shingle_hashes(np.frombuffer(pa.decompress(text, size, "zstd", asbytes=True), np.uint8))[0]


def _linked(shared, size_a, size_b):
    """Whether two sets with so many shared shingles are similar enough."""
    return 100 * shared >= SIMILARITY * (size_a + size_b - shared)


def tree_links(ids: list[int], sets: list[np.ndarray], groups: list[int], sides: list[int] | None = None) -> list[tuple[int, int]]:
    """Links that join different ``groups`` of sets, found by one walk through a prefix tree.

    Sets are arrays without repeats; with ``sides``, only sets of different
    sides are compared. The walk counts the overlap with all sets at once. Sets
    with a common beginning share the count up to their branch, and a branch is
    left when no set can be similar to anything on it. Groups that a link joins
    are one from then on, so there are fewer links than sets.
    """
    tokens, counts = np.unique(np.concatenate(sets), return_counts=True)
    shared = tokens[counts > 1]  # others can't add to an overlap
    if len(shared) * len(sets) > TABLE_CELLS and len(sets) > 2:
        return _links_in_parts(ids, sets, groups, sides)
    sizes, ids, groups = np.array([len(x) for x in sets]), np.array(ids), np.array(groups)
    paths = [np.searchsorted(shared, np.sort(x[np.isin(x, shared, assume_unique=True)])) for x in sets]
    holds = np.zeros((len(shared) + 1, len(sets)), np.int16)
    for i, path in enumerate(paths):
        holds[path, i] = 1
    left = np.cumsum(holds[::-1], axis=0, dtype=np.int32)[::-1]  # shared shingles of each set from a place on
    order = sorted(range(len(sets)), key=lambda i: paths[i].tolist())

    def common(a: np.ndarray, b: np.ndarray) -> int:
        n = min(len(a), len(b))
        differs = np.flatnonzero(a[:n] != b[:n])
        return int(differs[0]) if len(differs) else n

    branches = [0, *(common(paths[a], paths[b]) for a, b in zip(order, order[1:])), 0]
    links, counted, dead = [], [(0, np.zeros(len(sets), np.int64))], None
    for place, i in enumerate(order):
        if dead is not None and branches[place] >= dead:
            continue
        dead, path = None, paths[i]
        while counted[-1][0] > branches[place]:
            counted.pop()
        depth, overlap = counted[-1]
        branch = branches[place + 1]
        if branch > depth:
            overlap = overlap + holds[path[depth:branch]].sum(axis=0)
            depth = branch
            counted.append((depth, overlap))
            if (100 * (overlap + left[path[depth - 1] + 1]) < SIMILARITY * sizes).all():
                dead = depth
                continue
        overlap = overlap + holds[path[depth:]].sum(axis=0)
        similar = _linked(overlap, sizes, sizes[i]) & (groups != groups[i])
        if sides is not None:
            similar &= np.asarray(sides) != sides[i]
        for j in np.flatnonzero(similar):
            if groups[j] != groups[i]:
                links.append((int(ids[i]), int(ids[j])))
                groups[groups == groups[j]] = groups[i]
    return links


def _links_in_parts(ids: list[int], sets: list[np.ndarray], groups: list[int], sides: list[int] | None) -> list[tuple[int, int]]:
    """The links of :func:`tree_links`, found part by part, as one table would be too large."""

    def links(members: list[int], sides: list[int] | None) -> list[tuple[int, int]]:
        return tree_links(*([values[i] for i in members] for values in (ids, sets, groups)), sides)

    if sides is None:
        half = len(sets) // 2
        first, second = list(range(half)), list(range(half, len(sets)))
        return links(first, None) + links(second, None) + links(first + second, [0] * half + [1] * len(second))
    first, second = ([i for i, side in enumerate(sides) if side == name] for name in sorted(set(sides)))
    if len(first) < len(second):
        first, second = second, first
    half = (len(first) + 1) // 2
    return [link for part in (first[:half], first[half:]) if part for link in links(part + second, [0] * len(part) + [1] * len(second))]


def _links_in_group(rows: pd.DataFrame) -> pd.DataFrame:
    """Links among the sets of one task. With two blocks, only sets of different blocks are compared."""
    rows = rows.drop_duplicates("id")
    sets = [_unpacked(text, size) for text, size in zip(rows["text"], rows["size"], strict=True)]
    sides = rows["block"].tolist() if rows["block"].nunique() > 1 else None
    links = tree_links(rows["id"].tolist(), sets, rows["component"].tolist(), sides)
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _with_partners(rows: DataFrame) -> DataFrame:
    """The rows (token, n) that share their token with a set of a fitting size: the next larger or smaller one tells."""
    order = Window.partitionBy("token").orderBy("n")
    larger, smaller = F.lead("n").over(order), F.lag("n").over(order)
    fits = (100 * F.col("n") >= SIMILARITY * larger) | (100 * smaller >= SIMILARITY * F.col("n"))
    return rows.withColumn("fits", fits).where("fits").drop("fits")


def _groups(docs: DataFrame, described: DataFrame, same: DataFrame) -> DataFrame:
    """Groups of sets that share their first shingles: hub (the smallest id of the group), id, n."""
    often = described.where("token is not null").groupBy("token").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "token")
    common = sorted((row.token % (1 << 64), row.n) for row in often.limit(FREQUENT).collect())
    frequent = docs.sparkSession.sparkContext.broadcast(
        (np.array([t for t, _ in common], np.uint64), np.array([n for _, n in common], np.int64))
    )
    firsts = docs.mapInArrow(_first_shingles(frequent), "token bigint, doc_id bigint, n bigint")
    one_each = stored(_with_partners(firsts), "first-shingles").join(same, "doc_id").select("token", "id", "n").distinct()
    several = stored(_with_partners(one_each), "first-shingles")
    # A linked set is no smaller than SIMILARITY percent of this one, so it shares at least so many.
    needed = _least_shared(F.floor(SIMILARITY * F.col("n") / 100))
    enough = several.groupBy("id", "n").count().where(F.col("count") >= needed).select("id")
    groups = stored(several.join(enough, "id"), "first-shingles")
    # Groups with the same smallest set mostly hold the same copies, so they are compared as one.
    hubs = groups.groupBy("token").agg(F.min("id").alias("hub"), F.count("*").alias("members")).where("members > 1")
    return stored(groups.join(hubs, "token").select("hub", "id", "n").distinct(), "groups")


def _in_blocks(groups: DataFrame, *order: str) -> DataFrame:
    """``groups`` with the block of each member."""
    weight = F.col("n") + SET_WEIGHT
    before = F.sum(weight).over(Window.partitionBy("hub").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)) - weight
    return groups.withColumn("block", F.floor(before / BLOCK_WEIGHT).cast("int"))


def _links(groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Links that join the similar sets of each group: a, b.

    First the sets of a block are compared with each other and with the group's
    smallest, which brings large groups of copies together. Then pairs of blocks
    are compared, unless all of their sets are in one component already.
    """
    links = "a bigint, b bigint"
    blocks = stored(_in_blocks(groups, "id").drop("n"), "groups")
    with_hub = blocks.union(blocks.select("hub", F.col("hub").alias("id"), "block").distinct()).distinct()
    first = with_hub.join(sets, "id").select("hub", "block", "id", "text", "size", F.lit(0).alias("block_of"), F.col("id").alias("component"))
    inside = first.groupBy("hub", "block").applyInPandas(
        lambda rows: _links_in_group(rows.assign(block=rows["block_of"])), links
    )
    inside = stored(inside, "links")
    large = blocks.where("block > 0").select("hub").distinct()
    if large.isEmpty():
        return inside
    labelled = groups.join(large, "hub").join(components(inside), "id", "left").withColumn("component", F.coalesce("component", "id"))
    rows = stored(_in_blocks(labelled, "component", "id"), "groups")
    block = rows.groupBy("hub", "block").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    left = block.select("hub", F.col("block").alias("first"), F.col("low").alias("low_1"), F.col("high").alias("high_1"))
    right = block.select("hub", F.col("block").alias("second"), F.col("low").alias("low_2"), F.col("high").alias("high_2"))
    pairs = left.join(right, "hub").where("first < second and least(low_1, low_2) < greatest(high_1, high_2)")
    # The sets of a block met in other company before, so each block is also compared with itself again.
    pairs = pairs.select("hub", "first", "second").union(block.where("low < high").select("hub", "block", "block"))
    dealt = pairs.select("hub", "first", "second", F.explode(F.array_distinct(F.array("first", "second"))).alias("block"))
    full = rows.join(dealt, ["hub", "block"]).join(sets, "id")
    return inside.union(full.groupBy("hub", "first", "second").applyInPandas(_links_in_group, links))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Component of every document: doc_id, n_shingles, component_id (the smallest doc_id it reaches by links).

    Texts that are null or without words have no shingles and are linked with
    nothing. ``docs`` needs an integer doc_id, without repeats, and text.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    described = stored(docs.mapInArrow(_described, "doc_id bigint, token bigint, n bigint, high bigint, low bigint"), "sets")
    known = described.where("doc_id is not null")
    equal = known.where("n > 0").groupBy("high", "low", "n").agg(F.min("doc_id").alias("id"))
    same = stored(known.join(equal, ["high", "low", "n"], "left").select("doc_id", "n", F.coalesce("id", "doc_id").alias("id")), "equal-sets")

    groups = _groups(docs, described, same.select("doc_id", "id"))
    wanted = stored(groups.select(F.col("id").alias("doc_id")).distinct(), "candidates")
    sets = stored(docs.join(wanted, "doc_id", "left_semi").mapInArrow(_packed, "id bigint, text binary, size bigint"), "texts")
    found = components(_links(groups, sets))
    joined = same.join(found, "id", "left")
    return joined.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return near_duplicates(read(spark, data_dir, "documents"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each component stays: the one with the smallest doc_id. Columns stay as they are."""
    first = near_duplicates(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(docs.columns)
