"""A Merkle manifest of a dataset: one root hash that proves every row.

Each row is a leaf. The leaves of a group (such as a language) ascend by id, and
every ``FANOUT`` nodes in a row are hashed to their parent until one is left, the
group's subroot. The subroots, ordered by group, are hashed to the root alike.

The tree is built once, level by level, and kept as node rows that name their
parent. To check rows, a recursive query climbs from every leaf at once: each step
appends the siblings met and folds the row's present hash with them. A row
that still is what the manifest says arrives at the root.

A hash is the lowercase hex SHA-256 of its inputs in a row. A leaf's inputs are its
columns, each ``-`` for null, or its UTF-8 byte count, a colon and its value.
Parents hash the hex text of their children.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pollwise.llm.numbering import numbered
from pollwise.llm.tables import stored

#: Nodes hashed to one parent.
FANOUT = 8
#: Columns of a document that its leaf covers, in this order.
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

_ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

# Children are kept as 32 bytes each, in order; ``place`` is the climbing node's place among them.
_CLIMB = """
WITH RECURSIVE climb AS (
  SELECT tree AS leaf_tree, place AS leaf_place, 0 AS step, parent_tree, parent_level, parent_place, slot,
         unhex(present) AS folded, CAST(NULL AS BINARY) AS siblings
  FROM {leaves}
  UNION ALL
  SELECT c.leaf_tree, c.leaf_place, c.step + 1, n.parent_tree, n.parent_level, n.parent_place, n.slot,
         unhex(sha2(CAST(lower(hex(concat(substring(n.children, 1, 32 * c.slot), c.folded,
                                          substring(n.children, 32 * c.slot + 33)))) AS BINARY), 256)),
         concat(substring(n.children, 1, 32 * c.slot), substring(n.children, 32 * c.slot + 33))
  FROM climb c
  JOIN {nodes} n ON n.tree = c.parent_tree AND n.level = c.parent_level AND n.place = c.parent_place
)
SELECT * FROM climb"""


@dataclass(frozen=True)
class Manifest:
    """``leaves``: tree, place, id, leaf, subroot and parent. ``nodes``: the levels above, with their children's hashes."""

    leaves: DataFrame
    nodes: DataFrame
    root: str | None


def row_hash(columns: Sequence[str]) -> Column:
    """The leaf hash of a row over ``columns``."""
    fields = []
    for name in columns:
        value = F.col(f"`{name}`").cast("string")
        fields.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*fields), 256)


def _parents(nodes: DataFrame) -> DataFrame:
    """The next level above ``nodes`` (tree, place, size, hash), with the hashes of its children."""
    run = F.array_sort(F.collect_list(F.struct("place", "hash")))  # FANOUT at most
    above = nodes.groupBy("tree", F.floor(F.col("place") / FANOUT).alias("place"), "size").agg(run.alias("run"))
    text = F.array_join(F.col("run.hash"), "")
    return above.select("tree", "place", F.ceil(F.col("size") / FANOUT).alias("size"), F.sha2(text, 256).alias("hash"), F.unhex(text).alias("children"))


def _grown(level: DataFrame, largest: int) -> tuple[list[DataFrame], DataFrame]:
    """All levels above ``level``, and the one node left of each tree."""
    levels, tops = [], [level.where("size = 1").select("tree", F.lit(0).alias("level"), "hash")]
    while largest > 1:
        level = stored(_parents(level.where("size > 1")), "manifest-level")
        levels.append(level.withColumn("level", F.lit(len(levels) + 1)))
        tops.append(level.where("size = 1").select("tree", F.lit(len(levels)).alias("level"), "hash"))
        largest = -(-largest // FANOUT)
    top = tops[0]
    for other in tops[1:]:
        top = top.union(other)
    return levels, top


def _linked(nodes: DataFrame, tops: DataFrame) -> DataFrame:
    """``nodes`` (tree, level, place, size) with their parent and their slot in it; subroots hang in the upper tree."""
    placed = nodes.join(tops.select("tree", "subroot_place", "has_parent"), "tree", "left")
    inner = F.col("size") > 1
    outer = F.col("has_parent")
    return placed.select(
        *nodes.columns,
        F.when(inner, F.col("tree")).when(outer, F.lit(-1)).alias("parent_tree"),
        F.when(inner, F.col("level") + 1).when(outer, F.lit(1)).alias("parent_level"),
        F.floor(F.when(inner, F.col("place")).when(outer, F.col("subroot_place")) / FANOUT).alias("parent_place"),
        (F.when(inner, F.col("place")).when(outer, F.col("subroot_place")) % FANOUT).cast("int").alias("slot"),
    )


def build_manifest(docs: DataFrame, id_column: str = "doc_id", group: str = "lang", columns: Sequence[str] = COLUMNS) -> Manifest:
    """The manifest of ``docs``; other columns than ``columns`` don't count.

    Nulls come first, among ids as among groups. Rows with the same id are ordered
    by their hash. An empty table has no leaves and no root.
    """
    hashed = docs.select(F.col(f"`{group}`").alias("group"), F.col(f"`{id_column}`").alias("id"), row_hash(columns).alias("leaf"))
    rows = stored(numbered(hashed, "group", "id", "leaf"), "manifest-rows")
    # A tree is named by the number of its first row.
    trees = stored(rows.groupBy("group").agg(F.min("number").alias("tree"), F.count("*").alias("size")), "manifest-trees")
    largest, n_trees = trees.agg(F.max("size"), F.count("*")).first()
    in_tree = rows.join(trees.withColumnRenamed("group", "of"), F.col("group").eqNullSafe(F.col("of")))
    leaves = stored(in_tree.select("tree", (F.col("number") - F.col("tree")).alias("place"), "size", "id", F.col("leaf").alias("hash")), "manifest-leaves")

    levels, subroots = _grown(leaves.select("tree", "place", "size", "hash"), largest or 0)
    ordered = stored(numbered(subroots.select("tree", "hash"), "tree", name="subroot_place"), "manifest-subroots")
    upper = ordered.select(F.lit(-1).cast("bigint").alias("tree"), F.col("subroot_place").alias("place"), F.lit(n_trees).cast("bigint").alias("size"), "hash")
    upper_levels, root = _grown(upper, n_trees)
    top = root.first()

    tops = ordered.withColumn("has_parent", F.lit(n_trees > 1))
    nodes = _union([level.select("tree", "level", "place", "size", "children") for level in levels + upper_levels])
    linked = _linked(leaves.withColumn("level", F.lit(0)), tops)
    with_subroot = linked.join(ordered.select("tree", F.col("hash").alias("subroot")), "tree")
    leaf_rows = with_subroot.select("tree", "place", "id", F.col("hash").alias("leaf"), "subroot", "parent_tree", "parent_level", "parent_place", "slot")
    if nodes is None:  # at most one leaf: nothing to climb
        empty = "tree bigint, level int, place bigint, children binary, parent_tree bigint, parent_level int, parent_place bigint, slot int"
        node_rows = docs.sparkSession.createDataFrame([], empty)
    else:
        node_rows = _linked(nodes, tops).drop("size")
    return Manifest(stored(leaf_rows, "manifest"), stored(node_rows, "manifest"), top.hash if top else None)


def _union(parts: list[DataFrame]) -> DataFrame | None:
    """All rows of ``parts``; None without any."""
    whole = None
    for part in parts:
        whole = part if whole is None else whole.union(part)
    return whole


@contextmanager
def _any_number_of_rows(spark: SparkSession) -> Iterator[None]:
    """Lift the row limit that Spark puts on recursive queries while the block runs."""
    before = spark.conf.get(_ROW_LIMIT, None)
    spark.conf.set(_ROW_LIMIT, "-1")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_ROW_LIMIT)
        else:
            spark.conf.set(_ROW_LIMIT, before)


def _present(leaves: DataFrame, docs: DataFrame, id_column: str, columns: Sequence[str]) -> DataFrame:
    """``leaves`` with ``present``, the hash of the row that now has their id."""
    now = docs.select(F.col(f"`{id_column}`").alias("now_id"), row_hash(columns).alias("now")).groupBy("now_id", "now").agg(F.lit(True).alias("kept"))
    now = stored(now, "present-rows")
    same = F.col("id").eqNullSafe(F.col("now_id"))
    kept = stored(leaves.join(now, same & (F.col("leaf") == F.col("now")), "left").drop("now_id", "now"), "present-rows")
    gone = kept.where("kept is null")
    other = now.groupBy("now_id").agg(F.min("now").alias("present"))
    changed = gone.join(other, same, "left").select(*leaves.columns, "present")
    return kept.where("kept").select(*leaves.columns, F.col("leaf").alias("present")).union(changed)


def verified_rows(manifest: Manifest, docs: DataFrame, id_column: str = "doc_id", columns: Sequence[str] = COLUMNS) -> DataFrame:
    """Check ``docs`` against the manifest: one row per leaf.

    Returns the id, leaf, subroot, root, proof_sha256 (the hash of all siblings on
    the way up, lowest first), folded_root (where the row's present hash leads) and
    verified. A row that is gone has no folded_root and isn't verified. If several
    rows share an id, a leaf is verified as long as one of them has its hash;
    otherwise the smallest hash among them is folded. Rows with ids that the
    manifest doesn't know are left out.
    """
    spark = docs.sparkSession
    leaves = stored(_present(manifest.leaves, docs, id_column, columns), "climbing")
    with _any_number_of_rows(spark):
        climbed = stored(spark.sql(_CLIMB, leaves=leaves, nodes=manifest.nodes), "climb")
    steps = F.array_sort(F.collect_list(F.when(F.col("step") > 0, F.struct("step", "siblings"))))  # one per level
    proof = F.lower(F.array_join(F.transform(steps, lambda s: F.hex(s["siblings"])), ""))
    ends = climbed.groupBy("leaf_tree", "leaf_place").agg(
        F.sha2(proof, 256).alias("proof_sha256"), F.max(F.when(F.col("parent_tree").isNull(), F.lower(F.hex("folded")))).alias("folded_root")
    )
    root = F.lit(manifest.root)
    joined = manifest.leaves.join(ends, (F.col("tree") == F.col("leaf_tree")) & (F.col("place") == F.col("leaf_place")))
    return joined.select(
        F.col("id").alias(id_column), "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root",
        F.coalesce(F.col("folded_root") == root, F.lit(False)).alias("verified"),
    )
