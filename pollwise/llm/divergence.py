"""How far the sources of a language differ in their words.

Every source has a smoothed share of each term of its language. The audit sums, for
each pair of sources, how far their shares lie apart over all terms, and names the
terms that a source uses more than its language does.

Most terms are absent from most sources, where a share is the source's base. So the
sum over all terms starts from the bases alone and is corrected where a source has
a term, and once more where both have it. These last corrections come from a
frequent-pattern tree: a term's row lists the sources that have it, in one fixed
order, with their shares. Equal rows are counted as one, rows with the same
beginning share a path, and each node is compared with its ancestors once, however
many terms lie below it. Tasks walk the sorted rows and keep only the present path.

All arithmetic is on integers: shares are parts of ``SCALE``, rounded down plus one.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pollwise.llm.tables import read, slices, stored

#: Documents of a language that a term must occur in to count.
LEAST_DOCUMENTS = 10
#: Terms reported for each source.
TOP_TERMS = 10
#: Shares are parts of this number.
SCALE = 1_000_000_000

#: A term is a run of ASCII letters and characters beyond ASCII. Other bytes become blanks, and A to Z lower case.
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()
#: Bytes read at once from a long text, and rows gathered by a task before it passes them on.
_PIECE, _GATHERED = 1 << 20, 500_000
_COUNTS = pa.schema({"lang": pa.string(), "source": pa.string(), "term": pa.string(), "n": pa.int64(), "docs": pa.int64()})
_SUMS = pa.schema({"lang": pa.string(), "source": pa.string(), "item": pa.string(), "value": pa.int64()})


def terms_of(text: bytes) -> Iterator[list[bytes]]:
    """The terms of ``text``, in UTF-8, in lists, so that a long text is never held as terms at once."""
    text, start = text.translate(_LETTERS), 0
    while start < len(text):
        end = text.find(b" ", start + _PIECE)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term by language and source, and the documents that have it."""
    found, documents, rows = defaultdict(Counter), defaultdict(Counter), 0

    def flush() -> Iterator[pa.RecordBatch]:
        for (lang, source), counts in found.items():
            n = len(counts)
            held = documents[lang, source]
            columns = [[lang] * n, [source] * n, pa.array(list(counts), pa.binary()).cast(pa.string()), list(counts.values()), [held[t] for t in counts]]
            yield pa.record_batch(columns, schema=_COUNTS)

    for batch in slices(batches):
        for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist(), strict=True):
            counts, different = found[lang, source], set()
            rows -= len(counts)
            for terms in terms_of(text):
                counts.update(terms)
                different.update(terms)
            rows += len(counts)
            documents[lang, source].update(different)
        if rows > _GATHERED:
            yield from flush()
            found, documents, rows = defaultdict(Counter), defaultdict(Counter), 0
    yield from flush()


def _share(count: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term with ``count`` of ``total`` occurrences, exact for any count."""
    part = F.lit(SCALE).cast("decimal(10,0)") * (count + 2).cast("decimal(20,0)")
    return F.call_function("div", part, (total + 2 * terms).cast("decimal(20,0)")) + 1


def _apart(p, q):
    """How far two shares lie apart, for columns and arrays alike."""
    square = (p - q) * (p - q)
    return F.call_function("div", square, p + q) if isinstance(p, Column) else square // (p + q)


class _Tree:
    """The present path through the tree of one language's sorted rows, and what its pairs of sources have added so far."""

    def __init__(self, lang: str | None) -> None:
        self.lang, self.names, self.numbers = lang, [], {}
        self.nodes, self.terms = [], []  # (source, share, base) and the terms below, from the root down
        self.sources, self.shares = np.zeros(64, np.int64), np.zeros((2, 64), np.int64)
        self.sums, self.cells = {}, 0

    def grow(self, nodes: list[tuple[str, int, int]]) -> None:
        """Add ``nodes`` to the end of the path."""
        for source, share, base in nodes:
            depth = len(self.nodes)
            if depth == len(self.sources):
                self.sources, self.shares = np.resize(self.sources, 2 * depth), np.hstack((self.shares, np.zeros_like(self.shares)))
            if source not in self.numbers:
                self.numbers[source] = len(self.names)
                self.names.append(source)
            self.sources[depth], self.shares[:, depth] = self.numbers[source], (share, base)
            self.nodes.append((source, share, base))
            self.terms.append(0)

    def close(self, depth: int) -> None:
        """Compare the nodes below ``depth`` with their ancestors and take them off the path."""
        while len(self.nodes) > depth:
            self.nodes.pop()
            terms, last = self.terms.pop(), len(self.nodes)
            if last:
                self.terms[-1] += terms
                apart = _apart(self.shares[:, last, None, None], self.shares[:, :last])  # own share or base against theirs
                row = self.sums.get(self.sources[last])
                if row is None or len(row) < len(self.names):
                    longer = np.zeros(2 * len(self.names), np.int64)
                    if row is not None:
                        longer[: len(row)] = row
                    self.cells += len(longer)
                    row = self.sums[self.sources[last]] = longer
                row[self.sources[:last]] += terms * (apart[0, 0] - apart[0, 1] - apart[1, 0] + apart[1, 1])

    def taken(self) -> pa.RecordBatch:
        """The sums so far, which start anew."""
        cells = [(number, other) for number, row in self.sums.items() for other in np.flatnonzero(row)]
        columns = [[self.lang] * len(cells), [self.names[a] for a, _ in cells], [self.names[b] for _, b in cells], [self.sums[a][b] for a, b in cells]]
        self.sums, self.cells = {}, 0
        return pa.record_batch(columns, schema=_SUMS)


def _corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What pairs of sources add where both have a term, summed over one walk through sorted term rows."""
    tree = _Tree(None)
    for batch in batches:
        for lang, row, terms in zip(*(batch[c].to_pylist() for c in ("lang", "row", "terms")), strict=True):
            if lang != tree.lang:
                tree.close(0)
                yield tree.taken()
                tree = _Tree(lang)
            nodes = [(item["source"], item["share"], item["base"]) for item in row]
            common = next((i for i, (old, new) in enumerate(zip(tree.nodes, nodes)) if old != new), min(len(tree.nodes), len(nodes)))
            tree.close(common)
            tree.grow(nodes[common:])
            tree.terms[-1] += terms
            if tree.cells > 10 * _GATHERED:
                yield tree.taken()
    tree.close(0)
    yield tree.taken()


def _tree_sums(rows: DataFrame) -> DataFrame:
    """Corrections of pairs that have terms in common: lang, source, item, value."""
    counted = rows.groupBy("lang", "row").agg(F.count("*").alias("terms"))
    ordered = counted.repartitionByRange("lang", "row").sortWithinPartitions("lang", "row")
    return ordered.mapInArrow(_corrections, "lang string, source string, item string, value bigint")


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """The audit: lang, source, part, item, value, rank.

    Part ``pair`` has a row for each other source of the language, ranked by the sum
    of what lies between their shares. Part ``term`` names the ``top_terms`` terms
    that stand out most above the language's own share. Ties go by item. Null texts,
    languages and sources count as empty text. A source without any term is
    compared too; a table without documents gives no rows.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    parts = docs.mapInArrow(_counted, "lang string, source string, term string, n bigint, docs bigint")
    counts = stored(parts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "term-counts")
    in_lang = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
    kept = stored(in_lang.where(F.col("docs") >= least_documents).drop("docs"), "kept-terms")
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    used = stored(counts.drop("docs").join(kept, ["lang", "term"]), "kept-counts")

    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = groups.fillna(0, ["total", "terms", "lang_total"])
    base = F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.greatest("terms", F.lit(1)))).otherwise(1)
    groups = stored(groups.withColumn("base", base), "sources")

    shares = used.join(groups, ["lang", "source"]).withColumn("share", _share(F.col("n"), F.col("total"), F.col("terms")))
    shares = stored(shares.withColumn("lang_share", _share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))), "shares")
    above = shares.where("share > lang_share").select("lang", "source", F.col("term").alias("item"), _apart(F.col("share"), F.col("lang_share")).alias("value"))
    terms = _ranked(above, "term").where(F.col("rank") <= top_terms)

    # One row for each pair of sources: as many as the result has.
    other = groups.select("lang", F.col("source").alias("item"), F.col("base").alias("item_base"))
    pairs = stored(groups.select("lang", "source", "base", "terms").join(other, "lang").where("source != item"), "source-pairs")
    between = _apart(F.col("base"), F.col("item_base"))
    # Few different shares stand for all terms of a source.
    alike = shares.groupBy("lang", "source", "share").agg(F.count("*").alias("alike"))
    one_sided = alike.join(pairs, ["lang", "source"]).select("lang", "source", "item", (F.col("alike") * (_apart(F.col("share"), F.col("item_base")) - between)).alias("value"))
    # Small sources come first: their shares repeat more, so more terms share a path.
    node = F.struct("total", "source", "share", "base")
    rows = shares.groupBy("lang", "term").agg(F.array_sort(F.collect_list(node)).alias("row")).drop("term")
    corrected = one_sided.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).union(_tree_sums(rows))
    turned = corrected.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")
    whole = pairs.select("lang", "source", "item", (F.col("terms") * between).alias("value")).union(corrected).union(turned)
    return _ranked(whole.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")), "pair").union(terms)


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of all documents."""
    return source_divergence(read(spark, data_dir, "documents"))
