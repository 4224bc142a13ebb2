"""The Merkle manifest against one built in plain Python."""

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from pollwise.llm.manifest import COLUMNS, FANOUT, build_manifest, verified_rows


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(*("-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in COLUMNS))


def climbed(hashes):
    """(top, siblings of each place on the way up) of one tree."""
    proofs, at = [[] for _ in hashes], list(range(len(hashes)))
    while len(hashes) > 1:
        runs = [hashes[i : i + FANOUT] for i in range(0, len(hashes), FANOUT)]
        for i, place in enumerate(at):
            run = runs[place // FANOUT]
            proofs[i] += run[: place % FANOUT] + run[place % FANOUT + 1 :]
            at[i] = place // FANOUT
        hashes = [digest(*run) for run in runs]
    return (hashes[0] if hashes else None), proofs


def expected(rows):
    def key(r):
        return r["lang"] is not None, (r["lang"] or "").encode()

    def first(r):
        return *key(r), r["doc_id"] is not None, r["doc_id"] or 0, leaf_of(r)

    groups = [list(g) for _, g in groupby(sorted(rows, key=first), key=key)]
    trees = [climbed([leaf_of(r) for r in g]) for g in groups]
    root, upper = climbed([top for top, _ in trees])
    return {
        (r["doc_id"], leaf_of(r), top, root, digest(*own, *above))
        for g, (top, proofs), above in zip(groups, trees, upper, strict=True)
        for r, own in zip(g, proofs, strict=True)
    }


def made_up(spark, n, langs):
    rows = [(i * 3 - 7, f"Text {i} é" if i % 5 else None, langs[i % len(langs)], None if i % 4 else "a", i, "extra") for i in range(n)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, leaf string")


@pytest.mark.parametrize(("n", "langs"), [(1, ["en"]), (9, ["en"]), (150, ["en", None, "", "é"]), (40, [f"l{i}" for i in range(20)])])
def test_manifest_equals_plain_python(spark, n, langs):
    docs = made_up(spark, n, langs)
    found = verified_rows(build_manifest(docs), docs).collect()
    assert {(r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256) for r in found} == expected([r.asDict() for r in docs.collect()])
    assert len(found) == n and all(r.verified and r.folded_root == r.root for r in found)


def test_changed_and_missing_rows_are_found(spark):
    docs = made_up(spark, 100, ["en", "fr", None])
    manifest = build_manifest(docs)
    changed = docs.where("doc_id != 2").withColumn("text", F.when(F.col("doc_id") == 5, "other").otherwise(F.col("text")))
    found = {r.doc_id: r for r in verified_rows(manifest, changed).collect()}
    assert {n for n, r in found.items() if not r.verified} == {2, 5}
    assert found[2].folded_root is None and found[5].folded_root not in (None, found[5].root)


def test_odd_tables(spark, docs):
    assert verified_rows(build_manifest(docs.limit(0)), docs.limit(0)).count() == 0
    twice = docs.union(docs).union(docs.limit(1).withColumn("doc_id", F.lit(None).cast("long")))
    found = verified_rows(build_manifest(twice), twice).collect()
    assert len(found) == 23 and all(r.verified for r in found)
