import re
from itertools import combinations

import numpy as np
import pytest

from pollwise.llm import near_duplicates
from pollwise.llm.components import components
from pollwise.llm.tables import read


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def by_pairs(rows):
    """The same result from every pair of documents."""
    sets = {doc_id: shingles(text) for doc_id, text in rows}
    component = {doc_id: doc_id for doc_id in sets}
    for a, b in combinations(sorted(sets), 2):
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0 and component[a] != component[b]:
            low, high = sorted((component[a], component[b]))
            component = {k: low if v == high else v for k, v in component.items()}
    return {doc_id: (len(sets[doc_id]), component[doc_id]) for doc_id in sets}


def found(docs):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs).collect()}


def test_components_equal_those_of_all_pairs(spark, small_dir):
    docs = read(spark, small_dir, "documents")
    assert found(docs) == by_pairs([(r.doc_id, r.text) for r in docs.collect()])


@pytest.mark.parametrize(("weight", "cells"), [(4_600, 20_000_000), (6_000_000, 20), (6_000_000, 20_000_000)])
def test_odd_rows_and_groups_dealt_out_in_blocks(spark, docs, monkeypatch, weight, cells):
    monkeypatch.setattr(near_duplicates, "BLOCK_WEIGHT", weight)
    monkeypatch.setattr(near_duplicates, "TABLE_CELLS", cells)
    words = np.random.default_rng(3).permutation(60).astype(str)
    copies = []
    for n in range(12):
        changed = words.copy()
        changed[n * 5 : n * 5 + 1 + n % 2] = "x"
        copies.append((100 + n, " ".join(changed)))
    rows = docs.select("doc_id", "text").union(spark.createDataFrame(copies, "doc_id long, text string"))
    assert found(rows) == by_pairs([tuple(r) for r in rows.collect()])


def test_copies_with_other_blanks_are_linked(spark):
    words = [letter * (2 + n // 3) for n, letter in enumerate("abcdefghijklm")]
    plain, indented = " ".join(words), " ".join(words[:5]) + "\n\n" + " " * 40 + " ".join(words[5:])
    rows = [(1, plain + " nn"), (2, indented + " oo")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert found(docs) == by_pairs(rows) == {1: (10, 1), 2: (10, 1)}


def test_one_of_each_group_stays(spark, docs):
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4, 6, 7, 8, 9, 10, 11]
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("sides", [None, [0, 1, 1, 0, 1, 0, 0, 1] * 5])
def test_large_tables_are_cut_without_losing_links(monkeypatch, sides):
    chance = np.random.default_rng(8)
    whole = chance.permutation(1000).astype(np.uint64)
    sets = [np.delete(whole[50 * (n % 4) : 50 * (n % 4) + 100], chance.permutation(100)[:9]) for n in range(40)]

    def joined():
        groups = components_of(near_duplicates.tree_links(list(range(40)), sets, list(range(40)), sides))
        return sorted(map(sorted, groups))

    expected = joined()
    monkeypatch.setattr(near_duplicates, "TABLE_CELLS", 500)
    assert joined() == expected and len(expected) == 4


def components_of(links):
    groups = [{n} for n in range(40)]
    for a, b in links:
        first, second = (next(g for g in groups if x in g) for x in (a, b))
        if first is not second:
            groups.remove(second)
            first |= second
    return groups


def test_counts_of_shingles_met_often():
    tokens = np.array([5, 1, 5, 2, 5, 2, 9, 9, 9, 9], np.uint64)
    assert [x.tolist() for x in near_duplicates._met_often(tokens)] == [[5, 9], [3, 4]]


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(n, n + 1) for n in range(1, 40)] + [(50, 51), (51, 50), (7, 7)], "a long, b long")
    assert {r.id: r.component for r in components(links).collect()} == {n: 1 for n in range(1, 41)} | {50: 50, 51: 50}
