"""Jobs that order or arrange rows: shards, neighbours and chats."""

import itertools

import numpy as np

from pollwise.llm import chat, neighbours, sharding


def test_permutation_is_one_to_one_and_can_be_undone():
    for size in (1, 2, 3, 1000):
        permutation = sharding.Permutation(size)
        places = permutation.place(np.arange(size))
        assert sorted(places.tolist()) == list(range(size))
        assert permutation.original(places).tolist() == list(range(size))


def test_shards_are_even_and_reproducible(spark):
    rows = spark.range(103).withColumnRenamed("id", "doc_id")
    found = sharding.sharded(rows.repartition(5)).collect()
    assert sorted(found) == sorted(sharding.sharded(rows.repartition(2)).collect())
    slots = [sorted(r.slot for r in found if r.shard == shard) for shard in range(16)]
    assert all(own == list(range(len(own))) for own in slots) and {len(own) for own in slots} == {6, 7}
    assert sharding.sharded(rows.limit(0)).count() == 0
    assert sharding.sharded(sharding.sharded(rows)).columns == ["doc_id", "shard", "slot"]


def test_hilbert_curve_visits_neighbouring_cells():
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    path = cells[np.argsort(neighbours.hilbert_keys(cells, 3))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_neighbours_of_odd_vectors(spark):
    vectors = [(n, [float(n % 7 + 1), 1.0, float(n % 3)]) for n in range(30)]
    odd = [(100, None), (120, [0.0, 0.0, 0.0]), (140, [1.0, None, 2.0]), (160, [1.0, float("nan"), 2.0])]
    rows = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    found = neighbours.nearest(rows, rows.where("vec_id % 20 = 0").select("vec_id")).collect()
    for query in (0, 20):
        scores = [(-float(np.dot(vectors[query][1], v)), n) for n, v in vectors if n != query]
        own = sorted((r.rank, r.vec_id) for r in found if r.query_id == query)
        assert own == [(rank, n) for rank, (_, n) in enumerate(sorted(scores)[:20], 1)]
    assert {r.query_id for r in found} == {0, 20}


def test_recall_holds_as_the_table_outgrows_its_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 64)
    vectors = np.random.default_rng(4).normal(size=(8000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in neighbours.nearest(rows, rows.where("vec_id % 80 = 0").select("vec_id")).collect()}
    scores = vectors[::80] @ vectors.T
    true = {(80 * i, int(n)) for i, row in enumerate(np.argsort(-scores, axis=1)[:, 1:21]) for n in row}
    assert len(found & true) >= 0.9 * len(true)


def test_best_branch_of_a_reply_tree(spark):
    rows = [  # a made-up conversation: two answers, the second of which goes on
        (1, 1, None, "user", "hi", 0.0), (1, 2, 1, "assistant", "worse", 0.1), (1, 3, 1, "assistant", "a<|im_end|>b", 0.9),
        (1, 4, 3, "user", None, 0.9), (1, 5, 4, "assistant", "<\\|", 0.9), (2, 1, None, None, "", 0.0),
    ]
    messages = spark.createDataFrame(rows, "conv_id long, message_id long, parent_id long, role string, text string, score double")
    chats = chat.formatted_chats(messages, best=2)
    found = {(r.conv_id, r.branch): [tuple(t) for t in r.turns] for r in chats.select("*", chat.parsed_turns(chats.chat).alias("turns")).collect()}
    assert found == {
        (1, 1): [("user", "hi"), ("assistant", "a<|im_end|>b"), ("user", ""), ("assistant", "<\\|")],
        (1, 2): [("user", "hi"), ("assistant", "worse")],
        (2, 1): [("", "")],
    }
    best = chats.where("conv_id = 1 and branch = 1").first()
    assert [best.chat[m.start : m.start + m.length] for m in best.mask] == ["a<\\|im_end|>b", "<\\\\|"]
