"""Operators on embeddings, against all pairs of small rows that the tests build."""

import numpy as np
import pytest

from tokenfleet.llm import embedding_duplicates, hard_negatives, nearest
from tokenfleet.operators.graph import connected_components

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(0)
    base = rng.standard_normal((40, 16))
    near = np.concatenate([base, base[:20] + 0.05 * rng.standard_normal((20, 16)), np.repeat(base[:1], 30, 0) + 0.03 * rng.standard_normal((30, 16))])
    out = [(i * 2, [float(np.float32(x)) for x in v], int(i % 2) if i < 40 else (i - 40) % 2 if i < 60 else 0) for i, v in enumerate(near)]
    return out + [(501, None, 0), (502, [0.0] * 16, 0), (503, [float("nan")] * 16, 0), (504, [None] * 16, 1), (505, out[0][1], None), (506, [1.0, 2.0], 0), (507, [2.0, 4.0], 0), (508, [], 0)]


@pytest.mark.parametrize("interval", [4, 1024])
def test_duplicate_embeddings_equal_all_pairs(spark, rows, interval, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "INTERVAL", interval)

    def linked(a, b):
        if a[2] is None or a[2] != b[2] or a[0] == b[0] or not a[1] or not b[1] or len(a[1]) != len(b[1]):
            return False
        u, v = np.array(a[1], dtype=float), np.array(b[1], dtype=float)
        return bool(np.isfinite(u).all() and np.isfinite(v).all() and u.any() and v.any() and u @ v / np.linalg.norm(u) / np.linalg.norm(v) >= 0.98)

    links = {a[0]: [b[0] for b in rows if linked(a, b)] for a in rows}
    found = {r.vec_id: r for r in embedding_duplicates.duplicate_embeddings(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {i: r.n_links for i, r in found.items()} == {i: len(x) for i, x in links.items()}
    for i in links:
        reached, waiting = {i}, [i]
        while waiting:
            new = set(links[waiting.pop()]) - reached
            reached |= new
            waiting += new
        assert found[i].component_id == min(reached) and found[i].kept == (i == min(reached))


def test_nearest_vectors_find_most_of_the_best(spark):
    data = np.random.default_rng(1).standard_normal((3000, 24)) * np.random.default_rng(2).uniform(0.5, 2, (3000, 1))
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(data)] + [(5000, None), (5001, [0.0] * 24)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest.nearest_vectors(table, table.where("vec_id % 50 = 0"), 10).collect()
    hits = 0
    for q in range(0, 3000, 50):
        scores = data @ data[q]
        scores[q] = -np.inf
        mine = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == list(range(1, 11)) and [r.score for r in mine] == pytest.approx([scores[r.vec_id] for r in mine])
        assert all(a.score >= b.score for a, b in zip(mine, mine[1:]))
        hits += len({r.vec_id for r in mine} & set(np.argsort(-scores)[:10].tolist()))
    assert hits >= 0.9 * 600


def test_few_equal_vectors_are_all_returned_in_order(spark):
    table = spark.createDataFrame([(i, [1.0, 0.0]) for i in range(4)] + [(9, [1.0, 0.0, 0.0])], "vec_id long, embedding array<double>")
    found = nearest.nearest_vectors(table, table.where("vec_id = 2"), 20).orderBy("rank").collect()
    assert [(r["rank"], r.vec_id) for r in found] == [(1, 0), (2, 1), (3, 3)]
    assert nearest.nearest_vectors(table.where("false"), table, 20).count() == 0


def test_components_of_chains_stars_and_nothing(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize(("shard", "factor"), [(16384, 1.0), (40, 1.0), (300, 1e6)])
def test_hard_negatives_equal_all_pairs(spark, monkeypatch, shard, factor):
    monkeypatch.setattr(hard_negatives, "SHARD", shard)
    monkeypatch.setattr(hard_negatives, "LEAF", 8)
    rng = np.random.default_rng(5)
    # Labels follow the direction, so that boxes differ; equal vectors make ties.
    data = (rng.standard_normal((600, 6)) + 2 * np.eye(6)[rng.integers(0, 6, 600)]).round(1) * factor
    data[50:60] = data[50]
    labels = [None if i % 97 == 3 else int(i % 3) for i in range(600)]
    rows = [(i, [float(x) for x in v], label, "s") for i, (v, label) in enumerate(zip(data, labels))]
    odd = [(900, None, 0, ""), (901, [float("nan")] * 6, 0, ""), (902, [None] * 6, 1, ""), (903, [], 0, ""), (904, [1.0, 2.0], 0, ""), (None, [1.0] * 6, 0, ""), rows[7]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int, score string")
    whole = [[int(x) for x in np.floor(v * 16)] for v in data]
    expected = set()
    for a in range(0, 600, 25):
        if labels[a] is None:
            continue
        order = sorted((-sum(x * y for x, y in zip(whole[a], v)), i) for i, v in enumerate(whole) if i != a and labels[i] is not None)
        for positive, p in [x for x in order if labels[x[1]] == labels[a]][:3]:
            fits = [x for x in order if labels[x[1]] != labels[a] and 60 * -positive <= 100 * -x[0] <= 95 * -positive][:4]
            expected |= {(a, p, rank, n, -positive, -s) for rank, (s, n) in enumerate(fits, 1)}
    found = hard_negatives.mine_hard_negatives(table, table.where("vec_id % 25 = 0"), 3, 4, 60, 95, 16)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(expected) > 50 and set(got) == expected
    assert hard_negatives.mine_hard_negatives(table.where("false"), table).count() == 0


def test_a_search_leaves_out_most_of_a_tree(monkeypatch):
    rng = np.random.default_rng(6)
    points = rng.integers(-1000, 1000, (4000, 2))
    order = hard_negatives.tile(points, hard_negatives.LEAF)
    assert sorted(order) == list(range(4000))
    tree, scored = hard_negatives.BoxTree(order, points[order]), []

    class Counted(np.ndarray):
        def __matmul__(self, other):
            scored.append(len(self))
            return np.asarray(self) @ other

    tree.vectors = tree.vectors.view(Counted)
    [found] = tree.search(np.array([3, -2]), -1, [(-np.inf, np.inf)], 5)
    scores = points @ np.array([3, -2])
    assert found == [(int(scores[i]), int(i)) for i in np.lexsort((np.arange(4000), -scores))[:5]] and sum(scored) < 800
