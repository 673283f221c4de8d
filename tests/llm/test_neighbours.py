"""Nearest vectors against exact search."""

import numpy as np

from cityair.llm import neighbours
from cityair.llm.neighbours import nearest_vectors


def exact(ids, vectors, asked, k):
    out = {}
    for i in asked:
        products = (vectors * vectors[i]).sum(axis=1)
        out[int(ids[i])] = [int(ids[j]) for j in np.lexsort((ids, -products)) if ids[j] != ids[i]][:k]
    return out


def found(result):
    out = {}
    for r in sorted(result.collect(), key=lambda r: (r["query_id"], r["rank"])):
        out.setdefault(r["query_id"], []).append(r["vec_id"])
    return out


def test_recall_on_vectors_without_clusters_and_with_copies(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(6000, 64)) * rng.uniform(0.5, 1.5, size=(6000, 1))
    vectors[100:400] = vectors[100]
    ids = rng.permutation(6000)
    rows = spark.createDataFrame([(int(i), v.tolist(), 0.5) for i, v in zip(ids, vectors)], "vec_id long, embedding array<double>, score double")
    want = exact(ids, vectors, np.flatnonzero(ids % 20 == 0), 20)
    got = found(nearest_vectors(rows, rows.where("vec_id % 20 = 0")))
    assert got.keys() == want.keys()
    assert np.mean([len(set(got[q]) & set(want[q])) / 20 for q in want]) > 0.9
    copies = [int(i) for i in ids[100:400] if i % 20 == 0]
    assert all(got[q] == want[q] for q in copies)


def test_odd_vectors_and_few_rows(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "QUERIES_PER_PASS", 2)
    good = [(i, [float(i + 1), 1.0]) for i in range(5)]
    odd = [(10, None), (11, [0.0, 0.0]), (12, [float("nan"), 1.0]), (13, [None, 1.0]), (14, [float("inf"), 1.0]), (None, [1.0, 1.0]), (15, []), good[0]]
    rows = spark.createDataFrame(good + odd, "vec_id long, embedding array<double>")
    assert found(nearest_vectors(rows, rows, k=3)) == exact(np.arange(5), np.array([v for _, v in good]), range(5), 3)
    assert found(nearest_vectors(rows, rows, k=20)) == exact(np.arange(5), np.array([v for _, v in good]), range(5), 20)
    assert nearest_vectors(rows.limit(0), rows.limit(0)).count() == 0
