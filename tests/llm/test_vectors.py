"""Similar vectors and whitening against numpy on made-up vectors."""

import numpy as np
import pytest

from gridmart.llm import similar_vectors as sv
from gridmart.llm import whitening as wh

SCHEMA = "vec_id long, embedding array<float>, crowd string, links int"


def frame(spark, vectors, odd=()):
    rows = [(i, None if v is None else [None if c is None else float(c) for c in v], "clash", 1) for i, v in enumerate(vectors)]
    return spark.createDataFrame([*rows, *odd], SCHEMA).repartition(3)


def clustered(rng, singles, clusters, noise=0.03, dims=24):
    """Single vectors and clusters of near copies, in random order."""
    parts = [rng.normal(size=(singles, dims))]
    for size in clusters:
        centre = rng.normal(size=dims) / np.sqrt(dims)
        parts.append((centre + noise * rng.normal(size=(size, dims))) * rng.uniform(0.5, 3, (size, 1)))
    return rng.permutation(np.concatenate(parts).astype(np.float32))


def plain_links(vectors):
    u = np.array(vectors, np.float64)
    u /= np.linalg.norm(u, axis=1, keepdims=True)
    linked = u @ u.T >= sv.SIMILAR
    np.fill_diagonal(linked, False)
    label = np.arange(len(u))
    for _ in range(len(u)):
        new = np.minimum(label, np.where(linked, label, len(u)).min(axis=1))
        if (new == label).all():
            break
        label = new
    return linked.sum(axis=1), label


@pytest.mark.parametrize("small_parts", [False, True])
def test_similar_vectors(spark, monkeypatch, small_parts):
    if small_parts:  # several levels, crowds, and groups of several blocks
        for name, value in (("LEAF", 60), ("CROWD", 30), ("BLOCK", 16)):
            monkeypatch.setattr(sv, name, value)
    # Wide clusters lie partly outside the cone around their centre.
    rng = np.random.default_rng(4)
    vectors = np.concatenate([clustered(rng, 500, [2, 3, 9, 25, 200]), clustered(rng, 0, [120], 0.055)])
    links, label = plain_links(vectors)
    found = {r.vec_id: r for r in sv.similar_vectors(frame(spark, vectors), "vec_id", "embedding").collect()}
    assert len(found) == len(vectors)
    counted = np.array([found[i].n_links for i in range(len(vectors))])
    assert (counted <= links).all() and counted.sum() >= 0.99 * links.sum()
    assert np.mean([found[i].component_id == label[i] for i in range(len(vectors))]) >= 0.99
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())


def test_odd_vectors(spark):
    ones = [1.0, 1.0, 1.0]
    vectors = [ones, [2.0, 2.0, 2.1], None, [0.0, 0.0, 0.0], [1.0, None, 1.0], [1.0, float("nan"), 1.0], [1.0, float("inf"), 1.0],
               [1.0, 1.0], [], [1e30, 1e30, 1e30], [-1.0, -1.0, -1.0]]
    df = frame(spark, vectors, [(0, ones, "", 0), (None, ones, "", 0)])
    got = sorted(((r.vec_id, r.n_links, r.component_id, r.kept) for r in sv.similar_vectors(df, "vec_id", "embedding").collect()),
                 key=lambda r: (r[0] is None, r))
    linked = {0: 2, 1: 2, 9: 2}
    want = [(i, linked.get(i, 0), 0 if i in linked else i, i not in (1, 9)) for i in [0, *range(len(vectors))]]
    assert got == [*want, (None, 0, None, True)]
    assert sv.similar_vectors(df.limit(0), "vec_id", "embedding").count() == 0


def plain_whitening(vectors, count):
    x = np.floor(1024 * np.array(vectors, np.float64)) + 100_000
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    apart = x - x.mean(axis=0)
    return ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1), values[::-1][:count], (apart @ axes / np.sqrt(np.abs(values)))[:, ::-1][:, :count]


def test_whitening(spark):
    vectors = np.random.default_rng(2).normal(size=(300, 12)).astype(np.float32) * np.linspace(0.2, 3, 12, dtype=np.float32)
    deviation, values, white = plain_whitening(vectors, 8)
    odd = [(900, None, "", 0), (901, [1.0, 2.0], "", 0), (902, [float("nan")] * 12, "", 0), (903, [None] * 12, "", 0)]
    rows = wh.whiten(frame(spark, vectors, odd), "vec_id", "embedding").collect()
    assert len(rows) == 300 * 8
    got = np.zeros((300, 8))
    for r in rows:
        got[r.vec_id, r.component - 1] = r.whitened
        assert r.n == 300 and r.deviation == int(deviation[r.vec_id]) and r.identity_error < 1e-9
        assert abs(r.explained - values[r.component - 1] / np.cov((np.floor(1024 * vectors.astype(float))).T, bias=True).trace()) < 1e-12
    for k in range(8):
        assert np.allclose(np.abs(got[:, k]), np.abs(white[:, k]), atol=1e-8) and abs(abs(np.mean(got[:, k] * white[:, k])) - 1) < 1e-9


def test_whitening_with_equal_and_missing_variances(spark):
    axes = np.eye(5)[:3] * 7  # three equal distances: one variance, twice, and three times none
    rows = wh.whiten(frame(spark, [*axes, *axes]), "vec_id", "embedding").collect()
    assert {r.component for r in rows} == {1, 2} and all(abs(r.explained - 0.5) < 1e-12 and r.identity_error < 1e-12 for r in rows)
    assert wh.whiten(frame(spark, [[1.0, 2.0]] * 3), "vec_id", "embedding").count() == 0
    assert wh.whiten(frame(spark, []), "vec_id", "embedding").count() == 0


def test_large_entries_stay_exact(spark):
    vectors = [[3e12, 1.0], [-3e12, 2.0], [1e12, 3.0]]
    x = [[int(np.floor(1024 * np.float64(np.float32(c)))) + 100_000 for c in v] for v in vectors]
    sums = [sum(c) for c in zip(*x)]
    want = {i: sum((3 * c - s) ** 2 for c, s in zip(v, sums)) for i, v in enumerate(x)}
    assert {r.vec_id: int(r.deviation) for r in wh.whiten(frame(spark, vectors), "vec_id", "embedding").collect()} == want


def test_characteristic_polynomial(spark):
    a = np.random.default_rng(1).integers(-50, 50, (7, 7))
    a = (a @ a.T).astype(object)
    a[:, 3] = a[3] = 0  # a dimension without variance needs other pivots
    assert np.allclose([float(c) for c in wh.characteristic_polynomial(spark, a)][::-1], np.poly(a.astype(float)), rtol=1e-6, atol=1)
    assert [int(r) for r in wh.largest_roots([-6, 11, -6, 1], 9)] == [3, 2, 1]
    assert [int(r) for r in wh.largest_roots([-4, 8, -5, 1], 9)] == [2, 2, 1]
