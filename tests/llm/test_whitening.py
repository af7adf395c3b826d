"""Components and whitened rows against a plain decomposition in memory."""

import os

import numpy as np
import pytest

from shopvalue.llm.whitening import leading_components, polar_sign, whitened

SCHEMA = "vec_id long, embedding array<float>, x string, n int"


def expected(rows, k=4):
    """By row: n, the exact deviation, and the whitened values but for their signs."""
    sound = [(i, v) for i, v in rows if v and None not in v and np.isfinite(v).all()]
    x = {i: tuple(int(np.floor(256 * float(np.float32(c)))) for c in v) for i, v in sound}
    fit = sorted(set(x.values()))
    n, total = len(fit), [sum(c) for c in zip(*fit, strict=True)]
    mean = np.array([t / n for t in total])
    values, vectors = np.linalg.eigh(np.cov(np.array(fit, dtype=float).T, bias=True))
    values, vectors = values[::-1][:k], vectors[:, ::-1][:, :k]
    out = {}
    for i, row in x.items():
        deviation = sum((n * c - t) ** 2 for c, t in zip(row, total, strict=True))
        out[i] = n, deviation, np.abs((np.array(row) - mean) @ vectors / np.sqrt(values))
    return out, values / np.var(np.array(fit, dtype=float), axis=0).sum()


def check(got, rows, k=4):
    wanted, explained = expected(rows, k)
    assert len(got) == k * len(wanted)
    signs = {}
    for r in got:
        n, deviation, along = wanted[r.vec_id]
        assert (r.n, r.deviation) == (n, deviation)
        assert abs(r.whitened) == pytest.approx(along[r.component - 1], rel=1e-7, abs=1e-7)
        assert r.explained == pytest.approx(explained[r.component - 1], rel=1e-10) and r.identity_error < 1e-10
        signs[r.vec_id, r.component] = r.whitened
    assert len(signs) == len(got)


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_whole_table(spark, folder):
    vectors = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], folder, "embeddings.parquet"))
    check(whitened(vectors).collect(), [(r.vec_id, r.embedding) for r in vectors.collect()])


def test_copies_count_once_and_odd_rows_are_left_out(spark):
    rng = np.random.default_rng(3)
    rows = [(i, (rng.standard_normal(5) * [9, 5, 3, 2, 1] + 40).astype(np.float32).tolist()) for i in range(300)]
    rows += [(i, rows[7][1]) for i in range(300, 900)]
    odd = [(900, None), (901, []), (902, [1.0, None, 0.0, 0.0, 0.0]), (903, [float("nan")] * 5), (904, [float("inf")] * 5)]
    vectors = spark.createDataFrame([(*r, "a", 1) for r in rows + odd + [(905, [1.0])]], SCHEMA)
    got = whitened(vectors).collect()
    check(got, rows)
    for component in range(1, 5):  # the distinct vectors have mean 0, and one sign holds for all rows
        assert abs(sum(r.whitened for r in got if r.component == component and r.vec_id < 300)) < 1e-6
    again = whitened(vectors.repartition(7)).where("vec_id = 5").collect()  # not one bit depends on the order
    assert sorted(r[:6] for r in again) == sorted(r[:6] for r in got if r.vec_id == 5)


def test_few_directions_and_huge_entries(spark):
    rows = [(1, [0.0, 1.0, 2.0]), (2, [1.0, 1.0, 2.0]), (3, [3.0, 1.0, 2.0])]
    vectors = spark.createDataFrame([(*r, "a", 1) for r in rows], SCHEMA)
    got = whitened(vectors.union(vectors.selectExpr("null", "embedding", "x", "n"))).collect()
    assert {r.component for r in got} == {1} and len(got) == 6
    assert whitened(vectors.where("vec_id = 1")).count() == 0
    assert whitened(vectors.limit(0)).count() == 0
    huge = spark.createDataFrame([(1, [1e30, 0.0], "a", 1), (2, [-1e30, 1.0], "a", 1), (3, [0.0, 5.0], "a", 1)], SCHEMA)
    assert {r.deviation for r in whitened(huge).collect() if r.vec_id < 3} == {None}


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1], [7, 7, 7, 1, 1, 1], [1e8, 1, 1e-4, 1e-4], [0, 0, 0], [2], [3, -3, 0, 0], np.geomspace(1, 1e-12, 90)])
def test_divide_and_conquer(values):
    values = np.sort(np.array(values, dtype=float))[::-1]
    q, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values),) * 2))
    a = (q * values) @ q.T
    a = (a + a.T) / 2
    found, vectors = leading_components(a, len(values))
    assert np.allclose(found, values, atol=1e-13 * max(1, abs(values).max()))
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)
    assert np.allclose(a @ vectors, vectors * found, atol=1e-13 * max(1, abs(values).max()))
    if abs(values).min() > 1e-6:
        assert np.allclose(polar_sign(a), (q * np.sign(values)) @ q.T)
