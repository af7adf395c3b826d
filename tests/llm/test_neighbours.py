"""Neighbours against brute force, on small vectors and on a whole table."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopvalue.llm import neighbours
from shopvalue.llm.neighbours import hilbert_place, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, vector string, asks int"


def brute(rows, k=5):
    valid = {i: np.array(v, dtype=np.float64) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    out = {}
    for q in (i for i in valid if i % 50 == 0):
        a = valid[q]
        scored = [(-(a * b).sum() / np.sqrt((a * a).sum() * (b * b).sum()), i) for i, b in valid.items() if i != q]
        out[q] = sorted((round(s, 12), i) for s, i in scored)[:k]
    return out


def found(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        assert r.rank == len(out.setdefault(r.query_id, [])) + 1
        out[r.query_id].append((round(-r.score, 12), r.vec_id))
    return out


@pytest.mark.parametrize("dims, bits", [(2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_steps_to_neighbouring_cells(dims, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dims), axis=-1).reshape(-1, dims)
    place = hilbert_place(cells, bits)
    assert sorted(place) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(axis=1) == 1).all()


def test_one_block_is_exact(spark):
    rng = np.random.default_rng(7)
    rows = [(i, rng.standard_normal(6).astype(np.float32).tolist()) for i in range(400)]
    rows += [(i, rows[50][1]) for i in range(400, 420)]
    rows += [(450, None), (500, [0.0] * 6), (550, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (600, [float("nan")] * 6), (650, [float("inf")] * 6), (700, [])]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    docs = docs.union(docs.where("vec_id = 3"))
    assert found(nearest_neighbours(docs, F.col("vec_id") % 50 == 0)) == brute(rows)
    assert found(nearest_neighbours(docs.where("vec_id IN (0, 1, 2)"), F.col("vec_id") % 50 == 0)) == brute(rows[:3])
    assert nearest_neighbours(docs.limit(0), F.lit(True)).count() == 0


def test_recall_with_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 500)
    vectors = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "embeddings.parquet"))
    expected = brute([(r.vec_id, r.embedding) for r in vectors.collect()])
    got = found(nearest_neighbours(vectors, F.col("vec_id") % 50 == 0))
    hits = sum(len({i for _, i in expected[q]} & {i for _, i in got[q]}) for q in expected)
    assert got.keys() == expected.keys() and hits >= 0.9 * sum(map(len, expected.values()))
