"""Hard negatives against brute force, and how many blocks are skipped."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopvalue.llm import hard_negatives
from shopvalue.llm.hard_negatives import mine_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, x string, block int"


def expected(rows, step, positives=5, negatives=5):
    sound = {}
    for i, label, v in rows:
        if i is not None and label is not None and v and None not in v and np.isfinite(v).all():
            sound[i] = label, np.floor(256 * np.array(v, dtype=np.float32).astype(float)).astype(np.int64)
    ids = sorted(sound)
    labels, x = np.array([sound[i][0] for i in ids]), np.array([sound[i][1] for i in ids])
    out = set()
    for a, anchor in enumerate(ids):
        if anchor % step:
            continue
        ranked = sorted((-int(s), i, int(label)) for s, i, label in zip(x @ x[a], ids, labels, strict=True) if i != anchor)
        for score, positive, _ in [r for r in ranked if r[2] == labels[a]][:positives]:
            fits = [r for r in ranked if r[2] != labels[a] and 80 * -score <= 100 * -r[0] <= 100 * -score]
            out |= {(anchor, positive, n, r[1], -score, -r[0]) for n, r in enumerate(fits[:negatives], 1)}
    return out


def found(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("folder, entries", [("odd", 1 << 22), ("sf0.1", 64 * 300)])
def test_whole_table(spark, monkeypatch, folder, entries):
    monkeypatch.setattr(hard_negatives, "BLOCK_ENTRIES", entries)
    vectors = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], folder, "embeddings.parquet"))
    rows = [(r.vec_id, r.label, r.embedding) for r in vectors.collect()]
    assert found(mine_negatives(vectors, F.col("vec_id") % 100 == 0)) == expected(rows, 100)


def test_ties_copies_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ENTRIES", 3 * 40)
    rng = np.random.default_rng(2)
    rows = [(i, i % 3, np.round(rng.standard_normal(3) * 2).tolist()) for i in range(200)]
    rows += [(i, i % 4, rows[0][2]) for i in range(200, 300)]
    odd = [(300, None, [1.0] * 3), (310, 1, None), (320, 1, []), (330, 1, [1.0, None, 1.0]), (340, 1, [float("inf")] * 3)]
    odd += [(None, 1, [1.0] * 3), (350, 1, [1e9, 0.0, 0.0]), (360, 1, [1.0])]
    vectors = spark.createDataFrame([(*r, "a", 1) for r in rows + odd], SCHEMA)
    vectors = vectors.union(vectors.where("vec_id < 50"))
    assert found(mine_negatives(vectors, F.col("vec_id") % 10 == 0)) == expected(rows, 10)
    assert mine_negatives(vectors.limit(0), F.lit(True)).count() == 0
    assert mine_negatives(vectors, F.lit(False)).count() == 0
    assert mine_negatives(vectors.where("vec_id = 5"), F.lit(True)).count() == 0


def test_clustered_vectors_skip_blocks(spark, tmp_path, monkeypatch):
    """Eight far clusters: an anchor reads few of the blocks, and still finds all."""
    monkeypatch.setattr(hard_negatives, "BLOCK_ENTRIES", 8 * 50)
    read = tmp_path / "read"
    read.mkdir()
    load = hard_negatives._needed

    def counted(*args):
        send = load(*args)

        def count(batches):
            for batch in send(batches):
                (read / f"{len(os.listdir(read))}-{os.getpid()}-{len(batch)}").touch()
                yield batch

        return count

    monkeypatch.setattr(hard_negatives, "_needed", counted)
    rng = np.random.default_rng(4)
    rows = [(i, i % 2, (np.eye(8)[i % 8] * 4 + rng.standard_normal(8) / 20).astype(np.float32).tolist()) for i in range(1600)]
    vectors = spark.createDataFrame([(*r, "a", 1) for r in rows], SCHEMA)
    vectors = vectors.withColumn("label", (F.col("vec_id") / 8).cast("int") % 2)
    rows = [(i, i // 8 % 2, v) for i, _, v in rows]
    assert found(mine_negatives(vectors, F.col("vec_id") % 20 == 0)) == expected(rows, 20)
    sent = sum(int(name.rsplit("-", 1)[1]) for name in os.listdir(read))
    assert 0 < sent < 2 * 80 * 32 / 3  # two searches of 80 anchors, 32 blocks or more
