"""Ranking and quintile bins against a brute-force statement of their definition."""

import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from shopvalue.operators.binning import grouped_quantile_bin, quantile_bin, rank_bin
from shopvalue.operators.ranking import global_rank, group_rank

DISTRIBUTED = {"rows_per_partition": 7}


def brute_bins(values):
    """Bins straight from the definition, with exact fractions."""
    xs = sorted(values)
    n = len(xs)
    edges = set()
    for j in range(6):
        pos = Fraction(j * (n - 1), 5)
        p = int(pos)
        frac = pos - p
        hi = xs[p + 1] if frac else xs[p]
        edges.add(Fraction(xs[p]) + frac * (Fraction(hi) - Fraction(xs[p])))
    return [sum(1 for e in edges if xs[0] < e < v) for v in values]


def frame(spark, values, kind="bigint"):
    rows = [(i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"customer_id bigint, v {kind}")


@pytest.mark.parametrize(
    "values,bins",
    [
        ([0, 0, 0, 0, 0, 10, 20, 30, 40, 50], [0, 0, 0, 0, 0, 0, 1, 1, 2, 2]),
        ([1, 2], [0, 4]),
        ([7, 7, 7], [0, 0, 0]),
        ([5], [0]),
    ],
)
@pytest.mark.parametrize("paths", [{}, DISTRIBUTED])
def test_documented_examples(spark, values, bins, paths):
    out = quantile_bin(frame(spark, values), "v", "customer_id", **paths).orderBy("customer_id")
    assert [r.bin for r in out.collect()] == bins


def test_rank_bins_split_32_into_7_6_6_6_7(spark):
    df = spark.range(1, 33).select(rank_bin(F.col("id"), 32).alias("b"))
    sizes = [r["count"] for r in df.groupBy("b").count().orderBy("b").collect()]
    assert sizes == [7, 6, 6, 6, 7]


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("paths", [{}, DISTRIBUTED])
def test_random_decimals_match_brute_force(spark, seed, paths):
    rnd = random.Random(seed)
    n = rnd.randint(1, 60)
    values = [Decimal(rnd.randint(-500, 5000)) / 100 for _ in range(n)]
    # A value held by a third of all rows.
    values += [Decimal("12.34")] * (n // 2)
    rnd.shuffle(values)
    df = frame(spark, values, "decimal(28,2)").repartition(5)
    out = {r.customer_id: r.bin for r in quantile_bin(df, "v", "customer_id", **paths).collect()}
    assert [out[i + 1] for i in range(len(values))] == brute_bins(values)


@pytest.mark.parametrize("paths", [{}, DISTRIBUTED])
def test_global_rank_is_a_permutation_ordered_by_value_then_key(spark, paths):
    rnd = random.Random(5)
    values = [rnd.choice([1, 1, 1, 2, 3, 50]) for _ in range(101)]
    df = frame(spark, values).repartition(6)
    rows = global_rank(df, ["v", "customer_id"], **paths).collect()
    assert sorted(r["rank"] for r in rows) == list(range(1, 102))
    by_rank = [(r.v, r.customer_id) for r in sorted(rows, key=lambda r: r["rank"])]
    assert by_rank == sorted(by_rank)


@pytest.mark.parametrize("paths", [{}, DISTRIBUTED])
def test_group_rank_and_grouped_bins(spark, paths):
    rnd = random.Random(9)
    rows = []
    for i in range(90):
        group = "big" if i % 3 else rnd.choice(["a", "b", None])
        rows.append((i + 1, group, rnd.randint(0, 20)))
    df = spark.createDataFrame(rows, "customer_id bigint, g string, v bigint")
    ranked = {r.customer_id: (r.grank, r.n) for r in group_rank(df, ["g"], ["v", "customer_id"], "grank", "n", **paths).collect()}
    binned = {r.customer_id: r.bin for r in grouped_quantile_bin(df, ["g"], "v", "customer_id", **paths).collect()}
    for group in {g for _, g, _ in rows}:
        members = sorted((v, c) for c, g, v in rows if g == group)
        for pos, (_, c) in enumerate(members, start=1):
            assert ranked[c] == (pos, len(members))
        ids = [c for c, g, _ in rows if g == group]
        expected = brute_bins([v for c, g, v in rows if g == group])
        assert [binned[c] for c in ids] == expected


def test_bins_do_not_depend_on_partitioning(spark):
    values = [i % 17 for i in range(200)]
    one = quantile_bin(frame(spark, values).coalesce(1), "v", "customer_id").orderBy("customer_id").collect()
    many = quantile_bin(frame(spark, values).repartition(9), "v", "customer_id", **DISTRIBUTED)
    assert [r.bin for r in one] == [r.bin for r in many.orderBy("customer_id").collect()]
