"""Estimates stay within their stated bounds of the exact answers."""

import pytest


def test_heavy_hitters_with_many_distinct_names(spark):
    # Made-up names: one name on a third of the rows, the rest nearly all distinct.
    rows = [("hot",)] * 3000 + [(f"item-{i % 4000}",) for i in range(6000)] + [(None,)] * 50
    df = spark.createDataFrame(rows, "item string").repartition(7)
    from shopvalue.operators.estimates import heavy_hitters

    got = {r.item: r.lines for r in heavy_hitters(df, "item", share=0.01, slack=0.001).collect()}
    assert set(got) == {"hot"}
    assert 3000 - 9 <= got["hot"] <= 3000
