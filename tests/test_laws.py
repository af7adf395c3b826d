"""Laws the jobs promise, checked on generated and stored data."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from compare import data_dir
from shopvalue.operators.binning import quantile_bin
from shopvalue.operators.tags import add_tags, assign_tags
from shopvalue.plans import dashboard
from shopvalue.sources.tables import Shop
from test_binning import brute_bins


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(min_value=-20, max_value=20), min_size=1, max_size=40))
def test_bins_follow_the_definition_and_never_decrease(spark, values):
    df = spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)], "customer_id bigint, v bigint")
    rows = quantile_bin(df, "v", "customer_id", rows_per_partition=5).collect()
    got = {r.customer_id: r.bin for r in rows}
    assert [got[i + 1] for i in range(len(values))] == brute_bins(values)
    pairs = sorted((v, got[i + 1]) for i, v in enumerate(values))
    assert all(a[1] <= b[1] for a, b in zip(pairs, pairs[1:]))


def test_selection_counts_add_up(spark):
    rows = {r.selection: r.customers for r in dashboard.dashboard_refresh(spark, data_dir("sf0.01")).collect()}
    assert len(rows) == 8
    assert sum(v for k, v in rows.items() if k != "all") == rows["all"]


def test_segment_shares_add_to_one_hundred(spark):
    shares = [r.share for r in dashboard.segment_distribution(spark, data_dir("sf0.01")).collect()]
    assert sum(shares) == pytest.approx(100.0)


def test_tag_jobs_are_idempotent(spark):
    shop = Shop(spark, data_dir("odd"))
    grown = add_tags(shop.tags, shop.tag_requests)
    assert add_tags(grown, shop.tag_requests).count() == grown.count()
    bridge = assign_tags(shop.tag_assignments, shop.customers, grown)
    again = bridge.withColumn("assigned_at", F.current_timestamp()).unionByName(shop.tag_assignments)
    assert sorted(map(tuple, assign_tags(again, shop.customers, grown).collect())) == sorted(
        map(tuple, bridge.collect())
    )
