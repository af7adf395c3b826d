"""Ranking over many range partitions gives the same answers as the reference SQL.

Inputs of these sizes fit one partition; tiny partitions deal them out as large
inputs are.
"""

import pytest

from compare import assert_same_rows, data_dir
from shopvalue.operators.rfm import rfm_metrics, rfm_pipeline, score_metrics_by_group
from shopvalue.operators.arrival import late_arrivals
from shopvalue.plans import scoring
from shopvalue.sources.rates import exchange_rate_value
from shopvalue.sources.tables import Shop
from shopvalue.streaming.late import LATE_INVOICES_SQL

FORCED = {"rows_per_partition": 97}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_batch_scores_on_range_partitions(spark, folder):
    shop = Shop(spark, data_dir(folder))
    rate = exchange_rate_value(shop.rate_documents)
    inputs = (shop.customers.repartition(3), shop.invoices.repartition(5), shop.order_items.repartition(7))
    scored = rfm_pipeline(*inputs, rate, **FORCED)
    assert_same_rows(scored, data_dir(folder), scoring.RFM_BATCH_RUN_SQL)


def test_country_scores_on_range_partitions(spark):
    shop = Shop(spark, data_dir("sf0.01"))
    rate = exchange_rate_value(shop.rate_documents)
    metrics = rfm_metrics(shop.customers, shop.invoices, shop.order_items).join(
        shop.customers.select("customer_id", "country"), "customer_id"
    )
    scored = score_metrics_by_group(metrics, ["country"], rate, **FORCED).select(
        "customer_id", "country", "recency", "frequency", "monetary", "r_score", "f_score", "m_score", "segment"
    )
    assert_same_rows(scored, data_dir("sf0.01"), scoring.COUNTRY_RFM_SCORING_SQL)


def test_late_arrivals_on_range_partitions(spark):
    invoices = Shop(spark, data_dir("sf0.01")).invoices
    assert_same_rows(late_arrivals(invoices, **FORCED), data_dir("sf0.01"), LATE_INVOICES_SQL)
