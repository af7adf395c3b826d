"""Jobs over bucketed catalog copies give the same answers without shuffling lines."""

import uuid

from compare import assert_same_rows, data_dir
from shopvalue.operators.lines import buyer_invoice_totals
from shopvalue.plans import reports, scoring
from shopvalue.sources.bucketing import bucket_shop_tables
from shopvalue.sources.tables import Shop


def test_bucketed_tables(spark):
    base = bucket_shop_tables(spark, data_dir("sf0.001"), f"shop_{uuid.uuid4().hex[:8]}", buckets=8)
    assert_same_rows(scoring.rfm_batch_run(spark, base), data_dir("sf0.001"), scoring.RFM_BATCH_RUN_SQL)
    assert_same_rows(reports.top_customers(spark, base), data_dir("sf0.001"), reports.TOP_CUSTOMERS_SQL)
    shop = Shop(spark, base)
    plan = buyer_invoice_totals(shop.invoices, shop.order_items)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning(invoice_no" not in plan
