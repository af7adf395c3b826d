"""Physical-plan properties that keep the jobs scalable."""

from compare import data_dir
from shopvalue.operators.ranking import global_rank
from shopvalue.operators.reports import top_customers, top_products
from shopvalue.operators.rfm import rfm_metrics
from shopvalue.sources.tables import Shop


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_metrics_plan_prunes_columns_and_runs_in_the_jvm(spark):
    shop = Shop(spark, data_dir("sf0.001"))
    plan = plan_text(rfm_metrics(shop.customers, shop.invoices, shop.order_items))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "product_name" not in plan


def test_date_filter_reaches_the_scan(spark):
    shop = Shop(spark, data_dir("sf0.001"))
    df = top_products(shop.customers, shop.invoices, shop.order_items)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(invoice_date" in plan


def test_top_k_is_planned_as_take_ordered(spark):
    shop = Shop(spark, data_dir("sf0.001"))
    assert "TakeOrderedAndProject" in plan_text(top_customers(shop.customers, shop.invoices, shop.order_items))


def test_large_inputs_rank_without_a_global_window(spark):
    df = spark.range(1000).selectExpr("id AS customer_id", "id % 3 AS v")
    ranked = global_rank(df, ["v", "customer_id"], rows_per_partition=100)
    plan = plan_text(ranked)
    assert "Window" not in plan
    assert ranked.agg({"rank": "max"}).first()[0] == 1000
