"""Streaming revenue per sale day, corrected when late invoices arrive.

A streaming aggregation keyed by sale day, without watermark, so an invoice landing
weeks after its sale still updates its own day. Each micro-batch publishes the days
it changed; the current table is the latest published row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopvalue.streaming.arrivals import ARRIVAL_SCHEMA
from shopvalue.streaming.runner import compact_updates, latest_rows, publish_epoch, read_arrivals, run_available


def daily_revenue_updates(arrivals: DataFrame) -> DataFrame:
    """Streaming invoices and summed line_total per calendar day of invoice_date."""
    return arrivals.groupBy(F.to_date("invoice_date").alias("day")).agg(
        F.count(F.when(~F.col("is_line"), 1)).cast("long").alias("invoices"),
        F.sum("line_total").cast("decimal(28,2)").alias("revenue"),
    )


def refresh_daily_revenue(spark: SparkSession, landing_dir: str, work_root: str) -> DataFrame:
    """Fold new arrivals into the per-day table and return its current contents."""
    stream = read_arrivals(spark, landing_dir, ARRIVAL_SCHEMA)
    updates = f"{work_root}/daily_updates"
    run_available(daily_revenue_updates(stream), publish_epoch(updates), f"{work_root}/daily_checkpoint")
    compact_updates(spark, updates, ["day"])
    return current_daily_revenue(spark, work_root)


def current_daily_revenue(spark: SparkSession, work_root: str) -> DataFrame:
    latest = latest_rows(spark, f"{work_root}/daily_updates", ["day"])
    if latest is None:
        return spark.createDataFrame([], "day date, invoices long, revenue decimal(28,2)")
    return latest.select("day", "invoices", "revenue")


# Invoices and revenue per sale day over the complete tables.
DAILY_REVENUE_SQL = """
SELECT CAST(i.invoice_date AS DATE) AS day, count(DISTINCT i.invoice_no) AS invoices,
       CAST(sum(l.line_total) AS DECIMAL(28,2)) AS revenue
FROM invoices i LEFT JOIN order_items l ON l.invoice_no = i.invoice_no
GROUP BY 1
"""
