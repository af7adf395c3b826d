"""Streaming per-buyer measures and the incremental scoring refresh.

Per-customer latest purchase, clean-line count and spend are mergeable (max, sum,
sum), so a streaming aggregation keyed by customer keeps them in the state store,
with no watermark: an invoice arriving late, however old its sale date, still
updates its customer. Every micro-batch publishes the customers it changed; the
current measures are the latest published row per customer. Recency and the
quantile scores depend on all buyers, so they are derived from the current measures
after each refresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopvalue.operators.lines import LINE_MEASURES
from shopvalue.operators.rfm import METRIC_COLUMNS, score_metrics, with_recency
from shopvalue.session import materialize
from shopvalue.sources.results import write_results
from shopvalue.sources.store import publish
from shopvalue.streaming.arrivals import ARRIVAL_SCHEMA
from shopvalue.streaming.runner import compact_updates, latest_rows, publish_epoch, read_arrivals, run_available


def measure_updates(arrivals: DataFrame) -> DataFrame:
    """Streaming per-buyer-id last_purchase, frequency and monetary_gbp over clean lines.

    The stream keeps every non-null buyer id; which ids are known customers is
    decided when the measures are read, so no micro-batch has to scan the customer
    table and a customer added later is counted with its whole history.
    """
    clean = arrivals.where(
        F.col("is_line")
        & F.col("customer_id").isNotNull()
        & F.col("invoice_date").isNotNull()
        & F.col(LINE_MEASURES[0]).isNotNull()
        & F.col(LINE_MEASURES[1]).isNotNull()
        & F.col(LINE_MEASURES[2]).isNotNull()
    )
    return clean.groupBy("customer_id").agg(
        F.max("invoice_date").alias("last_purchase"),
        F.count(F.lit(1)).cast("long").alias("frequency"),
        F.sum("line_total").cast("decimal(28,2)").alias("monetary_gbp"),
    )


def refresh_measures(spark: SparkSession, landing_dir: str, work_root: str) -> None:
    """Fold every new arrival into the per-buyer measures (one refresh), then compact."""
    stream = read_arrivals(spark, landing_dir, ARRIVAL_SCHEMA)
    updates = f"{work_root}/measure_updates"
    run_available(measure_updates(stream), publish_epoch(updates), f"{work_root}/measures_checkpoint")
    compact_updates(spark, updates, ["customer_id"])


def current_measures(spark: SparkSession, work_root: str, customers: DataFrame) -> DataFrame:
    """Current measures of every known customer seen so far, recency to the latest sale."""
    latest = latest_rows(spark, f"{work_root}/measure_updates", ["customer_id"])
    if latest is None:
        return spark.createDataFrame([], "customer_id long, last_purchase timestamp_ntz, recency int, "
                                         "frequency long, monetary_gbp decimal(28,2)")
    known = latest.join(customers.select("customer_id"), "customer_id", "left_semi")
    return with_recency(materialize(known)).select(*METRIC_COLUMNS)


def refresh_scores(
    spark: SparkSession,
    landing_dir: str,
    customers: DataFrame,
    rate: float,
    work_root: str,
) -> DataFrame:
    """One incremental refresh: fold in new arrivals, rescore every buyer, publish.

    The published results table is replaced after each refresh; the scores equal a
    full batch run over everything that has arrived.
    """
    refresh_measures(spark, landing_dir, work_root)
    metrics = current_measures(spark, work_root, customers)
    scored = materialize(score_metrics(metrics, rate))
    write_results(scored, f"{work_root}/results_table")
    publish(scored, f"{work_root}/results")
    return scored
