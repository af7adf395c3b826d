"""Bucketed copies of the shop tables, so the large joins need no shuffle.

Almost every job joins order lines to invoices on ``invoice_no`` and aggregates
lines per invoice. Written once as catalog tables bucketed (and sorted) by
``invoice_no`` with the same bucket count, both sides arrive already partitioned:
the per-invoice aggregation and the invoice join run without moving the line table
at all. Customer-keyed tables are bucketed by ``customer_id`` for the same reason.
Jobs read them through ``base_dir = "catalog:<database>"``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from shopvalue.sources.tables import CATALOG_PREFIX, SCHEMAS, read_table

BUCKET_KEYS = {
    "invoices": "invoice_no",
    "order_items": "invoice_no",
    "customers": "customer_id",
    "rfm_segments": "customer_id",
    "tag_assignments": "customer_id",
}


def bucket_shop_tables(spark: SparkSession, base_dir: str, database: str, buckets: int = 512) -> str:
    """Copy every shop table of ``base_dir`` into ``database``, bucketed by its join key.

    Tables must not exist yet (nothing is overwritten). Returns the ``base_dir``
    value that makes jobs read the bucketed copies.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in SCHEMAS:
        writer = read_table(spark, base_dir, name).write.format("parquet").mode("errorifexists")
        key = BUCKET_KEYS.get(name)
        if key:
            writer = writer.bucketBy(buckets, key).sortBy(key)
        writer.saveAsTable(f"{database}.{name}")
    return f"{CATALOG_PREFIX}{database}"
