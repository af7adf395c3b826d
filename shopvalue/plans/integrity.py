"""Integrity jobs: rule violations of the shop tables and the load quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopvalue.operators import integrity as chk
from shopvalue.session import published_path
from shopvalue.sources.store import publish, read_published
from shopvalue.sources.tables import Shop


def invoice_null_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invoices with a null buyer or invoice date."""
    return chk.null_violations(Shop(spark, base_dir).invoices, ["customer_id", "invoice_date"])


INVOICE_NULL_VIOLATIONS_SQL = "SELECT * FROM invoices WHERE customer_id IS NULL OR invoice_date IS NULL"


def orphan_invoices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invoices whose non-null buyer id has no customer row."""
    shop = Shop(spark, base_dir)
    return chk.orphan_rows(shop.invoices, shop.customers, "customer_id")


ORPHAN_INVOICES_SQL = """
SELECT * FROM invoices WHERE customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT customer_id FROM customers)
"""


def orphan_order_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines whose invoice number matches no invoice."""
    shop = Shop(spark, base_dir)
    return chk.orphan_rows(shop.order_items, shop.invoices, "invoice_no")


ORPHAN_ORDER_ITEMS_SQL = "SELECT * FROM order_items WHERE invoice_no NOT IN (SELECT invoice_no FROM invoices)"


def orphan_tag_assignments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tag assignment requests naming an unknown customer or tag."""
    shop = Shop(spark, base_dir)
    return chk.orphan_tag_assignments(shop.tag_assignments, shop.customers, shop.tags)


ORPHAN_TAG_ASSIGNMENTS_SQL = """
SELECT customer_id, tag_id, assigned_at,
       customer_id NOT IN (SELECT customer_id FROM customers) AS missing_customer,
       tag_id NOT IN (SELECT tag_id FROM tags) AS missing_tag
FROM tag_assignments
WHERE customer_id NOT IN (SELECT customer_id FROM customers) OR tag_id NOT IN (SELECT tag_id FROM tags)
"""


def repeated_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines stored more than once with identical values, and their copies."""
    return chk.repeated_rows(Shop(spark, base_dir).order_items, "copies")


REPEATED_ORDER_LINES_SQL = """
SELECT invoice_no, product_name, quantity, unit_price, line_total, count(*) AS copies
FROM order_items GROUP BY ALL HAVING count(*) > 1
"""


def line_total_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines whose stored amount differs from quantity times unit price."""
    return chk.line_total_mismatches(Shop(spark, base_dir).order_items)


LINE_TOTAL_MISMATCHES_SQL = """
SELECT invoice_no, product_name, quantity, unit_price, line_total,
       CAST(quantity * unit_price AS DECIMAL(28,2)) AS expected
FROM order_items
WHERE quantity IS NOT NULL AND unit_price IS NOT NULL AND line_total IS NOT NULL
  AND line_total <> quantity * unit_price
"""


def integrity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One count of offending rows per declared rule of the shop tables (nine rows)."""
    shop = Shop(spark, base_dir)
    return chk.integrity_report(shop.customers, shop.invoices, shop.order_items, shop.tags, shop.tag_assignments)


INTEGRITY_REPORT_SQL = """
SELECT 'customers_id_unique' AS rule, count(*) AS violations FROM customers
  WHERE customer_id IN (SELECT customer_id FROM customers GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'invoices_no_unique', count(*) FROM invoices
  WHERE invoice_no IN (SELECT invoice_no FROM invoices GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'tags_name_unique', count(*) FROM tags
  WHERE tag_name IN (SELECT tag_name FROM tags GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'invoices_customer_not_null', count(*) FROM invoices WHERE customer_id IS NULL
UNION ALL SELECT 'invoices_date_not_null', count(*) FROM invoices WHERE invoice_date IS NULL
UNION ALL SELECT 'invoices_customer_fk', count(*) FROM invoices
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers)
UNION ALL SELECT 'order_items_invoice_fk', count(*) FROM order_items
  WHERE invoice_no NOT IN (SELECT invoice_no FROM invoices)
UNION ALL SELECT 'tag_assignments_pair_unique', count(*) FROM tag_assignments a
  WHERE (customer_id, tag_id) IN (SELECT (customer_id, tag_id) FROM tag_assignments GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'tag_assignments_fk', count(*) FROM tag_assignments
  WHERE customer_id NOT IN (SELECT customer_id FROM customers) OR tag_id NOT IN (SELECT tag_id FROM tags)
"""


def load_validation_quarantine(spark: SparkSession, base_dir: str, publish_root: str | None = None) -> DataFrame:
    """Split loaded invoices and lines into validated rows and quarantined failures.

    Failing rows keep all their columns and get a ``reason``; they are published under
    ``quarantine/invoices`` and ``quarantine/order_items``, passing rows under
    ``validated/...``. A rerun produces the same split. Returns the failures counted per
    (source, invoice_no, reason).
    """
    shop = Shop(spark, base_dir)
    root = publish_root or published_path(spark, "load_validation", base_dir)
    failed = {
        "invoices": chk.quarantined_invoices(shop.customers, shop.invoices),
        "order_items": chk.quarantined_order_items(shop.invoices, shop.order_items),
    }
    for source, rows in failed.items():
        version = publish(rows, f"{root}/quarantine/{source}")
        failed[source] = read_published(spark, f"{root}/quarantine/{source}", schema=rows.schema, version=version)
    publish(chk.validated_invoices(shop.customers, shop.invoices), f"{root}/validated/invoices")
    publish(chk.validated_order_items(shop.invoices, shop.order_items), f"{root}/validated/order_items")
    return chk.quarantine_summary(failed)


LOAD_VALIDATION_QUARANTINE_SQL = """
WITH r AS (
  SELECT 'invoices' AS source, invoice_no, 'null_customer' AS reason FROM invoices WHERE customer_id IS NULL
  UNION ALL
  SELECT 'invoices', invoice_no, 'unknown_customer' FROM invoices
    WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers)
  UNION ALL
  SELECT 'order_items', invoice_no, 'unknown_invoice' FROM order_items
    WHERE invoice_no NOT IN (SELECT invoice_no FROM invoices)
  UNION ALL
  SELECT 'order_items', invoice_no, 'null_measure' FROM order_items
    WHERE quantity IS NULL OR unit_price IS NULL OR line_total IS NULL
)
SELECT source, invoice_no, reason, count(*) AS rows FROM r GROUP BY ALL
"""
