"""Jobs that clean up stored tables and write them anew in full.

Both publish the new tables in one folder, laid out like the shop's own. Its path is the newest
version of ``table_root`` (:mod:`shopvalue.sources.store`), which other jobs take as
``base_dir`` together with the tables that didn't change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopvalue.operators import upkeep
from shopvalue.session import materialize, published_path
from shopvalue.sources.store import publish_tables
from shopvalue.sources.tables import Shop


def spelling_standardisation(spark: SparkSession, base_dir: str, table_root: str | None = None) -> DataFrame:
    """Give every country and product one spelling in ``customers`` and ``order_items``.

    Returns each distinct stored spelling with its standard and its number of rows, unchanged
    ones included. On the tables that it wrote, the job changes nothing.
    """
    shop = Shop(spark, base_dir)
    fields = {"country": ("customers", shop.customers), "product_name": ("order_items", shop.order_items)}
    spellings, tables = [], {}
    for field, (name, table) in fields.items():
        found = materialize(upkeep.standard_spellings(table, field))
        tables[name] = upkeep.respelled(table, field, found)
        spellings.append(found.select(F.lit(field).alias("field"), "stored", "standard", "rows"))
    publish_tables(tables, table_root or published_path(spark, "standard_spellings", base_dir))
    return spellings[0].union(spellings[1])


def removed_customer_erasure(spark: SparkSession, base_dir: str, table_root: str | None = None) -> DataFrame:
    """Erase customers that are no longer in ``customers`` from all other tables.

    Their invoices stay as guest sales, so revenue doesn't change; their tags and scores go.
    Returns one row per removed customer with what was found of it. On the tables that it
    wrote, the job finds nobody.
    """
    shop = Shop(spark, base_dir)
    removed = materialize(upkeep.removed_customers(shop.customers, shop.invoices, shop.tag_assignments, shop.rfm_segments))
    tables = {
        "invoices": upkeep.anonymous_invoices(shop.invoices, removed),
        "tag_assignments": shop.tag_assignments.join(removed, "customer_id", "left_anti").select(*shop.tag_assignments.columns),
        "rfm_segments": shop.rfm_segments.join(removed, "customer_id", "left_anti").select(*shop.rfm_segments.columns),
    }
    publish_tables(tables, table_root or published_path(spark, "without_removed_customers", base_dir))
    return removed


REMOVED_CUSTOMER_ERASURE_SQL = """
WITH known AS (
  SELECT customer_id FROM invoices UNION SELECT customer_id FROM tag_assignments UNION SELECT customer_id FROM rfm_segments
)
SELECT customer_id, (SELECT count(*) FROM invoices i WHERE i.customer_id = k.customer_id) AS invoices,
       (SELECT count(*) FROM tag_assignments t WHERE t.customer_id = k.customer_id) AS tag_assignments,
       EXISTS (SELECT 1 FROM rfm_segments s WHERE s.customer_id = k.customer_id) AS scored
FROM known k WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers)
"""
