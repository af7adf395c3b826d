"""Tag jobs: growing the tag list, the customer-tag bridge and tag-based reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopvalue.operators import tags as tag_ops
from shopvalue.operators import view as rfm_view
from shopvalue.plans.scoring import RFM_BATCH_RUN_SQL, scored_customers
from shopvalue.session import materialize, published_path
from shopvalue.sources.store import publish
from shopvalue.sources.tables import Shop

# Folding key in the reference SQL: lower case, accents stripped, sharp s as "ss".
_FOLD = "replace(strip_accents(lower(nfc_normalize({0}))), 'ß', 'ss')"


def add_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """The tag list grown by the requested names that are new ignoring case and accents."""
    shop = Shop(spark, base_dir)
    return tag_ops.add_tags(shop.tags, shop.tag_requests)


ADD_TAGS_SQL = f"""
WITH req AS (
  SELECT request_id, requested_at, tag_name, {_FOLD.format("tag_name")} AS k
  FROM tag_requests WHERE tag_name IS NOT NULL
),
fresh AS (
  SELECT * FROM req WHERE k NOT IN (SELECT {_FOLD.format("tag_name")} FROM tags)
),
firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY requested_at, request_id) AS rn FROM fresh)
  WHERE rn = 1
)
SELECT tag_id, tag_name FROM tags
UNION ALL
SELECT CAST((SELECT max(tag_id) FROM tags) + row_number() OVER (ORDER BY requested_at, request_id) AS INTEGER),
       tag_name
FROM firsts
"""


def assign_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """The customer-tag bridge: one row per valid distinct requested pair."""
    shop = Shop(spark, base_dir)
    return tag_ops.assign_tags(shop.tag_assignments, shop.customers, shop.tags)


ASSIGN_TAGS_SQL = """
SELECT DISTINCT customer_id, tag_id FROM tag_assignments
WHERE customer_id IN (SELECT customer_id FROM customers) AND tag_id IN (SELECT tag_id FROM tags)
"""


def duplicate_tag_assignments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer-tag pairs requested more than once."""
    return tag_ops.duplicate_tag_assignments(Shop(spark, base_dir).tag_assignments)


DUPLICATE_TAG_ASSIGNMENTS_SQL = """
SELECT customer_id, tag_id, count(*) AS rows FROM tag_assignments GROUP BY ALL HAVING count(*) > 1
"""


def tag_maintenance_run(spark: SparkSession, base_dir: str, publish_root: str | None = None) -> DataFrame:
    """Add requested tags, then build and publish the bridge against the grown list.

    Both the grown tag table and the bridge are published; the bridge is returned.
    Rerunning on the published output adds nothing.
    """
    shop = Shop(spark, base_dir)
    root = publish_root or published_path(spark, "tag_maintenance", base_dir)
    grown = materialize(tag_ops.add_tags(shop.tags, shop.tag_requests))
    publish(grown, f"{root}/tags")
    bridge = materialize(tag_ops.assign_tags(shop.tag_assignments, shop.customers, grown))
    publish(bridge, f"{root}/customer_tags")
    return bridge


TAG_MAINTENANCE_RUN_SQL = f"""
WITH grown AS ({ADD_TAGS_SQL})
SELECT DISTINCT customer_id, tag_id FROM tag_assignments
WHERE customer_id IN (SELECT customer_id FROM customers) AND tag_id IN (SELECT tag_id FROM grown)
"""


def tag_segment_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tagged customers per tag and stored segment."""
    shop = Shop(spark, base_dir)
    bridge = tag_ops.assign_tags(shop.tag_assignments, shop.customers, shop.tags)
    return (
        bridge.join(shop.tags, "tag_id")
        .join(shop.rfm_segments.select("customer_id", "segment"), "customer_id")
        .groupBy("tag_id", "tag_name", "segment")
        .agg(F.count_distinct("customer_id").alias("customers"))
        .select("tag_id", "tag_name", "segment", "customers")
    )


TAG_SEGMENT_MATRIX_SQL = f"""
WITH bridge AS ({ASSIGN_TAGS_SQL})
SELECT b.tag_id, t.tag_name, s.segment, count(DISTINCT b.customer_id) AS customers
FROM bridge b JOIN tags t ON t.tag_id = b.tag_id JOIN rfm_segments s ON s.customer_id = b.customer_id
GROUP BY ALL
"""


def customer_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per customer: country, valid tag names, invoices, spend and current segment."""
    shop = Shop(spark, base_dir)
    bridge = tag_ops.assign_tags(shop.tag_assignments, shop.customers, shop.tags)
    names = (
        bridge.join(shop.tags, "tag_id")
        .groupBy("customer_id")
        .agg(F.sort_array(F.collect_list(F.struct("tag_id", "tag_name"))).alias("__tags"))
        .select("customer_id", F.col("__tags.tag_name").alias("tag_names"))
    )
    view = rfm_view.customer_rfm_view(shop.customers, shop.invoices, shop.order_items).select(
        "customer_id", "country", F.col("frequency").alias("invoices"), "monetary_value"
    )
    segments = scored_customers(shop).select("customer_id", "segment")
    return (
        view.join(names, "customer_id", "left")
        .join(segments, "customer_id", "left")
        .select(
            "customer_id",
            "country",
            F.coalesce(F.col("tag_names"), F.array().cast("array<string>")).alias("tag_names"),
            "invoices",
            "monetary_value",
            "segment",
        )
    )


CUSTOMER_PROFILE_SQL = f"""
WITH bridge AS ({ASSIGN_TAGS_SQL}),
names AS (
  SELECT b.customer_id, list(t.tag_name ORDER BY t.tag_id) AS tag_names
  FROM bridge b JOIN tags t ON t.tag_id = b.tag_id GROUP BY b.customer_id
),
scored AS ({RFM_BATCH_RUN_SQL}),
v AS (
  SELECT c.customer_id, c.country, count(DISTINCT i.invoice_no) AS invoices,
         CAST(sum(l.line_total) AS DECIMAL(28,2)) AS monetary_value
  FROM customers c LEFT JOIN invoices i ON i.customer_id = c.customer_id
  LEFT JOIN order_items l ON l.invoice_no = i.invoice_no
  GROUP BY c.customer_id, c.country
)
SELECT v.customer_id, v.country, coalesce(n.tag_names, []) AS tag_names, v.invoices, v.monetary_value, s.segment
FROM v LEFT JOIN names n ON n.customer_id = v.customer_id LEFT JOIN scored s ON s.customer_id = v.customer_id
"""
