"""Report jobs of the SQL script: customer, country and product reports and the RFM view.

Each job reads the shop tables from ``base_dir`` and returns its report. The SQL
constants beside them state the same reports directly over the base tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopvalue.operators import reports as rep
from shopvalue.operators.lines import customer_spend, one_line_per_invoice
from shopvalue.operators import view as rfm_view
from shopvalue.session import materialize, published_path
from shopvalue.sources.results import stored_segments
from shopvalue.sources.store import publish, read_published
from shopvalue.sources.tables import Shop

SPEND_JOIN = """
spend AS (
  SELECT c.customer_id, c.country, i.invoice_no, l.line_total
  FROM customers c
  LEFT JOIN invoices i ON i.customer_id = c.customer_id
  LEFT JOIN order_items l ON l.invoice_no = i.invoice_no
),
per_customer AS (
  SELECT customer_id, country, CAST(sum(line_total) AS DECIMAL(28,2)) AS total_spent,
         count(DISTINCT invoice_no) AS num_orders
  FROM spend GROUP BY customer_id, country
)"""

INVOICE_MEAN = """
per_invoice AS (SELECT invoice_no, sum(line_total) AS amount FROM order_items GROUP BY invoice_no),
threshold AS (SELECT avg(amount) AS t FROM per_invoice WHERE amount IS NOT NULL)"""

BUYER_SPEND = """
buyers AS (
  SELECT i.customer_id, CAST(sum(l.line_total) AS DECIMAL(28,2)) AS total
  FROM invoices i LEFT JOIN order_items l ON l.invoice_no = i.invoice_no
  GROUP BY i.customer_id
)"""


def top_customers(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ten customers who spent the most, with country, spend and invoice count."""
    shop = Shop(spark, base_dir)
    return rep.top_customers(shop.customers, shop.invoices, shop.order_items, k)


TOP_CUSTOMERS_SQL = f"""
WITH {SPEND_JOIN}
SELECT customer_id, country, total_spent, num_orders FROM per_customer
ORDER BY total_spent DESC NULLS LAST, customer_id ASC LIMIT 10
"""


def ranked_customers(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The top ten spenders with their rank."""
    shop = Shop(spark, base_dir)
    return rep.ranked_customers(shop.customers, shop.invoices, shop.order_items, k)


RANKED_CUSTOMERS_SQL = f"""
WITH {SPEND_JOIN},
ranked AS (
  SELECT *, CAST(row_number() OVER (ORDER BY total_spent DESC NULLS LAST, customer_id ASC) AS INTEGER) AS rank
  FROM per_customer
)
SELECT customer_id, country, total_spent, num_orders, rank FROM ranked WHERE rank <= 10
"""


def country_revenue(
    spark: SparkSession, base_dir: str, min_customers: int = 2, min_revenue: float = 100
) -> DataFrame:
    """Revenue and customers per country, at least two customers and revenue above 100."""
    shop = Shop(spark, base_dir)
    return rep.country_revenue(shop.customers, shop.invoices, shop.order_items, min_customers, min_revenue)


COUNTRY_REVENUE_SQL = f"""
WITH {SPEND_JOIN}
SELECT country, count(DISTINCT customer_id) AS num_customers, CAST(sum(total_spent) AS DECIMAL(28,2)) AS total_revenue
FROM per_customer GROUP BY country
HAVING count(DISTINCT customer_id) >= 2 AND sum(total_spent) > 100
ORDER BY total_revenue DESC
"""


def country_customer_counts(spark: SparkSession, base_dir: str, min_customers: int = 2) -> DataFrame:
    """Customers per country as stored, countries with at least two, most first."""
    return rep.country_customer_counts(Shop(spark, base_dir).customers, min_customers)


COUNTRY_CUSTOMER_COUNTS_SQL = """
SELECT country, count(DISTINCT customer_id) AS num_customers FROM customers
GROUP BY country HAVING count(DISTINCT customer_id) >= 2 ORDER BY num_customers DESC
"""

LINES_SINCE = """
lines AS (
  SELECT l.* FROM order_items l
  JOIN invoices i ON l.invoice_no = i.invoice_no
  JOIN customers c ON c.customer_id = i.customer_id
  WHERE i.invoice_date >= TIMESTAMP '2011-01-01 00:00:00'
)"""


def top_products(
    spark: SparkSession, base_dir: str, since: str = "2011-01-01", min_lines: int = 2, k: int = 5
) -> DataFrame:
    """The five products sold on the most lines since 1 January 2011."""
    shop = Shop(spark, base_dir)
    return rep.top_products(shop.customers, shop.invoices, shop.order_items, since, min_lines, k)


TOP_PRODUCTS_SQL = f"""
WITH {LINES_SINCE}
SELECT product_name, count(product_name) AS times_sold, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(unit_price) AS DOUBLE) / count(unit_price) AS avg_price
FROM lines GROUP BY product_name HAVING count(product_name) >= 2
ORDER BY times_sold DESC, product_name ASC LIMIT 5
"""


def product_line_counts(spark: SparkSession, base_dir: str, since: str = "2011-01-01", k: int = 5) -> DataFrame:
    """Lines per product since 1 January 2011, the first five names in code-point order."""
    shop = Shop(spark, base_dir)
    return rep.product_line_counts(shop.customers, shop.invoices, shop.order_items, since, k)


PRODUCT_LINE_COUNTS_SQL = f"""
WITH {LINES_SINCE}
SELECT product_name, count(*) AS times_sold FROM lines GROUP BY product_name
ORDER BY product_name ASC NULLS FIRST LIMIT 5
"""


def above_average_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers whose total spend exceeds the mean invoice total, largest first."""
    shop = Shop(spark, base_dir)
    return rep.above_average_customers(shop.customers, shop.invoices, shop.order_items)


ABOVE_AVERAGE_CUSTOMERS_SQL = f"""
WITH {SPEND_JOIN},
{INVOICE_MEAN}
SELECT customer_id, country, total_spent FROM per_customer
WHERE total_spent > (SELECT t FROM threshold) ORDER BY total_spent DESC
"""


def above_average_buyers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buyer ids, guests included, whose invoice spend exceeds the mean invoice total."""
    shop = Shop(spark, base_dir)
    return rep.above_average_buyers(shop.invoices, shop.order_items)


ABOVE_AVERAGE_BUYERS_SQL = f"""
WITH {BUYER_SPEND},
{INVOICE_MEAN}
SELECT customer_id, total FROM buyers WHERE total > (SELECT t FROM threshold)
"""


def customers_over_spend(spark: SparkSession, base_dir: str, threshold: float = 100) -> DataFrame:
    """Buyer ids whose invoice spend is strictly above ``threshold``, largest first."""
    shop = Shop(spark, base_dir)
    return rep.customers_over_spend(shop.invoices, shop.order_items, threshold)


CUSTOMERS_OVER_SPEND_SQL = f"""
WITH {BUYER_SPEND}
SELECT customer_id, total FROM buyers WHERE total > 100 ORDER BY total DESC
"""


def customer_rfm_view(spark: SparkSession, base_dir: str, as_of: str = "2011-12-31") -> DataFrame:
    """Per customer: last order, calendar days to 31 December 2011, invoices, spend."""
    shop = Shop(spark, base_dir)
    return rfm_view.customer_rfm_view(shop.customers, shop.invoices, shop.order_items, as_of)


CUSTOMER_RFM_VIEW_SQL = """
WITH per_customer AS (
  SELECT c.customer_id, c.country, max(i.invoice_date) AS last_order_date,
         count(DISTINCT i.invoice_no) AS frequency, CAST(sum(l.line_total) AS DECIMAL(28,2)) AS monetary_value
  FROM customers c
  LEFT JOIN invoices i ON i.customer_id = c.customer_id
  LEFT JOIN order_items l ON l.invoice_no = i.invoice_no
  GROUP BY c.customer_id, c.country
)
SELECT customer_id, country, last_order_date,
       CAST(date_diff('day', CAST(last_order_date AS DATE), DATE '2011-12-31') AS INTEGER) AS recency_days,
       frequency, monetary_value,
       CASE WHEN frequency > 0 AND monetary_value IS NOT NULL THEN
         CAST(sign(monetary_value) * ((abs(CAST(monetary_value * 100 AS HUGEINT)) * 2 + frequency)
              // (2 * frequency)) AS DECIMAL(38,0)) / 100 END AS avg_order_value
FROM per_customer
"""


def threshold_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fixed-band three-digit integer code of every customer of the RFM view."""
    shop = Shop(spark, base_dir)
    view = rfm_view.customer_rfm_view(shop.customers, shop.invoices, shop.order_items)
    return rfm_view.threshold_scores(view)


THRESHOLD_SCORES_SQL = f"""
WITH v AS ({CUSTOMER_RFM_VIEW_SQL})
SELECT customer_id, recency_days, frequency, monetary_value,
  CAST(100 * CASE WHEN recency_days <= 30 THEN 5 WHEN recency_days <= 60 THEN 4 WHEN recency_days <= 90 THEN 3
                  WHEN recency_days <= 120 THEN 2 ELSE 1 END
     + 10 * CASE WHEN frequency >= 5 THEN 5 WHEN frequency >= 4 THEN 4 WHEN frequency >= 3 THEN 3
                 WHEN frequency >= 2 THEN 2 ELSE 1 END
     + CASE WHEN round(monetary_value, 2) >= 150 THEN 5 WHEN round(monetary_value, 2) >= 100 THEN 4
            WHEN round(monetary_value, 2) >= 50 THEN 3 WHEN round(monetary_value, 2) >= 20 THEN 2 ELSE 1 END
  AS INTEGER) AS rfm_score
FROM v
"""


def refresh_recency_scores(spark: SparkSession, base_dir: str, table_root: str | None = None) -> DataFrame:
    """Reset the stored recency score of every scored customer in the view to its band.

    ``table_root`` names the stored table, which is read and replaced there; before its
    first version, and without a name, the one of ``base_dir`` counts. Returns the
    refreshed table.
    """
    shop = Shop(spark, base_dir)
    view = rfm_view.customer_rfm_view(shop.customers, shop.invoices, shop.order_items)
    refreshed = materialize(rfm_view.refresh_recency_scores(stored_segments(shop.rfm_segments, table_root), view))
    publish(refreshed, table_root or published_path(spark, "rfm_segments_refreshed", base_dir))
    return refreshed


REFRESH_RECENCY_SCORES_SQL = f"""
WITH v AS ({CUSTOMER_RFM_VIEW_SQL})
SELECT s.customer_id, s.recency, s.frequency, s.monetary,
  CASE WHEN s.customer_id IN (SELECT customer_id FROM v) THEN
    CASE WHEN v.recency_days <= 30 THEN 5 WHEN v.recency_days <= 60 THEN 4 WHEN v.recency_days <= 90 THEN 3
         WHEN v.recency_days <= 120 THEN 2 ELSE 1 END
  ELSE s.r_score END AS r_score,
  s.f_score, s.m_score, s.rfm_score, s.segment, s.created_at
FROM rfm_segments s LEFT JOIN v ON v.customer_id = s.customer_id
"""


def advanced_report_script(
    spark: SparkSession, base_dir: str, table_root: str | None = None, report_root: str | None = None
) -> DataFrame:
    """Run and publish five reports, the view, fixed-band scores and the refreshed scores.

    Lines are summed per invoice once; the per-customer spend and the RFM view that follow
    from it feed every report that reads them. Each report is a published table ``<report_root>/<name>``; the
    refreshed scored customers replace the table at ``table_root``, as in
    ``refresh_recency_scores``. Returns one row per step with the number of rows it published.
    """
    shop = Shop(spark, base_dir)
    c, i, items = shop.customers, shop.invoices, shop.order_items
    merged = materialize(one_line_per_invoice(items))
    spend = materialize(customer_spend(c, i, merged))
    view = materialize(rfm_view.customer_rfm_view(c, i, merged))
    rfm_view.register_rfm_sql(spark, view)
    reports = {
        "top_customers": rep.top_spenders(spend),
        "country_revenue": rep.revenue_by_country(spend),
        "top_products": rep.top_products(c, i, items),
        "above_average_customers": rep.spenders_above_mean_invoice(spend, merged),
        "ranked_customers": rep.rank_spenders(spend),
        "customer_rfm_view": view,
        "threshold_scores": rfm_view.threshold_scores(view),
        "refresh_recency_scores": materialize(
            rfm_view.refresh_recency_scores(stored_segments(shop.rfm_segments, table_root), view)
        ),
    }
    home = report_root or published_path(spark, "reports", base_dir)
    roots = {name: f"{home}/{name}" for name in reports}
    roots["refresh_recency_scores"] = table_root or published_path(spark, "rfm_segments_refreshed", base_dir)
    counts = []
    for name, report in reports.items():
        version = publish(report, roots[name])
        written = read_published(spark, roots[name], schema=report.schema, version=version)
        counts.append(written.agg(F.lit(name).alias("step"), F.count(F.lit(1)).alias("rows")))
    return reduce(DataFrame.unionByName, counts)
