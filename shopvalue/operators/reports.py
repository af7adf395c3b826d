"""Customer, country and product reports over the spend join and the order lines.

Every sort that the business question leaves open gets a deterministic tie-break on
the grouping key, so that top-k cuts are stable. Top-k reports are planned by Spark
as a distributed ``TakeOrderedAndProject``: each partition keeps its best k rows and
only those are merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopvalue.operators.lines import (
    above_mean_invoice,
    buyer_spend,
    customer_spend,
    known_invoices,
    mean_invoice_total,
    one_line_per_invoice,
)
from shopvalue.session import materialize


def _lines_since(customers: DataFrame, invoices: DataFrame, order_items: DataFrame, since: str) -> DataFrame:
    """Lines of known customers' invoices dated on or after ``since`` (inner joins)."""
    heads = known_invoices(
        invoices.select("invoice_no", "customer_id", "invoice_date").where(
            F.col("invoice_date") >= F.lit(since).cast("timestamp_ntz")
        ),
        customers,
    )
    return order_items.join(heads.select("invoice_no"), "invoice_no", "left_semi")


def top_spenders(spend: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` first rows of a per-customer spend table, by total_spent (nulls last), then id."""
    return spend.orderBy(F.col("total_spent").desc_nulls_last(), F.col("customer_id").asc()).limit(k)


def rank_spenders(spend: DataFrame, k: int = 10) -> DataFrame:
    """``top_spenders`` with their ``rank`` 1..k; the window runs over the k kept rows only."""
    order = Window.orderBy(F.col("total_spent").desc_nulls_last(), F.col("customer_id").asc())
    return top_spenders(spend, k).withColumn("rank", F.row_number().over(order).cast("int"))


def revenue_by_country(spend: DataFrame, min_customers: int = 2, min_revenue: float = 100) -> DataFrame:
    """Per country of a per-customer spend table: num_customers and total_revenue, both thresholds passed."""
    per_country = spend.groupBy("country").agg(
        F.count("customer_id").alias("num_customers"),
        F.sum("total_spent").cast("decimal(28,2)").alias("total_revenue"),
    )
    return per_country.where(
        (F.col("num_customers") >= min_customers) & (F.col("total_revenue") > F.lit(min_revenue))
    ).orderBy(F.col("total_revenue").desc(), F.col("country").asc_nulls_first())


def spenders_above_mean_invoice(spend: DataFrame, order_items: DataFrame) -> DataFrame:
    """Rows of a per-customer spend table whose total exceeds the mean invoice total."""
    keep = above_mean_invoice("total_spent", mean_invoice_total(order_items))
    return (
        spend.where(keep)
        .select("customer_id", "country", "total_spent")
        .orderBy(F.col("total_spent").desc(), F.col("customer_id").asc())
    )


def top_customers(customers: DataFrame, invoices: DataFrame, order_items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest spenders: customer_id, country, total_spent, num_orders.

    Ordered by total_spent descending (nulls last), then customer_id.
    """
    return top_spenders(customer_spend(customers, invoices, order_items), k)


def ranked_customers(customers: DataFrame, invoices: DataFrame, order_items: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` customers by spend with their ``rank`` (1..k, all distinct)."""
    return rank_spenders(customer_spend(customers, invoices, order_items), k)


def country_revenue(
    customers: DataFrame,
    invoices: DataFrame,
    order_items: DataFrame,
    min_customers: int = 2,
    min_revenue: float = 100,
) -> DataFrame:
    """Per country as stored: num_customers and total_revenue, both thresholds passed.

    Keeps countries with at least ``min_customers`` customers (buyers or not) and
    revenue strictly above ``min_revenue``; a null revenue fails. Largest first.
    """
    return revenue_by_country(customer_spend(customers, invoices, order_items), min_customers, min_revenue)


def country_customer_counts(customers: DataFrame, min_customers: int = 2) -> DataFrame:
    """Customers per country as stored (null is one group), at least ``min_customers``."""
    return (
        customers.groupBy("country")
        .agg(F.count_distinct("customer_id").alias("num_customers"))
        .where(F.col("num_customers") >= min_customers)
        .orderBy(F.col("num_customers").desc(), F.col("country").asc_nulls_first())
    )


def product_sales(lines: DataFrame, product: str = "product_name") -> DataFrame:
    """Per product name (or other ``product`` column): times_sold, total_quantity and avg_price (plain mean)."""
    return lines.groupBy(product).agg(
        F.count(product).alias("times_sold"),
        F.sum("quantity").cast("long").alias("total_quantity"),
        (F.sum("unit_price").cast("double") / F.count("unit_price")).alias("avg_price"),
    )


def top_products(
    customers: DataFrame,
    invoices: DataFrame,
    order_items: DataFrame,
    since: str = "2011-01-01",
    min_lines: int = 2,
    k: int = 5,
) -> DataFrame:
    """The ``k`` products on the most lines of known customers since ``since``."""
    lines = _lines_since(customers, invoices, order_items, since)
    return (
        product_sales(lines)
        .where(F.col("times_sold") >= min_lines)
        .orderBy(F.col("times_sold").desc(), F.col("product_name").asc())
        .limit(k)
    )


def product_line_counts(
    customers: DataFrame, invoices: DataFrame, order_items: DataFrame, since: str = "2011-01-01", k: int = 5
) -> DataFrame:
    """Lines per product name since ``since``; the first ``k`` names in code-point order.

    Null names form one group and sort first.
    """
    lines = _lines_since(customers, invoices, order_items, since)
    return (
        lines.groupBy("product_name")
        .agg(F.count(F.lit(1)).alias("times_sold"))
        .orderBy(F.col("product_name").asc_nulls_first())
        .limit(k)
    )


def above_average_customers(customers: DataFrame, invoices: DataFrame, order_items: DataFrame) -> DataFrame:
    """Customers whose total spend exceeds the mean invoice total, largest first."""
    merged = materialize(one_line_per_invoice(order_items))
    return spenders_above_mean_invoice(customer_spend(customers, invoices, merged), merged)


def above_average_buyers(invoices: DataFrame, order_items: DataFrame) -> DataFrame:
    """Invoice buyer ids (guests as one null id) spending above the mean invoice total."""
    merged = materialize(one_line_per_invoice(order_items))
    spend = buyer_spend(invoices, merged)
    keep = above_mean_invoice("total", mean_invoice_total(merged))
    return spend.where(keep).orderBy(F.col("total").desc(), F.col("customer_id").asc_nulls_first())


def customers_over_spend(invoices: DataFrame, order_items: DataFrame, threshold: float = 100) -> DataFrame:
    """Invoice buyer ids whose spend is strictly above ``threshold``, largest first."""
    spend = buyer_spend(invoices, order_items)
    return spend.where(F.col("total") > F.lit(threshold)).orderBy(
        F.col("total").desc(), F.col("customer_id").asc_nulls_first()
    )
