"""Order lines and the spend join.

Two ways of relating customers to what they bought are used throughout:

* **clean order lines** - lines of invoices whose buyer is a known customer, with
  none of the six loaded fields null. Quantile scoring reads only these.
* **the spend join** - every customer with its invoices and their lines, keeping
  customers without invoices and invoices without lines (left joins). Reports and
  the fixed-band view read this.

For per-customer results the lines are first reduced to one row per invoice, so the
large line table is shuffled once, after map-side partial aggregation, and the
customer-level aggregation (where a few wholesale buyers hold many invoices) also
combines partially before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopvalue.operators.ranking import GROUPS_SENT
from shopvalue.session import materialize

LINE_MEASURES = ["quantity", "unit_price", "line_total"]
CLEAN_LINE_COLUMNS = ["invoice_no", "customer_id", "invoice_date", *LINE_MEASURES]


def known_invoices(invoices: DataFrame, customers: DataFrame) -> DataFrame:
    """Invoices whose ``customer_id`` is not null and names a customer row."""
    ids = customers.select("customer_id")
    return invoices.where(F.col("customer_id").isNotNull()).join(ids, "customer_id", "left_semi")


def order_lines(customers: DataFrame, invoices: DataFrame, order_items: DataFrame) -> DataFrame:
    """Lines of invoices whose buyer is a known customer, nulls still in place.

    Columns: invoice_no, customer_id, invoice_date, quantity, unit_price, line_total.
    """
    heads = known_invoices(invoices.select("invoice_no", "customer_id", "invoice_date"), customers)
    return order_items.select("invoice_no", *LINE_MEASURES).join(heads, "invoice_no").select(*CLEAN_LINE_COLUMNS)


def clean_lines(lines: DataFrame) -> DataFrame:
    """Drop a line when any of the six loaded columns is null; nothing else is removed."""
    return lines.dropna(how="any", subset=CLEAN_LINE_COLUMNS)


def clean_order_lines(customers: DataFrame, invoices: DataFrame, order_items: DataFrame) -> DataFrame:
    """Lines of known customers with all six loaded fields present.

    Repeats, credit notes, negative quantities and zero or negative prices all stay;
    only nulls are removed. Columns: invoice_no, customer_id, invoice_date, quantity,
    unit_price, line_total (as stored). The null tests run before the join, where
    they are pushed into the scans.
    """
    heads = invoices.where(F.col("invoice_date").isNotNull())
    lines = order_items.dropna(how="any", subset=LINE_MEASURES)
    return clean_lines(order_lines(customers, heads, lines))


def coded_products(order_items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lines with a short ``product`` in place of product_name, and the names (product, product_name).

    Shuffled lines consist mostly of names, of which a shop has few. Every task may hold the list
    of up to ``GROUPS_SENT`` names; with more of them the names themselves stay as ``product``.
    A null name stays null.
    """
    names = order_items.select("product_name").where("product_name IS NOT NULL").distinct()
    names = materialize(names.select(F.monotonically_increasing_id().alias("product"), "product_name"))
    if names.count() > GROUPS_SENT:
        return order_items.withColumnRenamed("product_name", "product"), names.select(
            F.col("product_name").alias("product"), "product_name"
        )
    return order_items.join(F.broadcast(names), "product_name", "left").drop("product_name"), names


def named_products(lines: DataFrame, names: DataFrame) -> DataFrame:
    """Lines of :func:`coded_products` with product_name in place of ``product`` again."""
    if dict(lines.dtypes)["product"] == "string":
        return lines.withColumnRenamed("product", "product_name")
    return lines.join(F.broadcast(names), "product", "left").drop("product")


def buyer_invoice_totals(invoices: DataFrame, order_items: DataFrame) -> DataFrame:
    """One row per invoice with a buyer id, a date and clean lines.

    Columns: invoice_no, customer_id, invoice_date, lines (clean line count) and
    amount (exact sum of their line_total). Whether the buyer is a known customer is
    left to the caller, who can test it after reducing to customer grain, where a
    buyer holding many invoices is a single row.
    """
    per_invoice = (
        order_items.select("invoice_no", *LINE_MEASURES)
        .dropna(how="any")
        .groupBy("invoice_no")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("line_total").alias("amount"))
    )
    heads = invoices.select("invoice_no", "customer_id", "invoice_date").where(
        F.col("customer_id").isNotNull() & F.col("invoice_date").isNotNull()
    )
    return per_invoice.join(heads, "invoice_no").select("invoice_no", "customer_id", "invoice_date", "lines", "amount")


def known_customers(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``customer_id`` names a customer row."""
    return df.join(customers.select("customer_id"), "customer_id", "left_semi")


def invoice_spend(order_items: DataFrame) -> DataFrame:
    """One row per invoice number of the lines: ``amount`` = sum of line_total, nulls ignored."""
    return order_items.groupBy("invoice_no").agg(F.sum("line_total").alias("amount"))


def one_line_per_invoice(order_items: DataFrame) -> DataFrame:
    """Lines merged to one per invoice, ``line_total`` being their sum.

    Sums over invoices or buyers come out the same, so a job that needs several of them
    aggregates the line table once.
    """
    return order_items.groupBy("invoice_no").agg(F.sum("line_total").alias("line_total"))


def customer_spend(customers: DataFrame, invoices: DataFrame, order_items: DataFrame) -> DataFrame:
    """Per customer over the spend join: country, total_spent and num_orders.

    ``total_spent`` sums line_total over the customer's invoices and their lines
    (null when there is none); ``num_orders`` counts distinct invoices, with or
    without lines. Customers without invoices are kept. Lines are reduced to one row
    per invoice before the joins, which leaves the sums unchanged.
    """
    per_invoice = invoice_spend(order_items)
    heads = invoices.select("invoice_no", "customer_id").where(F.col("customer_id").isNotNull())
    by_invoice = heads.join(per_invoice, "invoice_no", "left")
    per_customer = by_invoice.groupBy("customer_id").agg(
        F.sum("amount").alias("total_spent"),
        F.count("invoice_no").alias("num_orders"),
    )
    return (
        customers.select("customer_id", "country")
        .join(per_customer, "customer_id", "left")
        .select(
            "customer_id",
            "country",
            F.col("total_spent").cast("decimal(28,2)").alias("total_spent"),
            F.coalesce(F.col("num_orders"), F.lit(0)).cast("long").alias("num_orders"),
        )
    )


def buyer_spend(invoices: DataFrame, order_items: DataFrame) -> DataFrame:
    """Per invoice buyer id (guests as one null group): ``total`` over invoices and their lines."""
    per_invoice = invoice_spend(order_items)
    return (
        invoices.select("invoice_no", "customer_id")
        .join(per_invoice, "invoice_no", "left")
        .groupBy("customer_id")
        .agg(F.sum("amount").cast("decimal(28,2)").alias("total"))
    )


def mean_invoice_total(order_items: DataFrame) -> DataFrame:
    """One row: ``amount_sum`` and ``invoices``, whose ratio is the mean invoice total.

    The mean runs over invoice numbers of every order_items row, whatever their
    invoice or buyer, leaving out invoices whose sum is null. It is returned as a
    sum and a count so that callers compare ``total * invoices > amount_sum``
    exactly instead of against a rounded quotient.
    """
    per_invoice = invoice_spend(order_items)
    return per_invoice.agg(F.sum("amount").alias("amount_sum"), F.count("amount").alias("invoices"))


def above_mean_invoice(total: str, threshold: DataFrame) -> Column:
    """Predicate ``total > amount_sum / invoices`` as exact decimal arithmetic."""
    stats = threshold.first()
    if stats is None or not stats["invoices"]:
        return F.lit(False)
    return F.col(total) * F.lit(stats["invoices"]) > F.lit(stats["amount_sum"])
