"""Which sales do returned goods reverse?

Returns of one buyer and product reverse its earliest sales first. Put end to end in order of
time, the units sold form a line, and so do the units reversed: both lines start at the same
unit. A return covers the next stretch of the line, as far as units had been sold by then; what
it has beyond that finds no sale and is lost to later returns too. So the stretches follow from
running totals alone, and cutting the line at the ends of all sales and stretches gives the
matches, one row each, without comparing returns with sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OWNER = ["customer_id", "product_name"]


def invoice_units(invoices: DataFrame, order_items: DataFrame) -> DataFrame:
    """Units sold and returned per invoice and product, both as positive numbers.

    Columns: invoice_no, product_name, customer_id, invoice_date, sold, returned.
    """
    quantity = F.col("quantity").cast("long")
    units = order_items.groupBy("invoice_no", "product_name").agg(
        F.coalesce(F.sum(F.when(quantity > 0, quantity)), F.lit(0)).alias("sold"),
        F.coalesce(F.sum(F.when(quantity < 0, -quantity)), F.lit(0)).alias("returned"),
    )
    heads = invoices.select("invoice_no", "customer_id", "invoice_date")
    return units.where("sold > 0 OR returned > 0").join(heads, "invoice_no")


def match_returns(units: DataFrame) -> DataFrame:
    """(return_invoice_no, customer_id, product_name, sale_invoice_no, quantity).

    ``units`` is the result of :func:`invoice_units`, and read several times. One row per return,
    product and sale that it reverses; units without a sale have a null sale_invoice_no, as do
    all returns without a buyer or product.
    """
    returned = units.where("returned > 0")
    # Most goods are never returned; only the histories of those that are matter.
    owners = returned.select(*OWNER).distinct()
    history = units.join(owners, OWNER, "left_semi")
    in_turn = Window.partitionBy(*OWNER).orderBy("invoice_date", "invoice_no").rowsBetween(Window.unboundedPreceding, 0)
    by_then = Window.partitionBy(*OWNER).orderBy("invoice_date").rangeBetween(Window.unboundedPreceding, 0)
    totals = history.select(
        "*",
        F.sum("sold").over(in_turn).alias("sale_end"),
        F.sum("sold").over(by_then).alias("sold_by_then"),
        F.sum("returned").over(in_turn).alias("all_returned"),
    )
    # Units lost so far: the most by which returns ever were ahead of sales.
    ahead = F.max(F.col("all_returned") - F.col("sold_by_then")).over(in_turn)
    reversed_ = totals.withColumn("return_end", F.col("all_returned") - F.greatest(ahead, F.lit(0)))
    previous = F.lag("return_end", 1, 0).over(Window.partitionBy(*OWNER).orderBy("invoice_date", "invoice_no"))
    stretches = reversed_.withColumn("matched", F.col("return_end") - previous)

    sale = F.struct(F.col("sale_end").alias("at"), F.col("invoice_no").alias("sale"), F.lit(None).cast("string").alias("return"))
    back = F.struct(F.col("return_end").alias("at"), F.lit(None).cast("string").alias("sale"), F.col("invoice_no").alias("return"))
    ends = F.array_compact(F.array(F.when(F.col("sold") > 0, sale), F.when(F.col("matched") > 0, back)))
    cuts = stretches.select(*OWNER, F.inline(ends)).groupBy(*OWNER, "at").agg(F.max("sale").alias("sale"), F.max("return").alias("return"))
    # A cut ends a piece that belongs to the sale and the return which end there or next.
    line = Window.partitionBy(*OWNER).orderBy("at")
    onwards = Window.partitionBy(*OWNER).orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, 0)
    pieces = cuts.select(
        F.last("return", ignorenulls=True).over(onwards).alias("return_invoice_no"),
        *OWNER,
        F.last("sale", ignorenulls=True).over(onwards).alias("sale_invoice_no"),
        (F.col("at") - F.lag("at", 1, 0).over(line)).alias("quantity"),
    ).where(F.col("return_invoice_no").isNotNull())

    def unmatched(rows: DataFrame, quantity: str) -> DataFrame:
        return rows.select(
            F.col("invoice_no").alias("return_invoice_no"), *OWNER, F.lit(None).cast("string").alias("sale_invoice_no"), F.expr(quantity).alias("quantity")
        )

    lost = unmatched(stretches.where("returned > matched"), "returned - matched")
    nobodys = unmatched(returned.where("customer_id IS NULL OR product_name IS NULL"), "returned")
    return pieces.union(lost).union(nobodys)


def refund_risk(units: DataFrame, matches: DataFrame) -> DataFrame:
    """How much of each product comes back, and how soon.

    Takes the results of :func:`invoice_units` and :func:`match_returns`. Columns:
    product_name, sold, came_back (units that reverse a sale), unmatched (returned units
    without a known sale), share (came_back of sold) and median_days from sale to return,
    null where nothing came back. Products never sold and lines without a product are left out.
    """
    dates = units.select("invoice_no", "invoice_date").distinct()
    returned, sold = (dates.select(F.col("invoice_no").alias(f"{k}_invoice_no"), F.col("invoice_date").alias(k)) for k in ("return", "sale"))
    found = matches.where("sale_invoice_no IS NOT NULL").join(returned, "return_invoice_no").join(sold, "sale_invoice_no")
    days = F.date_diff(F.col("return").cast("date"), F.col("sale").cast("date"))
    back = found.groupBy("product_name").agg(
        F.sum("quantity").alias("came_back"), F.percentile(days, F.lit(0.5), F.col("quantity")).alias("median_days")
    )
    products = units.where("product_name IS NOT NULL").groupBy("product_name").agg(F.sum("sold").alias("sold"), F.sum("returned").alias("returned"))
    came_back = F.coalesce("came_back", F.lit(0))
    return products.where("sold > 0").join(back, "product_name", "left").select(
        "product_name",
        "sold",
        came_back.alias("came_back"),
        (F.col("returned") - came_back).alias("unmatched"),
        (came_back / F.col("sold")).alias("share"),
        "median_days",
    )
