"""Will a buyer purchase again soon? Learned from what buyers did before.

The forecast for the days after a date comes from how often a buyer had purchased by then, how
long ago and since when. How much each of these tells is learned one period earlier, where the
outcome is already known on that date.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopvalue.operators.lines import LINE_MEASURES, known_customers

SIGNS = ["orders", "silence", "age"]


def purchase_invoices(customers: DataFrame, invoices: DataFrame, order_items: DataFrame) -> DataFrame:
    """(customer_id, invoice_date, purchase) per invoice of a known customer with clean lines.

    ``purchase`` tells whether a clean line has a quantity above 0.
    """
    clean = order_items.select("invoice_no", *LINE_MEASURES).dropna(how="any")
    sold = clean.groupBy("invoice_no").agg(F.max(F.col("quantity") > 0).alias("purchase"))
    heads = invoices.where("customer_id IS NOT NULL AND invoice_date IS NOT NULL").select("invoice_no", "customer_id", "invoice_date")
    return known_customers(sold.join(heads, "invoice_no"), customers).select("customer_id", "invoice_date", "purchase")


def signs(purchases: DataFrame, until: Column, days: int) -> DataFrame:
    """Per buyer with a purchase by ``until``: its signs then, and whether it bought again.

    ``again`` looks at the ``days`` after ``until``. Signs grow by 1 when orders or days double
    or so, which is how much they matter.
    """
    by_then = F.col("invoice_date") <= until
    later = ~by_then & (F.col("invoice_date") <= until + F.make_dt_interval(days=F.lit(days)))
    found = purchases.groupBy("customer_id").agg(
        F.count_if(by_then).alias("orders"),
        F.max(F.when(by_then, F.col("invoice_date"))).alias("last"),
        F.min(F.when(by_then, F.col("invoice_date"))).alias("first"),
        F.coalesce(F.max(later), F.lit(False)).alias("again"),
    )
    return found.where("orders > 0").select(
        "customer_id",
        F.log2("orders").alias("orders"),
        F.log2(F.timestamp_diff("DAY", F.col("last"), until) + 1).alias("silence"),
        F.log2(F.timestamp_diff("DAY", F.col("first"), until) + 1).alias("age"),
        "again",
    )


def learned_probability(known: DataFrame) -> Column:
    """An expression over the signs for the probability of ``again``, fitted to ``known``.

    Buyers with about equal signs are counted together first, so the fit reads a few thousand
    rows however many buyers there are, and gives the same result whatever their order. Without
    examples of both outcomes, the probability is their (smoothed) share.
    """
    rounded = [(F.round(F.col(s) * 4) / 4).alias(s) for s in SIGNS]
    cells = known.groupBy(*rounded, F.col("again").cast("double").alias("label")).agg(F.count(F.lit(1)).cast("double").alias("buyers"))
    totals = {r.label: r.buyers for r in cells.groupBy("label").agg(F.sum("buyers").alias("buyers")).collect()}
    if len(totals) < 2:
        return F.lit((totals.get(1.0, 0.0) + 1) / (sum(totals.values()) + 2))
    cells = VectorAssembler(inputCols=SIGNS, outputCol="features").transform(cells.coalesce(1).sortWithinPartitions(*SIGNS, "label"))
    model = LogisticRegression(weightCol="buyers", regParam=1e-3).fit(cells)
    total = F.lit(float(model.intercept))
    for sign, weight in zip(SIGNS, model.coefficients, strict=True):
        total += F.col(sign) * float(weight)
    return 1 / (1 + F.exp(-total))


def repurchase_probability(purchases: DataFrame, until: Column, days: int = 90) -> DataFrame:
    """(customer_id, probability, again): will each buyer purchase within ``days`` of ``until``?

    The probability depends only on purchases by ``until``; ``again`` is what then happened.
    """
    before = signs(purchases, until - F.make_dt_interval(days=F.lit(days)), days)
    return signs(purchases, until, days).select("customer_id", learned_probability(before).alias("probability"), "again")
