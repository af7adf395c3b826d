"""Jobs on revenue and prices over time, and on goods that came back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopvalue.operators.lines import buyer_invoice_totals, invoice_spend
from shopvalue.operators.returns import invoice_units, match_returns, refund_risk
from shopvalue.plans.scoring import RFM_BATCH_RUN_SQL, scored_customers
from shopvalue.plans.sql_parts import CLEAN_LINES_CTE
from shopvalue.session import materialize
from shopvalue.sources.rates import rates_as_of
from shopvalue.sources.tables import Shop


def month_of(date: str) -> Column:
    """The first day of a time's calendar month."""
    return F.trunc(F.col(date).cast("date"), "month")


def sale_date_euro_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per calendar month in pounds, and in euros at the rate known at each sale.

    Lines are summed per invoice and then per moment of sale, before each moment finds its
    rate. Guests, unknown customers, credit notes and repeated lines count. Columns: month,
    revenue_gbp (null without any amount), revenue_eur.
    """
    shop = Shop(spark, base_dir)
    sales = shop.invoices.select("invoice_no", "invoice_date").join(invoice_spend(shop.order_items), "invoice_no", "left")
    moments = sales.groupBy("invoice_date").agg(F.sum("amount").alias("amount"))
    rated = rates_as_of(moments, "invoice_date", shop.rate_documents)
    per_rate = rated.groupBy(month_of("invoice_date").alias("month"), "rate").agg(F.sum("amount").alias("amount"))
    return per_rate.groupBy("month").agg(
        F.sum("amount").cast("decimal(28,2)").alias("revenue_gbp"),
        F.sum(F.col("amount").cast("double") * F.col("rate")).alias("revenue_eur"),
    )


SALE_DATE_EURO_REVENUE_SQL = """
WITH documents AS (
  SELECT doc_id, fetched_at, CASE WHEN json_valid(payload) THEN json_extract(payload, '$.rates.EUR') END AS eur
  FROM rate_documents WHERE upper(trim(base)) = 'GBP'
),
latest AS (
  SELECT fetched_at AT TIME ZONE 'UTC' AS fetched_at,
         arg_max(CASE WHEN json_type(eur) IN ('DOUBLE', 'UBIGINT') AND CAST(eur AS DOUBLE) > 0
                      THEN CAST(eur AS DOUBLE) ELSE 1.16 END, doc_id) AS rate
  FROM documents GROUP BY 1
),
rated AS (
  SELECT i.invoice_no, i.invoice_date, coalesce(d.rate, 1.16) AS rate
  FROM invoices i ASOF LEFT JOIN latest d ON i.invoice_date >= d.fetched_at
)
SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month,
       CAST(sum(line_total) AS DECIMAL(28,2)) AS revenue_gbp, sum(CAST(line_total AS DOUBLE) * rate) AS revenue_eur
FROM rated LEFT JOIN order_items USING (invoice_no) GROUP BY 1
"""


def returns_matching(spark: SparkSession, base_dir: str) -> DataFrame:
    """Match returned units to the sales that they reverse, earliest sale first."""
    shop = Shop(spark, base_dir)
    return match_returns(materialize(invoice_units(shop.invoices, shop.order_items)))


def refund_risk_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each product's share of sold units that come back, to find faulty or badly described goods."""
    shop = Shop(spark, base_dir)
    units = materialize(invoice_units(shop.invoices, shop.order_items))
    return refund_risk(units, match_returns(units))


def product_price_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each product's usual price as periods without gaps.

    The usual price of a month is that of most lines sold, ties to the highest. Lines are
    reduced to one row per product and month before months are put in order. Columns:
    product_name, valid_from, valid_to (null for the latest period), unit_price.
    """
    shop = Shop(spark, base_dir)
    priced = shop.order_items.where("product_name IS NOT NULL AND quantity > 0 AND unit_price > 0")
    priced = priced.select("invoice_no", "product_name", "unit_price").join(shop.invoices.select("invoice_no", "invoice_date"), "invoice_no")
    lines = priced.groupBy("product_name", month_of("invoice_date").alias("month"), "unit_price").agg(F.count(F.lit(1)).alias("lines"))
    usual = lines.groupBy("product_name", "month").agg(F.max_by("unit_price", F.struct("lines", "unit_price")).alias("unit_price"))
    of_product = Window.partitionBy("product_name").orderBy("month")
    changes = usual.withColumn("before", F.lag("unit_price").over(of_product)).where("before IS NULL OR before <> unit_price")
    return changes.select(
        "product_name",
        F.col("month").alias("valid_from"),
        F.date_sub(F.lead("month").over(of_product), 1).alias("valid_to"),
        "unit_price",
    )


PRODUCT_PRICE_HISTORY_SQL = """
WITH counted AS (
  SELECT product_name, CAST(date_trunc('month', invoice_date) AS DATE) AS month, unit_price, count(*) AS lines
  FROM order_items JOIN invoices USING (invoice_no)
  WHERE product_name IS NOT NULL AND quantity > 0 AND unit_price > 0 GROUP BY ALL
),
usual AS (
  SELECT * FROM counted QUALIFY row_number() OVER (PARTITION BY product_name, month ORDER BY lines DESC, unit_price DESC) = 1
),
changed AS (
  SELECT * FROM usual
  QUALIFY lag(unit_price) OVER (PARTITION BY product_name ORDER BY month) IS DISTINCT FROM unit_price
)
SELECT product_name, month AS valid_from,
       CAST(lead(month) OVER (PARTITION BY product_name ORDER BY month) - INTERVAL 1 DAY AS DATE) AS valid_to, unit_price
FROM changed
"""


def revenue_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue and buyers by month, country and segment, with every subtotal.

    A flag (all_months, all_countries, all_segments) tells a subtotal from a null country.
    Clean lines are summed per buyer and month first. A buyer has one country and one segment,
    so counting rows of buyers counts each once; only over months must its rows be merged.
    """
    shop = Shop(spark, base_dir)
    segments = scored_customers(shop).select("customer_id", "segment")
    invoices = buyer_invoice_totals(shop.invoices, shop.order_items)
    monthly = invoices.groupBy("customer_id", month_of("invoice_date").alias("month")).agg(F.sum("amount").alias("amount"))
    monthly = materialize(monthly.join(segments, "customer_id").join(shop.customers, "customer_id"))
    overall = monthly.groupBy("customer_id", "country", "segment").agg(F.sum("amount").alias("amount"))
    overall = overall.withColumn("month", F.lit(None).cast("date"))

    def broken_down(buyers: DataFrame, all_months: bool) -> DataFrame:
        fixed = [] if all_months else ["month"]
        sets = [[*fixed, *more] for more in ([], ["country"], ["segment"], ["country", "segment"])]
        return buyers.groupingSets(sets, *fixed, "country", "segment").agg(
            F.lit(all_months).alias("all_months"),
            (F.grouping("country") == 1).alias("all_countries"),
            (F.grouping("segment") == 1).alias("all_segments"),
            F.sum("amount").cast("decimal(28,2)").alias("revenue"),
            F.count(F.lit(1)).alias("buyers"),
        )

    columns = ["month", "country", "segment", "all_months", "all_countries", "all_segments", "revenue", "buyers"]
    total = broken_down(overall, True).withColumn("month", F.lit(None).cast("date")).select(*columns)
    return broken_down(monthly, False).select(*columns).union(total.where("buyers > 0"))


REVENUE_CUBE_SQL = f"""
WITH {CLEAN_LINES_CTE},
scored AS ({RFM_BATCH_RUN_SQL}),
lines AS (
  SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month, country, segment, line_total, customer_id
  FROM clean JOIN scored USING (customer_id) JOIN customers USING (customer_id)
)
SELECT month, country, segment, grouping(month) = 1 AS all_months, grouping(country) = 1 AS all_countries,
       grouping(segment) = 1 AS all_segments, CAST(sum(line_total) AS DECIMAL(28,2)) AS revenue,
       count(DISTINCT customer_id) AS buyers
FROM lines GROUP BY CUBE (month, country, segment) HAVING count(*) > 0
"""
