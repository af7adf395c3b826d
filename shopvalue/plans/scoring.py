"""Quantile-scoring jobs: the batch run, its building blocks and its variants.

Each job takes a session and the folder holding the shop tables and returns the
result as a DataFrame. Jobs that publish (the batch run, the merge) also accept the
folder to publish into; without one they publish under the session's work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopvalue.functions.segments import segment_of
from shopvalue.operators import lines as lines_ops
from shopvalue.operators.binning import grouped_quantile_bin, grouped_rank_bin, ordinal_rank, quantile_bin
from shopvalue.operators.reports import product_sales
from shopvalue.operators.rfm import (
    cohort_retention,
    lapsed_buyers,
    elapsed_days,
    rfm_metrics,
    rfm_pipeline,
    score_metrics_by_group,
)
from shopvalue.plans.sql_parts import CLEAN_LINES_CTE, METRICS_CTE, RATE_CTE, SEGMENT_CASE, bin_ctes
from shopvalue.session import materialize, published_path
from shopvalue.sources.rates import exchange_rate, exchange_rate_value
from shopvalue.sources.results import results_table_rows, stored_segments, write_results, write_results_csv
from shopvalue.sources.store import publish
from shopvalue.sources.tables import Shop


def scored_customers(shop: Shop, **kwargs) -> DataFrame:
    """Quintile scores of every buyer of ``shop``, converted at the stored rate."""
    rate = exchange_rate_value(shop.rate_documents)
    return rfm_pipeline(shop.customers, shop.invoices, shop.order_items, rate, **kwargs)


# --------------------------------------------------------------------------- batch run


def rfm_batch_run(spark: SparkSession, base_dir: str, publish_root: str | None = None) -> DataFrame:
    """Score every buyer by quintiles, assign segments, publish table and CSV export.

    The rate comes from the stored rate documents (1.16 when unusable). The scored
    customers are materialised once; the results table (id as text, monetary rounded
    to cents, load time stamped) and the CSV export (header, nine columns) are then
    both replaced from that one copy. Returns the nine result columns.
    """
    shop = Shop(spark, base_dir)
    scored = materialize(scored_customers(shop))
    root = publish_root or published_path(spark, "rfm_batch_run", base_dir)
    write_results(scored, f"{root}/results_table")
    write_results_csv(scored, f"{root}/results_csv")
    return scored


RFM_BATCH_RUN_SQL = f"""
WITH {CLEAN_LINES_CTE},
{METRICS_CTE},
{RATE_CTE},
{bin_ctes("r", "metrics", "recency")},
{bin_ctes("m", "metrics", "monetary_gbp")},
f_rank AS (SELECT customer_id, row_number() OVER (ORDER BY frequency, customer_id) AS frank FROM metrics),
{bin_ctes("f", "f_rank", "frank")},
scores AS (
  SELECT x.customer_id, x.recency, x.frequency,
         CAST(x.monetary_gbp AS DOUBLE) * (SELECT rate FROM rate_pick) AS monetary,
         6 - r.bin AS r_score, 1 + f.bin AS f_score, 1 + m.bin AS m_score
  FROM metrics x
  JOIN r_bin r ON r.customer_id = x.customer_id
  JOIN f_bin f ON f.customer_id = x.customer_id
  JOIN m_bin m ON m.customer_id = x.customer_id
)
SELECT customer_id, CAST(recency AS INTEGER) AS recency, CAST(frequency AS INTEGER) AS frequency, monetary,
       CAST(r_score AS INTEGER) AS r_score, CAST(f_score AS INTEGER) AS f_score, CAST(m_score AS INTEGER) AS m_score,
       CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_score,
       {SEGMENT_CASE} AS segment
FROM scores
"""


def rfm_documented_variant(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scoring as documented: frequency in distinct invoices, recency score 1..5."""
    return scored_customers(Shop(spark, base_dir), frequency="invoices", r_top=5)


RFM_DOCUMENTED_VARIANT_SQL = (
    RFM_BATCH_RUN_SQL.replace("count(*) AS frequency", "count(DISTINCT invoice_no) AS frequency").replace(
        "6 - r.bin AS r_score", "5 - r.bin AS r_score"
    )
)


# --------------------------------------------------------------------------- building blocks


def clean_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of known customers with all six loaded fields present."""
    shop = Shop(spark, base_dir)
    return lines_ops.clean_order_lines(shop.customers, shop.invoices, shop.order_items)


CLEAN_ORDER_LINES_SQL = f"WITH {CLEAN_LINES_CTE} SELECT * FROM clean"


def rfm_metrics_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per buyer: last purchase, whole days to the snapshot, clean lines, spend in pounds."""
    shop = Shop(spark, base_dir)
    return rfm_metrics(shop.customers, shop.invoices, shop.order_items)


RFM_METRICS_SQL = f"""
WITH {CLEAN_LINES_CTE},
{METRICS_CTE}
SELECT customer_id, last_purchase, recency, frequency, monetary_gbp FROM metrics
"""


def quantile_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each buyer's spend in pounds and its value-quintile bin (merged duplicate edges)."""
    shop = Shop(spark, base_dir)
    metrics = rfm_metrics(shop.customers, shop.invoices, shop.order_items)
    return quantile_bin(metrics, "monetary_gbp", "customer_id").select("customer_id", "monetary_gbp", "bin")


QUANTILE_BINS_SQL = f"""
WITH {CLEAN_LINES_CTE},
{METRICS_CTE},
{bin_ctes("m", "metrics", "monetary_gbp")}
SELECT customer_id, CAST(v AS DECIMAL(28,2)) AS monetary_gbp, CAST(bin AS INTEGER) AS bin FROM m_bin
"""


def frequency_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every buyer's distinct position 1..n by clean-line count, ties by customer id."""
    shop = Shop(spark, base_dir)
    metrics = rfm_metrics(shop.customers, shop.invoices, shop.order_items)
    return ordinal_rank(metrics.select("customer_id", "frequency"), "frequency", "customer_id", "rank")


FREQUENCY_RANK_SQL = f"""
WITH {CLEAN_LINES_CTE},
{METRICS_CTE}
SELECT customer_id, frequency, row_number() OVER (ORDER BY frequency, customer_id) AS rank FROM metrics
"""


def exchange_rate_pick(spark: SparkSession, base_dir: str) -> DataFrame:
    """The GBP to EUR rate of the latest GBP rate document, 1.16 when it is unusable."""
    return exchange_rate(Shop(spark, base_dir).rate_documents)


EXCHANGE_RATE_PICK_SQL = f"WITH {RATE_CTE} SELECT rate FROM rate_pick"


# --------------------------------------------------------------------------- variants


def country_rfm_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quintile scores computed against the other buyers of the same country.

    Edges and frequency ranks are per country as stored (null is one group); the
    snapshot stays global. All countries are ranked in one distributed order, so
    the dominant market does not end up in one task.
    """
    shop = Shop(spark, base_dir)
    rate = exchange_rate_value(shop.rate_documents)
    metrics = rfm_metrics(shop.customers, shop.invoices, shop.order_items)
    with_country = materialize(metrics.join(shop.customers.select("customer_id", "country"), "customer_id"))
    scored = score_metrics_by_group(with_country, ["country"], rate)
    return scored.select(
        "customer_id", "country", "recency", "frequency", "monetary", "r_score", "f_score", "m_score", "segment"
    )


COUNTRY_RFM_SCORING_SQL = f"""
WITH {CLEAN_LINES_CTE},
{METRICS_CTE},
{RATE_CTE},
metrics_c AS (SELECT x.*, c.country FROM metrics x JOIN customers c ON c.customer_id = x.customer_id),
{bin_ctes("r", "metrics_c", "recency", group="country")},
{bin_ctes("m", "metrics_c", "monetary_gbp", group="country")},
f_rank AS (SELECT country, customer_id,
                  row_number() OVER (PARTITION BY country ORDER BY frequency, customer_id) AS frank
           FROM metrics_c),
{bin_ctes("f", "f_rank", "frank", group="country")},
scores AS (
  SELECT x.customer_id, x.country, x.recency, x.frequency,
         CAST(x.monetary_gbp AS DOUBLE) * (SELECT rate FROM rate_pick) AS monetary,
         6 - r.bin AS r_score, 1 + f.bin AS f_score, 1 + m.bin AS m_score
  FROM metrics_c x
  JOIN r_bin r ON r.customer_id = x.customer_id
  JOIN f_bin f ON f.customer_id = x.customer_id
  JOIN m_bin m ON m.customer_id = x.customer_id
)
SELECT customer_id, country, CAST(recency AS INTEGER) AS recency, CAST(frequency AS INTEGER) AS frequency,
       monetary, CAST(r_score AS INTEGER) AS r_score, CAST(f_score AS INTEGER) AS f_score,
       CAST(m_score AS INTEGER) AS m_score, {SEGMENT_CASE} AS segment
FROM scores
"""


def month_ends(spark: SparkSession, first: str, last: str) -> DataFrame:
    """One row per month end from ``first`` to ``last`` (column ``month_end``)."""
    return spark.range(1).select(
        F.explode(
            F.sequence(
                F.to_date(F.lit(first)), F.to_date(F.lit(last)), F.expr("INTERVAL 1 MONTH")
            )
        ).alias("m")
    ).select(F.last_day("m").alias("month_end"))


def month_end_customer_segments(
    spark: SparkSession, base_dir: str, first: str = "2010-01-31", last: str = "2011-12-31"
) -> DataFrame:
    """Every buyer's segment at every month end, replaying the quintile scoring.

    Clean invoice totals are reduced to one row per customer and month; each customer
    then gets one row per month end from its first purchase on, with running measures
    from a window over that customer's months only. Every month end is a group of the
    grouped quintile scoring (its own snapshot, edges and ranks). Columns: month_end,
    customer_id, segment and month_revenue (the customer's clean spend in pounds in
    the month ending there, 0 when it bought nothing that month).
    """
    shop = Shop(spark, base_dir)
    totals = lines_ops.buyer_invoice_totals(shop.invoices, shop.order_items)
    ends = month_ends(spark, first, last)
    final = F.to_date(F.lit(last))
    monthly = (
        totals.withColumn("month_end", F.last_day(F.to_date("invoice_date")))
        .where(F.col("month_end") <= final)
        .groupBy("customer_id", "month_end")
        .agg(
            F.max("invoice_date").alias("last_purchase"),
            F.sum("lines").alias("lines"),
            F.sum("amount").alias("amount"),
        )
    )
    monthly = lines_ops.known_customers(monthly, shop.customers)
    spans = monthly.groupBy("customer_id").agg(F.min("month_end").alias("first_month"))
    dense = spans.select(
        "customer_id",
        F.explode(F.sequence(F.col("first_month"), final, F.expr("INTERVAL 1 MONTH"))).alias("m"),
    ).select("customer_id", F.last_day("m").alias("month_end"))
    history = Window.partitionBy("customer_id").orderBy("month_end").rowsBetween(Window.unboundedPreceding, 0)
    running = (
        dense.join(monthly, ["customer_id", "month_end"], "left")
        .select(
            "customer_id",
            "month_end",
            F.max("last_purchase").over(history).alias("last_purchase"),
            F.sum(F.coalesce("lines", F.lit(0))).over(history).cast("long").alias("frequency"),
            F.coalesce(F.col("amount"), F.lit(0)).cast("decimal(28,2)").alias("month_revenue"),
        )
        .join(ends.select("month_end"), "month_end", "left_semi")
    )
    running = materialize(running)
    snapshots = running.groupBy("month_end").agg(F.max("last_purchase").alias("snapshot"))
    measured = running.join(F.broadcast(snapshots), "month_end").withColumn(
        "recency", elapsed_days(F.col("last_purchase"), F.col("snapshot"))
    )
    binned = materialize(grouped_quantile_bin(measured, ["month_end"], "recency", "customer_id", "r_bin"))
    ranked = grouped_rank_bin(binned, ["month_end"], ["frequency", "customer_id"], "f_rank", "f_bin")
    segment = segment_of(F.lit(6) - F.col("r_bin"), F.col("f_bin") + 1)
    return ranked.select("month_end", "customer_id", segment.alias("segment"), "month_revenue")


def month_end_segment_series(
    spark: SparkSession, base_dir: str, first: str = "2010-01-31", last: str = "2011-12-31"
) -> DataFrame:
    """Customers per segment at every month end, replaying the quintile scoring."""
    segments = month_end_customer_segments(spark, base_dir, first, last)
    return segments.groupBy("month_end", "segment").agg(F.count(F.lit(1)).alias("customers"))


def segment_revenue_trend(
    spark: SparkSession, base_dir: str, first: str = "2010-01-31", last: str = "2011-12-31"
) -> DataFrame:
    """Spend per month and segment, each buyer counted in its segment at that month end.

    Shows whether the revenue brought by each segment grows or shrinks over time.
    Columns: month_end, segment, customers, revenue (clean spend in pounds in the
    month) and revenue_share (percent of that month's revenue; null when it is 0).
    """
    segments = month_end_customer_segments(spark, base_dir, first, last)
    per_segment = segments.groupBy("month_end", "segment").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("month_revenue").cast("decimal(28,2)").alias("revenue")
    )
    totals = per_segment.groupBy("month_end").agg(F.sum("revenue").alias("__total"))
    share = F.when(F.col("__total") != 0, F.col("revenue").cast("double") * 100.0 / F.col("__total").cast("double"))
    return per_segment.join(F.broadcast(totals), "month_end").select(
        "month_end", "segment", "customers", "revenue", share.alias("revenue_share")
    )


def segment_country_trend(
    spark: SparkSession, base_dir: str, first: str = "2010-01-31", last: str = "2011-12-31"
) -> DataFrame:
    """Customers per segment and country (as stored) at every month end.

    Follows each market's segment mix over time. Segments are those of
    ``month_end_segment_series``, so quintiles span all countries together.
    """
    segments = month_end_customer_segments(spark, base_dir, first, last)
    countries = Shop(spark, base_dir).customers.select("customer_id", "country")
    return (
        segments.join(countries, "customer_id")
        .groupBy("month_end", "country", "segment")
        .agg(F.count(F.lit(1)).alias("customers"))
    )


# The reference SQL replays the scoring with one self-contained query per month end.
def _month_end_sql(first: str = "2010-01-31", last: str = "2011-12-31") -> str:
    return f"""
WITH {CLEAN_LINES_CTE},
ends AS (
  SELECT CAST(last_day(d) AS DATE) AS month_end
  FROM range(DATE '{first[:8]}01', DATE '{last}' + INTERVAL 1 DAY, INTERVAL 1 MONTH) t(d)
),
upto AS (
  SELECT e.month_end, c.customer_id, max(c.invoice_date) AS last_purchase, count(*) AS frequency,
         sum(CASE WHEN CAST(last_day(c.invoice_date) AS DATE) = e.month_end THEN c.line_total ELSE 0 END)
           AS month_revenue
  FROM ends e JOIN clean c ON c.invoice_date < CAST(e.month_end AS TIMESTAMP) + INTERVAL 1 DAY
  GROUP BY e.month_end, c.customer_id
),
measured AS (
  SELECT u.*, CAST((epoch_us(max(last_purchase) OVER (PARTITION BY month_end)) - epoch_us(last_purchase))
                   // 86400000000 AS INTEGER) AS recency
  FROM upto u
),
{bin_ctes("r", "measured", "recency", group="month_end")},
f_rank AS (SELECT month_end, customer_id,
                  row_number() OVER (PARTITION BY month_end ORDER BY frequency, customer_id) AS frank
           FROM measured),
{bin_ctes("f", "f_rank", "frank", group="month_end")},
scores AS (
  SELECT r.month_end, r.customer_id, 6 - r.bin AS r_score, 1 + f.bin AS f_score, m.month_revenue
  FROM r_bin r JOIN f_bin f ON f.month_end = r.month_end AND f.customer_id = r.customer_id
  JOIN measured m ON m.month_end = r.month_end AND m.customer_id = r.customer_id
),
segmented AS (SELECT month_end, customer_id, {SEGMENT_CASE} AS segment, month_revenue FROM scores)
"""


MONTH_END_SEGMENT_SERIES_SQL = _month_end_sql() + """
SELECT month_end, segment, count(*) AS customers FROM segmented GROUP BY ALL
"""

SEGMENT_COUNTRY_TREND_SQL = _month_end_sql() + """
SELECT month_end, country, segment, count(*) AS customers
FROM segmented JOIN customers USING (customer_id) GROUP BY ALL
"""

SEGMENT_REVENUE_TREND_SQL = _month_end_sql() + """,
per_segment AS (
  SELECT month_end, segment, count(*) AS customers, CAST(sum(month_revenue) AS DECIMAL(28,2)) AS revenue
  FROM segmented GROUP BY ALL
)
SELECT month_end, segment, customers, revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY month_end) <> 0 THEN
         100.0 * CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY month_end) AS DOUBLE) END
       AS revenue_share
FROM per_segment
"""


def segment_country_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers and converted spend of the fresh scoring per country and segment."""
    shop = Shop(spark, base_dir)
    scored = scored_customers(shop)
    return (
        scored.join(shop.customers.select("customer_id", "country"), "customer_id")
        .groupBy("country", "segment")
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("monetary").alias("monetary"))
    )


SEGMENT_COUNTRY_MATRIX_SQL = f"""
WITH scored AS ({RFM_BATCH_RUN_SQL})
SELECT c.country, s.segment, count(*) AS customers, sum(s.monetary) AS monetary
FROM scored s JOIN customers c ON c.customer_id = s.customer_id
GROUP BY ALL
"""


def segment_migration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers moving from each stored segment to each freshly scored segment.

    Customers on one side only carry a null segment on the other side.
    """
    shop = Shop(spark, base_dir)
    current = scored_customers(shop).select("customer_id", F.col("segment").alias("current_segment"))
    previous = shop.rfm_segments.select("customer_id", F.col("segment").alias("previous_segment"))
    return (
        previous.join(current, "customer_id", "full")
        .groupBy("previous_segment", "current_segment")
        .agg(F.count(F.lit(1)).alias("customers"))
    )


SEGMENT_MIGRATION_SQL = f"""
WITH scored AS ({RFM_BATCH_RUN_SQL})
SELECT p.segment AS previous_segment, s.segment AS current_segment, count(*) AS customers
FROM rfm_segments p FULL OUTER JOIN scored s ON p.customer_id = s.customer_id
GROUP BY ALL
"""


def merge_results(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Stored scored customers with every freshly scored customer replaced.

    Fresh rows take all nine values (monetary rounded half up to cents) and the
    merge time; customers not rescored keep their stored row unchanged.
    """
    new_rows = results_table_rows(fresh).withColumn("customer_id", F.col("customer_id").cast("long"))
    kept = stored.join(fresh.select("customer_id"), "customer_id", "left_anti")
    return kept.select(*stored.columns).unionByName(new_rows.select(*stored.columns))


def results_upsert_merge(spark: SparkSession, base_dir: str, table_root: str | None = None) -> DataFrame:
    """Merge a fresh scoring run into the stored scored-customer table by customer.

    ``table_root`` names the stored table, which is read and replaced there; before its
    first version, and without a name, the one of ``base_dir`` counts. The merged table
    is published only once it is complete, so a stopped merge leaves the old table
    readable and a rerun produces the same rows (apart from created_at).
    """
    shop = Shop(spark, base_dir)
    merged = materialize(merge_results(stored_segments(shop.rfm_segments, table_root), scored_customers(shop)))
    publish(merged, table_root or published_path(spark, "rfm_segments_merged", base_dir))
    return merged


RESULTS_UPSERT_MERGE_SQL = f"""
WITH scored AS ({RFM_BATCH_RUN_SQL})
SELECT customer_id, recency, frequency, monetary, r_score, f_score, m_score, rfm_score, segment
FROM rfm_segments WHERE customer_id NOT IN (SELECT customer_id FROM scored)
UNION ALL
SELECT customer_id, recency, frequency, CAST(round(CAST(monetary AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)),
       r_score, f_score, m_score, rfm_score, segment
FROM scored
"""


def loyal_top_products(
    spark: SparkSession, base_dir: str, since: str = "2011-01-01", min_lines: int = 2, k: int = 5
) -> DataFrame:
    """Top products since ``since`` among customers currently scored Loyal Customers."""
    shop = Shop(spark, base_dir)
    loyal = scored_customers(shop).where(F.col("segment") == "Loyal Customers").select("customer_id")
    heads = shop.invoices.where(F.col("invoice_date") >= F.lit(since).cast("timestamp_ntz")).join(
        loyal, "customer_id", "left_semi"
    )
    lines, names = lines_ops.coded_products(shop.order_items.select("invoice_no", "product_name", "quantity", "unit_price"))
    # Spark would move a semi-join below the coding of names, and shuffle the names after all.
    sales = product_sales(lines.join(heads.select("invoice_no").distinct(), "invoice_no"), "product")
    return (
        sales.join(names, "product", "left")
        .select("product_name", "times_sold", "total_quantity", "avg_price")
        .where(F.col("times_sold") >= min_lines)
        .orderBy(F.col("times_sold").desc(), F.col("product_name").asc())
        .limit(k)
    )


LOYAL_TOP_PRODUCTS_SQL = f"""
WITH scored AS ({RFM_BATCH_RUN_SQL})
SELECT l.product_name, count(l.product_name) AS times_sold, CAST(sum(l.quantity) AS BIGINT) AS total_quantity,
       CAST(sum(l.unit_price) AS DOUBLE) / count(l.unit_price) AS avg_price
FROM order_items l JOIN invoices i ON l.invoice_no = i.invoice_no
WHERE i.invoice_date >= TIMESTAMP '2011-01-01 00:00:00'
  AND i.customer_id IN (SELECT customer_id FROM scored WHERE segment = 'Loyal Customers')
GROUP BY l.product_name
HAVING count(l.product_name) >= 2
ORDER BY times_sold DESC, product_name ASC
LIMIT 5
"""


def cohort_retention_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly first-purchase cohorts of buyers and the share buying again each later month.

    Built from clean invoice totals of known customers, like the quintile scoring,
    so a cohort holds exactly the buyers that scoring sees.
    """
    shop = Shop(spark, base_dir)
    return cohort_retention(lines_ops.buyer_invoice_totals(shop.invoices, shop.order_items), shop.customers)


COHORT_RETENTION_SQL = f"""
WITH {CLEAN_LINES_CTE},
monthly AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', invoice_date) AS DATE) AS month FROM clean),
firsts AS (SELECT customer_id, min(month) AS cohort_month FROM monthly GROUP BY customer_id),
counts AS (
  SELECT f.cohort_month, CAST(date_diff('month', f.cohort_month, m.month) AS INTEGER) AS months_since,
         count(*) AS customers
  FROM monthly m JOIN firsts f ON f.customer_id = m.customer_id GROUP BY ALL
)
SELECT c.cohort_month, c.months_since, c.customers, s.customers AS cohort_size,
       c.customers / s.customers AS retention
FROM counts c JOIN counts s ON s.cohort_month = c.cohort_month AND s.months_since = 0
"""


def lapsed_customers(spark: SparkSession, base_dir: str, factor: float = 2.0) -> DataFrame:
    """Buyers silent for longer than twice their own usual gap between invoices.

    An early churn signal next to the quintile segments, over the same clean lines
    of known customers.
    """
    shop = Shop(spark, base_dir)
    return lapsed_buyers(lines_ops.buyer_invoice_totals(shop.invoices, shop.order_items), shop.customers, factor)


LAPSED_CUSTOMERS_SQL = f"""
WITH {CLEAN_LINES_CTE},
per_buyer AS (
  SELECT customer_id, min(invoice_date) AS first_purchase, max(invoice_date) AS last_purchase,
         count(DISTINCT invoice_no) AS invoices
  FROM clean GROUP BY customer_id
),
measured AS (
  SELECT customer_id, invoices,
         CASE WHEN invoices > 1 THEN
           (epoch_us(last_purchase) - epoch_us(first_purchase)) / 86400000000.0 / (invoices - 1) END AS mean_gap_days,
         CAST((epoch_us((SELECT max(last_purchase) FROM per_buyer)) - epoch_us(last_purchase))
              // 86400000000 AS INTEGER) AS recency,
         (epoch_us((SELECT max(last_purchase) FROM per_buyer)) - epoch_us(last_purchase)) * (invoices - 1)
           > 2 * (epoch_us(last_purchase) - epoch_us(first_purchase)) AS lapsed
  FROM per_buyer
)
SELECT customer_id, invoices, mean_gap_days, recency FROM measured WHERE invoices > 1 AND lapsed
"""


def segment_price_sensitivity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each segment's spend that went on discounted lines.

    A clean line is discounted when its stored amount is smaller in magnitude than
    quantity x unit price. Lines are summed per invoice, then per customer, and
    only then joined to the customers' current segments (one row per customer), so
    no join sees a hot key. Columns: segment, customers, lines, discounted_lines,
    spend, discounted_spend (pounds) and discounted_share (percent of spend, null
    when spend is 0).
    """
    shop = Shop(spark, base_dir)
    segments = scored_customers(shop).select("customer_id", "segment")
    listed = F.col("quantity") * F.col("unit_price")
    discounted = F.abs(F.col("line_total")) < F.abs(listed)
    per_invoice = (
        shop.order_items.dropna(subset=lines_ops.LINE_MEASURES)
        .groupBy("invoice_no")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(discounted, 1)).alias("discounted_lines"),
            F.sum("line_total").alias("spend"),
            F.sum(F.when(discounted, F.col("line_total"))).alias("discounted_spend"),
        )
    )
    heads = shop.invoices.where(F.col("customer_id").isNotNull() & F.col("invoice_date").isNotNull())
    per_customer = (
        per_invoice.join(heads.select("invoice_no", "customer_id"), "invoice_no")
        .groupBy("customer_id")
        .agg(*[F.sum(c).alias(c) for c in ("lines", "discounted_lines", "spend", "discounted_spend")])
    )
    per_segment = (
        per_customer.join(segments, "customer_id")
        .groupBy("segment")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.sum("lines").cast("long").alias("lines"),
            F.sum("discounted_lines").cast("long").alias("discounted_lines"),
            F.sum("spend").cast("decimal(28,2)").alias("spend"),
            F.coalesce(F.sum("discounted_spend"), F.lit(0)).cast("decimal(28,2)").alias("discounted_spend"),
        )
    )
    share = F.when(
        F.col("spend") != 0, F.col("discounted_spend").cast("double") * 100.0 / F.col("spend").cast("double")
    )
    return per_segment.withColumn("discounted_share", share)


SEGMENT_PRICE_SENSITIVITY_SQL = f"""
WITH {CLEAN_LINES_CTE},
scored AS ({RFM_BATCH_RUN_SQL}),
per_segment AS (
  SELECT s.segment, count(DISTINCT c.customer_id) AS customers, count(*) AS lines,
         count(*) FILTER (WHERE abs(c.line_total) < abs(c.quantity * c.unit_price)) AS discounted_lines,
         CAST(sum(c.line_total) AS DECIMAL(28,2)) AS spend,
         CAST(coalesce(sum(c.line_total) FILTER (WHERE abs(c.line_total) < abs(c.quantity * c.unit_price)), 0)
              AS DECIMAL(28,2)) AS discounted_spend
  FROM clean c JOIN scored s ON s.customer_id = c.customer_id
  GROUP BY s.segment
)
SELECT *, CASE WHEN spend <> 0 THEN 100.0 * CAST(discounted_spend AS DOUBLE) / CAST(spend AS DOUBLE) END
          AS discounted_share
FROM per_segment
"""


def segment_product_mix(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Each current segment's ``k`` most bought products and their share of its lines.

    Invoices get their buyer's segment before they meet the clean named lines. So lines are
    shuffled once, by invoice, and then counted in each task, where neither a best seller nor
    a large account is a hot group. The top-k runs per segment over the small per-product
    table. Columns: segment, rank, product_name, lines, share (percent
    of the segment's named clean lines); ties by product name.
    """
    shop = Shop(spark, base_dir)
    segments = scored_customers(shop).select("customer_id", "segment")
    named = shop.order_items.dropna(subset=["product_name", *lines_ops.LINE_MEASURES])
    lines, names = lines_ops.coded_products(named.select("invoice_no", "product_name"))
    heads = shop.invoices.where(F.col("customer_id").isNotNull() & F.col("invoice_date").isNotNull())
    heads = heads.join(segments, "customer_id").select("invoice_no", "segment")
    counts = lines.join(heads, "invoice_no").groupBy("segment", "product").agg(F.count(F.lit(1)).alias("lines"))
    per_segment = materialize(counts.join(names, "product").select("segment", "product_name", "lines"))
    # Tasks pass on only the first k products of each segment.
    order = Window.partitionBy("segment").orderBy(F.col("lines").desc(), F.col("product_name").asc())
    top = per_segment.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
    totals = per_segment.groupBy("segment").agg(F.sum("lines").alias("total"))
    return top.join(totals, "segment").select(
        "segment", "rank", "product_name", "lines", (F.col("lines") * 100.0 / F.col("total")).alias("share")
    )


SEGMENT_PRODUCT_MIX_SQL = f"""
WITH scored AS ({RFM_BATCH_RUN_SQL}),
named AS (
  SELECT c.customer_id, l.product_name
  FROM order_items l JOIN invoices i ON l.invoice_no = i.invoice_no
  JOIN customers c ON c.customer_id = i.customer_id
  WHERE l.product_name IS NOT NULL AND l.quantity IS NOT NULL AND l.unit_price IS NOT NULL
    AND l.line_total IS NOT NULL AND i.invoice_date IS NOT NULL
),
per_segment AS (
  SELECT s.segment, n.product_name, count(*) AS lines
  FROM named n JOIN scored s ON s.customer_id = n.customer_id GROUP BY ALL
),
ranked AS (
  SELECT segment,
         CAST(row_number() OVER (PARTITION BY segment ORDER BY lines DESC, product_name ASC) AS INTEGER) AS rank,
         product_name, lines, lines * 100.0 / sum(lines) OVER (PARTITION BY segment) AS share
  FROM per_segment
)
SELECT * FROM ranked WHERE rank <= 5
"""


def segment_basket_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each current segment shops: invoices, mean lines and mean spend per invoice.

    Counts invoices of the segment's customers having clean lines, from per-invoice
    totals summed per customer before the join to the segments (one row per
    customer, no hot key). Columns: segment, customers, invoices,
    lines_per_invoice and spend_per_invoice (pounds).
    """
    shop = Shop(spark, base_dir)
    segments = scored_customers(shop).select("customer_id", "segment")
    per_customer = (
        lines_ops.buyer_invoice_totals(shop.invoices, shop.order_items)
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("invoices"),
            F.sum("lines").alias("lines"),
            F.sum("amount").alias("spend"),
        )
    )
    per_segment = (
        per_customer.join(segments, "customer_id")
        .groupBy("segment")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.sum("invoices").cast("long").alias("invoices"),
            F.sum("lines").alias("lines"),
            F.sum("spend").alias("spend"),
        )
    )
    return per_segment.select(
        "segment",
        "customers",
        "invoices",
        (F.col("lines").cast("double") / F.col("invoices")).alias("lines_per_invoice"),
        (F.col("spend").cast("double") / F.col("invoices")).alias("spend_per_invoice"),
    )


SEGMENT_BASKET_SIZE_SQL = f"""
WITH {CLEAN_LINES_CTE},
scored AS ({RFM_BATCH_RUN_SQL})
SELECT s.segment, count(DISTINCT c.customer_id) AS customers, count(DISTINCT c.invoice_no) AS invoices,
       CAST(count(*) AS DOUBLE) / count(DISTINCT c.invoice_no) AS lines_per_invoice,
       CAST(sum(c.line_total) AS DOUBLE) / count(DISTINCT c.invoice_no) AS spend_per_invoice
FROM clean c JOIN scored s ON s.customer_id = c.customer_id
GROUP BY s.segment
"""
