"""The per-customer RFM view, its fixed-band scores and the recency-score refresh.

Unlike quantile scoring, the view covers every customer, buyer or not: recency is
counted in calendar days to a fixed date, frequency in distinct invoices and spend
stays in pounds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopvalue.functions.bands import (
    FREQUENCY_CUTS,
    MONETARY_CUTS,
    RECENCY_CUTS,
    frequency_band,
    monetary_band,
    recency_band,
    threshold_code,
)
from shopvalue.operators.lines import invoice_spend

def round_half_up_ratio(amount: Column, count: Column, scale: int = 2) -> Column:
    """``amount / count`` rounded half away from zero to ``scale`` places, exactly.

    With ``A`` the amount in units of ``10**-scale`` and ``c`` the count, the rounded
    magnitude is ``floor((2|A| + c) / 2c)``; the floor is taken by subtracting the
    remainder first, so every step is exact decimal arithmetic. Null when either
    side is null or the count is 0.
    """
    unit = 10**scale
    units = (amount * F.lit(unit)).cast("decimal(38,0)")
    twice = F.lit(2) * count.cast("long")
    magnitude = (F.abs(units) * F.lit(2) + count.cast("long")).cast("decimal(38,0)")
    whole = ((magnitude - F.pmod(magnitude, twice)) / twice).cast("decimal(38,0)")
    signed = F.when(units < 0, -whole).otherwise(whole)
    result = (signed / F.lit(unit)).cast(f"decimal(29,{scale})")
    return F.when(count > 0, result)


def customer_rfm_view(
    customers: DataFrame, invoices: DataFrame, order_items: DataFrame, as_of: str = "2011-12-31"
) -> DataFrame:
    """One row per customer: last order date, calendar days to ``as_of``, invoices, spend.

    ``recency_days`` counts calendar days from the date of the last order to
    ``as_of`` (negative for later orders, null without orders); ``frequency`` counts
    distinct invoices (0 without); ``monetary_value`` sums line_total (null without);
    ``avg_order_value`` is spend per invoice rounded half up to two places.
    """
    per_invoice = invoice_spend(order_items)
    heads = invoices.select("invoice_no", "customer_id", "invoice_date").where(F.col("customer_id").isNotNull())
    per_customer = (
        heads.join(per_invoice, "invoice_no", "left")
        .groupBy("customer_id")
        .agg(
            F.max("invoice_date").alias("last_order_date"),
            F.count("invoice_no").alias("frequency"),
            F.sum("amount").alias("monetary_value"),
        )
    )
    view = customers.select("customer_id", "country").join(per_customer, "customer_id", "left")
    frequency = F.coalesce(F.col("frequency"), F.lit(0)).cast("long")
    monetary = F.col("monetary_value").cast("decimal(28,2)")
    return view.select(
        "customer_id",
        "country",
        "last_order_date",
        F.date_diff(F.lit(as_of).cast("date"), F.to_date("last_order_date")).cast("int").alias("recency_days"),
        frequency.alias("frequency"),
        monetary.alias("monetary_value"),
        round_half_up_ratio(monetary, frequency).alias("avg_order_value"),
    )


def threshold_scores(
    view: DataFrame,
    r_cuts: Sequence[float] = RECENCY_CUTS,
    f_cuts: Sequence[float] = FREQUENCY_CUTS,
    m_cuts: Sequence[float] = MONETARY_CUTS,
) -> DataFrame:
    """Fixed-band three-digit integer code for every row of the RFM view."""
    code = threshold_code(
        recency_band(F.col("recency_days"), r_cuts),
        frequency_band(F.col("frequency"), f_cuts),
        monetary_band(F.col("monetary_value"), m_cuts),
    )
    return view.select("customer_id", "recency_days", "frequency", "monetary_value", code.alias("rfm_score"))


def refresh_recency_scores(
    segments: DataFrame, view: DataFrame, r_cuts: Sequence[float] = RECENCY_CUTS
) -> DataFrame:
    """Scored customers with ``r_score`` reset to the fixed recency band where in the view.

    A customer present in the view gets its band (1 when it has no invoices); one
    absent from the view keeps its stored score. Other columns are unchanged, so the
    code and segment may now disagree with the new recency score. Idempotent.
    """
    present = view.select("customer_id", "recency_days", F.lit(True).alias("__in_view"))
    joined = segments.join(present, "customer_id", "left")
    new_r = F.when(F.col("__in_view"), recency_band(F.col("recency_days"), r_cuts)).otherwise(F.col("r_score"))
    return joined.select(*[new_r.alias("r_score") if c == "r_score" else F.col(c) for c in segments.columns])


def register_rfm_sql(spark, view: DataFrame, view_name: str = "v_customer_rfm") -> None:
    """Expose the RFM view and the fixed-band scoring function to ``spark.sql``.

    Registers ``view`` as a temporary view and ``calculate_rfm_score(recency,
    frequency, monetary)`` as a temporary SQL function returning the same integer
    code as :func:`threshold_scores` with the default bands, so SQL users can write
    ``SELECT customer_id, calculate_rfm_score(recency_days, frequency, monetary_value)
    FROM v_customer_rfm``. SQL functions are inlined into the plan, so they run as
    ordinary expressions.
    """
    view.createOrReplaceTempView(view_name)
    r1, r2, r3, r4 = RECENCY_CUTS
    f1, f2, f3, f4 = FREQUENCY_CUTS
    m1, m2, m3, m4 = MONETARY_CUTS
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION calculate_rfm_score(
            recency INT, frequency BIGINT, monetary DECIMAL(28,2))
        RETURNS INT
        RETURN 100 * (CASE WHEN recency <= {r1} THEN 5 WHEN recency <= {r2} THEN 4
                           WHEN recency <= {r3} THEN 3 WHEN recency <= {r4} THEN 2 ELSE 1 END)
             + 10 * (CASE WHEN frequency >= {f1} THEN 5 WHEN frequency >= {f2} THEN 4
                          WHEN frequency >= {f3} THEN 3 WHEN frequency >= {f4} THEN 2 ELSE 1 END)
             + (CASE WHEN round(monetary, 2) >= {m1} THEN 5 WHEN round(monetary, 2) >= {m2} THEN 4
                     WHEN round(monetary, 2) >= {m3} THEN 3 WHEN round(monetary, 2) >= {m4} THEN 2 ELSE 1 END)
        """
    )
