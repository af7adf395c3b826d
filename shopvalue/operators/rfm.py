"""Recency, frequency and monetary measures and their quintile scores.

Measures (per customer with at least one clean order line):

* ``recency``  - whole days from the customer's latest invoice date to the snapshot,
  the latest invoice date of all clean lines; elapsed time is floored;
* ``frequency`` - clean lines (or, in the documented variant, distinct invoices);
* ``monetary_gbp`` - exact sum of line_total; ``monetary`` is that sum in euros.

Scores: ``r_score = r_top - bin(recency)`` (2..6 by default, 1..5 with ``r_top=5``),
``f_score = 1 + bin(rank of frequency)`` with ties broken by customer id, and
``m_score = 1 + bin(monetary_gbp)``. ``rfm_score`` joins the three digits and the
segment follows the rules of :func:`shopvalue.functions.segments.segment_of`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopvalue.functions.segments import segment_of
from shopvalue.operators.binning import (
    grouped_quantile_bin,
    grouped_rank_bin,
    ordinal_rank,
    quantile_bin,
    rank_bin,
)
from shopvalue.operators.lines import buyer_invoice_totals, known_customers
from shopvalue.session import materialize

METRIC_COLUMNS = ["customer_id", "last_purchase", "recency", "frequency", "monetary_gbp"]


def elapsed_days(start: Column, end: Column) -> Column:
    """Whole days elapsed from ``start`` to ``end``, floored (23:00 to 01:00 is 0)."""
    return F.timestamp_diff("DAY", start, end).cast("int")


def customer_measures(invoice_totals: DataFrame, frequency: str = "lines") -> DataFrame:
    """Per customer: last_purchase, frequency and monetary_gbp from clean invoice totals.

    ``frequency='lines'`` counts clean lines (repeats included); ``'invoices'`` counts
    distinct invoices having a clean line.
    """
    if frequency == "lines":
        freq = F.sum("lines")
    elif frequency == "invoices":
        freq = F.count("invoice_no")
    else:
        raise ValueError("frequency must be 'lines' or 'invoices'")
    return invoice_totals.groupBy("customer_id").agg(
        F.max("invoice_date").alias("last_purchase"),
        freq.cast("long").alias("frequency"),
        F.sum("amount").cast("decimal(28,2)").alias("monetary_gbp"),
    )


def with_recency(measures: DataFrame, snapshot: Column | None = None) -> DataFrame:
    """Add ``recency`` against ``snapshot`` (default: the latest last_purchase of all rows)."""
    if snapshot is None:
        snapshot = measures.agg(F.max("last_purchase")).scalar()
    return measures.withColumn("recency", elapsed_days(F.col("last_purchase"), snapshot)).select(*METRIC_COLUMNS)


def rfm_metrics(
    customers: DataFrame, invoices: DataFrame, order_items: DataFrame, frequency: str = "lines"
) -> DataFrame:
    """Per buyer: last_purchase, recency, frequency and monetary_gbp over clean lines.

    Lines are reduced per invoice and per buyer before the known-customer test, so
    that test is a join at customer grain, where no key is hot. The per-customer
    aggregates are materialised before the snapshot is taken from them, so the line
    table is scanned and shuffled once even though both read the aggregate.
    """
    measures = customer_measures(buyer_invoice_totals(invoices, order_items), frequency)
    return with_recency(materialize(known_customers(measures, customers)))


def snapshot_date(lines: DataFrame) -> DataFrame:
    """One row, ``snapshot``: the latest invoice date of the lines."""
    return lines.agg(F.max("invoice_date").alias("snapshot"))


def convert_currency(metrics: DataFrame, rate: float | Column = 1.16) -> DataFrame:
    """Add ``monetary``: the summed pound amount times one exchange rate, as a double."""
    rate_col = rate if isinstance(rate, Column) else F.lit(float(rate))
    return metrics.withColumn("monetary", F.col("monetary_gbp").cast("double") * rate_col)


def recency_score(metrics: DataFrame, top: int = 6, *, count: int | None = None, **rank_kwargs) -> DataFrame:
    """Add ``r_score = top - bin(recency)``: 2..6 by default, 1..5 with ``top=5``."""
    binned = quantile_bin(metrics, "recency", "customer_id", "__r_bin", count=count, **rank_kwargs)
    return binned.withColumn("r_score", (F.lit(top) - F.col("__r_bin")).cast("int")).drop("__r_bin")


def monetary_score(metrics: DataFrame, *, count: int | None = None, **rank_kwargs) -> DataFrame:
    """Add ``m_score = 1 + bin(monetary_gbp)``, binned on the pound sum."""
    binned = quantile_bin(metrics, "monetary_gbp", "customer_id", "__m_bin", count=count, **rank_kwargs)
    return binned.withColumn("m_score", (F.col("__m_bin") + 1).cast("int")).drop("__m_bin")


def frequency_score(metrics: DataFrame, *, count: int | None = None, **rank_kwargs) -> DataFrame:
    """Add ``f_score = 1 + bin(rank)``, ranking by frequency with ties by customer id."""
    n = metrics.count() if count is None else count
    ranked = ordinal_rank(metrics, "frequency", "customer_id", "__f_rank", count=n, **rank_kwargs)
    return ranked.withColumn("f_score", (rank_bin(F.col("__f_rank"), n) + 1).cast("int")).drop("__f_rank")


def rfm_code(scored: DataFrame) -> DataFrame:
    """Add ``rfm_score``: the three score digits as text, e.g. ``655``."""
    digits = [F.col(c).cast("string") for c in ("r_score", "f_score", "m_score")]
    return scored.withColumn("rfm_score", F.concat(*digits))


def assign_segment(scored: DataFrame) -> DataFrame:
    """Add ``segment`` from the recency and frequency scores (first matching rule)."""
    return scored.withColumn("segment", segment_of(F.col("r_score"), F.col("f_score")))


def _finish(scored: DataFrame, rate: float | Column, extra: Sequence[str] = ()) -> DataFrame:
    """Convert, code and segment scored rows; ``extra`` columns go first."""
    done = assign_segment(rfm_code(convert_currency(scored, rate)))
    return done.select(
        *extra,
        "customer_id",
        F.col("recency").cast("int").alias("recency"),
        F.col("frequency").cast("int").alias("frequency"),
        "monetary",
        F.col("r_score").cast("int").alias("r_score"),
        F.col("f_score").cast("int").alias("f_score"),
        F.col("m_score").cast("int").alias("m_score"),
        "rfm_score",
        "segment",
    )


def score_metrics(
    metrics: DataFrame,
    rate: float | Column = 1.16,
    r_top: int = 6,
    *,
    extra: Sequence[str] = (),
    **rank_kwargs,
) -> DataFrame:
    """Quintile-score per-customer metrics into the nine result columns.

    ``metrics`` needs customer_id, recency, frequency and monetary_gbp and is read
    several times (count, order statistics, ranking), so pass it materialised.
    ``extra`` names input columns to put before the result columns.
    """
    n = metrics.count()
    scored = recency_score(metrics, r_top, count=n, **rank_kwargs)
    scored = monetary_score(scored, count=n, **rank_kwargs)
    scored = frequency_score(scored, count=n, **rank_kwargs)
    return _finish(scored, rate, extra)


def score_metrics_by_group(
    metrics: DataFrame,
    group_cols: Sequence[str],
    rate: float | Column = 1.16,
    r_top: int = 6,
    **rank_kwargs,
) -> DataFrame:
    """Quintile-score metrics separately inside each group (edges and ranks per group).

    Returns the group columns followed by the nine result columns. A group with a
    single customer gives it bin 0 on every axis.
    """
    groups = list(group_cols)
    binned = grouped_quantile_bin(metrics, groups, "recency", "customer_id", "r_bin", **rank_kwargs)
    binned = grouped_quantile_bin(binned, groups, "monetary_gbp", "customer_id", "m_bin", **rank_kwargs)
    binned = materialize(binned)
    ranked = grouped_rank_bin(binned, groups, ["frequency", "customer_id"], "f_rank", "f_bin", **rank_kwargs)
    scored = ranked.select(
        "*",
        (F.lit(r_top) - F.col("r_bin")).alias("r_score"),
        (F.col("f_bin") + 1).alias("f_score"),
        (F.col("m_bin") + 1).alias("m_score"),
    )
    return _finish(scored, rate, groups)


def rfm_pipeline(
    customers: DataFrame,
    invoices: DataFrame,
    order_items: DataFrame,
    rate: float | Column = 1.16,
    *,
    frequency: str = "lines",
    r_top: int = 6,
    **rank_kwargs,
) -> DataFrame:
    """Score every buyer: clean lines, measures, quintile scores and segment.

    Columns: customer_id, recency, frequency, monetary (euros), r_score, f_score,
    m_score, rfm_score, segment. The per-customer measures are materialised once and
    reused by every pass over them.
    """
    metrics = rfm_metrics(customers, invoices, order_items, frequency)
    return score_metrics(metrics, rate, r_top, **rank_kwargs)


def cohort_activity(invoice_totals: DataFrame, customers: DataFrame | None = None) -> DataFrame:
    """Per customer and calendar month with clean purchases: ``cohort_month`` and ``month``.

    ``cohort_month`` is the customer's first month with a clean purchase; invoices
    are reduced to one row per customer and month before the first month is found
    (and before the known-customer test, if ``customers`` is given), so a buyer with
    very many invoices contributes at most one row per month.
    """
    monthly = invoice_totals.select(
        "customer_id", F.trunc(F.to_date("invoice_date"), "month").alias("month")
    ).dropDuplicates(["customer_id", "month"])
    if customers is not None:
        monthly = known_customers(monthly, customers)
    first = monthly.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    return monthly.join(first, "customer_id")


def cohort_retention(invoice_totals: DataFrame, customers: DataFrame | None = None) -> DataFrame:
    """Share of each first-purchase cohort buying again N months later.

    Columns: cohort_month, months_since (0 = the first month), customers (cohort
    members with a clean purchase in that month), cohort_size and retention
    (customers / cohort_size).
    """
    activity = cohort_activity(invoice_totals, customers).withColumn(
        "months_since", F.months_between("month", "cohort_month").cast("int")
    )
    counts = activity.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("customers"))
    sizes = counts.where(F.col("months_since") == 0).select("cohort_month", F.col("customers").alias("cohort_size"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "customers",
        "cohort_size",
        (F.col("customers") / F.col("cohort_size")).alias("retention"),
    )


def lapsed_buyers(invoice_totals: DataFrame, customers: DataFrame, factor: float = 2.0) -> DataFrame:
    """Buyers whose time since their last purchase exceeds ``factor`` x their usual gap.

    The usual gap is the mean time between a buyer's first and last clean invoice
    spread over its invoices: ``(last - first) / (invoices - 1)`` in days, from
    three aggregates per buyer (no ordering of invoices needed). The time since the last
    purchase runs to the latest clean purchase of all buyers, to the microsecond;
    ``recency`` shows its whole days. Buyers with a single invoice have no gap and are
    left out. Columns: customer_id, invoices, mean_gap_days, recency.
    """
    per_buyer = invoice_totals.groupBy("customer_id").agg(
        F.min("invoice_date").alias("first_purchase"),
        F.max("invoice_date").alias("last_purchase"),
        F.count("invoice_no").alias("invoices"),
    )
    known = materialize(known_customers(per_buyer, customers))
    snapshot = known.agg(F.max("last_purchase")).scalar()
    span = F.timestamp_diff("MICROSECOND", F.col("first_purchase"), F.col("last_purchase"))
    gap = F.when(F.col("invoices") > 1, span / F.lit(86_400_000_000.0) / (F.col("invoices") - 1))
    silent = F.timestamp_diff("MICROSECOND", F.col("last_purchase"), snapshot)
    # silence > factor x span / (invoices - 1), without dividing
    lapsed = (F.col("invoices") > 1) & (silent * (F.col("invoices") - 1) > span * F.lit(factor))
    return known.where(lapsed).select(
        "customer_id",
        F.col("invoices").cast("long").alias("invoices"),
        gap.alias("mean_gap_days"),
        elapsed_days(F.col("last_purchase"), snapshot).alias("recency"),
    )
