"""Tables behind the dashboard: selection, headline figures, shares and chart points.

The dashboard reads the scored-customer table (one row per customer with its
recency, frequency, monetary value, scores and segment). Every widget is a small
aggregate or a projection of it; nothing is collected for plotting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopvalue.functions.labels import days_label, euro_label
from shopvalue.functions.segments import SEGMENTS, segment_action, segment_colour, segment_of

ALL = "all"


def filter_segment(scored: DataFrame, segment: str = ALL) -> DataFrame:
    """All rows for ``'all'``, else the rows whose segment equals ``segment`` exactly."""
    if segment == ALL:
        return scored
    return scored.where(F.col("segment") == F.lit(segment))


def segment_kpis(scored: DataFrame) -> DataFrame:
    """One row: customers, mean_recency, mean_monetary (means null when empty)."""
    return scored.agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg(F.col("recency").cast("double")).alias("mean_recency"),
        F.try_divide(F.sum("monetary").cast("double"), F.count("monetary")).alias("mean_monetary"),
    )


def kpi_labels(kpis: DataFrame) -> DataFrame:
    """Labels of the headline means: ``89.6d`` and ``€96``; null when there are none."""
    return kpis.select(
        days_label(F.col("mean_recency")).alias("recency_label"),
        euro_label(F.col("mean_monetary")).alias("monetary_label"),
    )


def segment_distribution(scored: DataFrame) -> DataFrame:
    """Customers per stored segment and their percentage of all rows, most first."""
    total = scored.agg(F.count(F.lit(1))).scalar()
    return (
        scored.groupBy("segment")
        .agg(F.count(F.lit(1)).alias("customers"))
        .withColumn("share", F.try_divide(F.col("customers") * F.lit(100.0), total))
        .orderBy(F.col("customers").desc(), F.col("segment").asc_nulls_first())
    )


def revenue_by_segment(scored: DataFrame) -> DataFrame:
    """Summed monetary value per stored segment and its share of all spend, largest first."""
    total = scored.agg(F.sum("monetary")).scalar()
    return (
        scored.groupBy("segment")
        .agg(F.sum("monetary").cast("decimal(28,2)").alias("revenue"))
        .withColumn(
            "share",
            F.when(total != 0, F.col("revenue").cast("double") * F.lit(100.0) / total.cast("double")),
        )
        .orderBy(F.col("revenue").desc(), F.col("segment").asc_nulls_first())
    )


def scatter_points(scored: DataFrame) -> DataFrame:
    """One point per customer: x recency, y monetary, size 3 x frequency, segment colour."""
    return scored.select(
        "customer_id",
        F.col("recency").alias("x"),
        F.col("monetary").alias("y"),
        (F.lit(3) * F.col("frequency")).cast("int").alias("size"),
        "segment",
        segment_colour(F.col("segment")).alias("colour"),
    )


def segment_attributes(scored: DataFrame) -> DataFrame:
    """Each customer's segment with its chart colour and recommended marketing action."""
    return scored.select(
        "customer_id",
        "segment",
        segment_colour(F.col("segment")).alias("colour"),
        segment_action(F.col("segment")).alias("action"),
    )


def segment_assignment(scored: DataFrame) -> DataFrame:
    """Segment re-derived from the stored r and f scores, and whether the stored one is stale."""
    derived = segment_of(F.col("r_score"), F.col("f_score"))
    return scored.select(
        "customer_id",
        derived.alias("segment"),
        (F.col("segment") != derived).alias("stale"),
    )


def selections(spark, labels: Sequence[str] = SEGMENTS) -> DataFrame:
    """The dashboard's selection values: ``'all'`` and every segment label."""
    return spark.createDataFrame([(ALL,), *[(s,) for s in labels]], "selection string")


def selection_kpis(scored: DataFrame, labels: Sequence[str] = SEGMENTS) -> DataFrame:
    """Headline figures and labels for every selection, from one aggregate per segment.

    Each selection's counts and sums come from a single ``groupBy('segment')`` pass;
    ``'all'`` adds up every segment. Selections without rows get 0 and null means.
    """
    per_segment = scored.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum(F.col("recency").cast("long")).alias("recency_sum"),
        F.sum("monetary").alias("monetary_sum"),
        F.count("monetary").alias("monetary_count"),
    )
    everything = per_segment.agg(
        F.lit(ALL).alias("selection"),
        F.sum("customers").alias("customers"),
        F.sum("recency_sum").alias("recency_sum"),
        F.sum("monetary_sum").alias("monetary_sum"),
        F.sum("monetary_count").alias("monetary_count"),
    )
    named = selections(scored.sparkSession, labels).where(F.col("selection") != ALL)
    by_label = named.join(per_segment.withColumnRenamed("segment", "selection"), "selection", "left")
    rows = by_label.unionByName(everything)
    customers = F.coalesce(F.col("customers"), F.lit(0)).cast("long")
    mean_recency = F.try_divide(F.col("recency_sum").cast("double"), F.col("customers"))
    mean_monetary = F.try_divide(F.col("monetary_sum").cast("double"), F.col("monetary_count"))
    return rows.select(
        "selection",
        customers.alias("customers"),
        mean_recency.alias("mean_recency"),
        mean_monetary.alias("mean_monetary"),
        days_label(mean_recency).alias("recency_label"),
        euro_label(mean_monetary).alias("monetary_label"),
    )


def selection_segments(scored: DataFrame, labels: Sequence[str] = SEGMENTS) -> DataFrame:
    """Per selection and segment: customers, revenue and their shares of the selection."""
    per_segment = scored.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("monetary").cast("decimal(28,2)").alias("revenue")
    )
    named = per_segment.where(F.col("segment").isin(list(labels))).withColumn("selection", F.col("segment"))
    everything = per_segment.withColumn("selection", F.lit(ALL))
    rows = everything.unionByName(named)
    totals = rows.groupBy("selection").agg(
        F.sum("customers").alias("__c"), F.sum("revenue").alias("__r")
    )
    return rows.join(totals, "selection").select(
        "selection",
        "segment",
        "customers",
        "revenue",
        F.try_divide(F.col("customers") * F.lit(100.0), F.col("__c")).alias("customer_share"),
        F.when(F.col("__r") != 0, F.col("revenue").cast("double") * 100.0 / F.col("__r").cast("double")).alias(
            "revenue_share"
        ),
    )


def selection_points(scored: DataFrame, labels: Sequence[str] = SEGMENTS) -> DataFrame:
    """Scatter points per selection: every customer under ``'all'`` and under its segment."""
    points = scatter_points(scored)
    own = points.where(F.col("segment").isin(list(labels))).withColumn("selection", F.col("segment"))
    return points.withColumn("selection", F.lit(ALL)).unionByName(own)
