"""Clean-ups of whole stored tables: one spelling for each name, no trace of removed customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopvalue.functions.text import tidied


def standard_spellings(df: DataFrame, column: str) -> DataFrame:
    """(stored, standard, rows) for each distinct non-null spelling in ``column``.

    Spellings belong together if they are equal once composed, tidied of white space and case
    folded. Their standard is the tidied spelling of most rows, ties to the first in code point
    order. Rows are counted first, so Python sees each spelling once.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("stored")).agg(F.count(F.lit(1)).alias("rows"))
    spelled = counts.select("stored", "rows", tidied("stored").alias("as")).select("stored", "rows", "as.*")
    totals = spelled.groupBy("folded", "tidy").agg(F.sum("rows").alias("total"))
    standard = totals.groupBy("folded").agg(F.min_by("tidy", F.struct(-F.col("total"), "tidy")).alias("standard"))
    return spelled.join(standard, "folded").select("stored", "standard", "rows")


def respelled(df: DataFrame, column: str, spellings: DataFrame) -> DataFrame:
    """``df`` with each value of ``column`` in its standard spelling, all else unchanged.

    Only spellings that change are looked up; they are few, so the join is mostly a broadcast.
    """
    changed = spellings.where(F.col("stored") != F.col("standard")).select("stored", "standard")
    joined = df.join(changed, df[column] == changed["stored"], "left")
    return joined.withColumn(column, F.coalesce("standard", column)).select(*df.columns)


def removed_customers(
    customers: DataFrame, invoices: DataFrame, tag_assignments: DataFrame, rfm_segments: DataFrame
) -> DataFrame:
    """Customers that other tables still know: customer_id, invoices, tag_assignments, scored.

    The first two count rows. Each table is reduced to one row per customer before they meet.
    """
    tables = {"invoices": invoices, "tag_assignments": tag_assignments, "scored": rfm_segments}
    known = None
    for name, table in tables.items():
        rows = table.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.count(F.lit(1)).alias("rows"))
        counts = rows.select("customer_id", *[(F.col("rows") if n == name else F.lit(0).cast("long")).alias(n) for n in tables])
        known = counts if known is None else known.union(counts)
    totals = known.groupBy("customer_id").agg(*[F.sum(n).alias(n) for n in tables])
    return totals.join(customers, "customer_id", "left_anti").withColumn("scored", F.col("scored") > 0)


def anonymous_invoices(invoices: DataFrame, removed: DataFrame) -> DataFrame:
    """``invoices`` with the ids of ``removed`` customers emptied, as if they were guest sales."""
    gone = removed.select(F.col("customer_id").alias("gone"))
    joined = invoices.join(gone, invoices["customer_id"] == gone["gone"], "left")
    return joined.withColumn("customer_id", F.when(F.col("gone").isNull(), F.col("customer_id"))).select(*invoices.columns)
