"""Key, uniqueness and not-null checks that return the offending rows.

The shop's rules are declared rather than enforced by the storage, so they are
checked as jobs: anti-joins for foreign keys, grouped counts for keys, predicates
for not-null rules. Every check scales with its input and never gathers rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopvalue.operators.lines import LINE_MEASURES
from shopvalue.operators.ranking import join_null_safe, sent_if_few


def any_null(cols: Sequence[str]) -> Column:
    expr = F.lit(False)
    for c in cols:
        expr = expr | F.col(c).isNull()
    return expr


def null_violations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with a null in any of ``cols`` (NOT NULL rule), all columns as stored."""
    return df.where(any_null(cols))


def key_groups(df: DataFrame, cols: Sequence[str], count_col: str = "rows") -> DataFrame:
    """Key values occurring in more than one row, with their row count."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_col)).where(F.col(count_col) > 1)


def key_violations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Every row whose key value occurs more than once (all copies)."""
    dup = key_groups(df, cols).select(*cols)
    return join_null_safe(df, dup, cols, "left_semi")


def unmatched_keys(child: DataFrame, parent: DataFrame, on: str, parent_key: str | None = None) -> DataFrame:
    """Distinct values of the child's ``on`` that match no parent key; null is one of them.

    Only keys are shuffled, and few are left in tables that mostly obey the rule. The child's
    whole rows then meet them where they lie.
    """
    keys = parent.select(F.col(parent_key or on).alias(on))
    return sent_if_few(child.select(on).distinct().join(keys, on, "left_anti"))


def orphan_rows(child: DataFrame, parent: DataFrame, on: str, parent_key: str | None = None) -> DataFrame:
    """Child rows whose non-null ``on`` matches no parent key (FOREIGN KEY rule)."""
    child = child.where(F.col(on).isNotNull())
    return join_null_safe(child, unmatched_keys(child, parent, on, parent_key), [on], "left_semi")


def orphan_tag_assignments(assignments: DataFrame, customers: DataFrame, tags: DataFrame) -> DataFrame:
    """Assignment requests naming an unknown customer or tag, with one flag per side."""
    known_c = customers.select("customer_id", F.lit(True).alias("__c")).dropDuplicates(["customer_id"])
    known_t = tags.select("tag_id", F.lit(True).alias("__t")).dropDuplicates(["tag_id"])
    flagged = assignments.join(known_c, "customer_id", "left").join(known_t, "tag_id", "left")
    return flagged.where(F.col("__c").isNull() | F.col("__t").isNull()).select(
        "customer_id",
        "tag_id",
        "assigned_at",
        F.col("__c").isNull().alias("missing_customer"),
        F.col("__t").isNull().alias("missing_tag"),
    )


def repeated_rows(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """Distinct rows stored more than once (nulls equal), with their number of copies.

    Most rows are stored once, so counting them before the shuffle would fill the memory of its
    tasks, and then their disks, without leaving fewer rows.
    """
    return key_groups(df.repartition(*df.columns), df.columns, count_col)


def line_total_mismatches(order_items: DataFrame) -> DataFrame:
    """Lines whose stored amount differs from quantity x unit price computed exactly."""
    expected = (F.col("quantity") * F.col("unit_price")).cast("decimal(28,2)")
    return (
        order_items.dropna(subset=LINE_MEASURES)
        .withColumn("expected", expected)
        .where(F.col("line_total") != F.col("expected"))
        .select("invoice_no", "product_name", "quantity", "unit_price", "line_total", "expected")
    )


def _count(df: DataFrame, rule: str) -> DataFrame:
    return df.agg(F.lit(rule).alias("rule"), F.count(F.lit(1)).alias("violations"))


def _count_repeated(df: DataFrame, cols: Sequence[str], rule: str) -> DataFrame:
    """As many rows as ``key_violations`` has, from the group counts alone."""
    rows = F.coalesce(F.sum("rows"), F.lit(0).cast("long"))
    return key_groups(df, cols).agg(F.lit(rule).alias("rule"), rows.alias("violations"))


def _count_unmatched(child: DataFrame, parent: DataFrame, on: str, rule: str) -> DataFrame:
    """Child rows whose ``on`` is null or matches no parent key, from one row per key."""
    per_key = child.groupBy(on).agg(F.count(F.lit(1)).alias("rows")).join(parent.select(on), on, "left_anti")
    return per_key.agg(F.lit(rule).alias("rule"), F.coalesce(F.sum("rows"), F.lit(0).cast("long")).alias("violations"))


def integrity_report(
    customers: DataFrame,
    invoices: DataFrame,
    order_items: DataFrame,
    tags: DataFrame,
    tag_assignments: DataFrame,
) -> DataFrame:
    """Nine rows, one per declared rule, with the number of offending rows."""
    checks = [
        _count_repeated(customers, ["customer_id"], "customers_id_unique"),
        _count_repeated(invoices, ["invoice_no"], "invoices_no_unique"),
        _count_repeated(tags, ["tag_name"], "tags_name_unique"),
        _count(null_violations(invoices, ["customer_id"]), "invoices_customer_not_null"),
        _count(null_violations(invoices, ["invoice_date"]), "invoices_date_not_null"),
        _count(orphan_rows(invoices, customers, "customer_id"), "invoices_customer_fk"),
        _count_unmatched(order_items, invoices, "invoice_no", "order_items_invoice_fk"),
        _count_repeated(tag_assignments, ["customer_id", "tag_id"], "tag_assignments_pair_unique"),
        _count(orphan_tag_assignments(tag_assignments, customers, tags), "tag_assignments_fk"),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def quarantined_invoices(customers: DataFrame, invoices: DataFrame) -> DataFrame:
    """Invoices breaking a rule, as stored, with the ``reason``.

    Reasons are ``null_customer`` and ``unknown_customer``; no row has both.
    """
    null_customer = null_violations(invoices, ["customer_id"]).withColumn("reason", F.lit("null_customer"))
    unknown = orphan_rows(invoices, customers, "customer_id").withColumn("reason", F.lit("unknown_customer"))
    return null_customer.unionByName(unknown)


def quarantined_order_items(invoices: DataFrame, order_items: DataFrame) -> DataFrame:
    """Order lines breaking a rule, as stored, once per ``reason``.

    Reasons are ``unknown_invoice`` and ``null_measure``.
    """
    unknown = join_null_safe(order_items, unmatched_keys(order_items, invoices, "invoice_no"), ["invoice_no"], "left_semi")
    null_measure = null_violations(order_items, LINE_MEASURES)
    return unknown.withColumn("reason", F.lit("unknown_invoice")).unionByName(
        null_measure.withColumn("reason", F.lit("null_measure"))
    )


def quarantine_summary(failed: dict[str, DataFrame]) -> DataFrame:
    """Failing rows of each source counted per (source, invoice_no, reason)."""
    counts = [
        rows.groupBy(F.lit(source).alias("source"), "invoice_no", "reason").agg(F.count(F.lit(1)).alias("rows"))
        for source, rows in failed.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def validated_invoices(customers: DataFrame, invoices: DataFrame) -> DataFrame:
    """Invoices passing every invoice rule."""
    return join_null_safe(invoices, unmatched_keys(invoices, customers, "customer_id"), ["customer_id"], "left_anti")


def validated_order_items(invoices: DataFrame, order_items: DataFrame) -> DataFrame:
    """Order lines passing every line rule."""
    unknown = unmatched_keys(order_items, invoices, "invoice_no")
    return join_null_safe(order_items.dropna(subset=LINE_MEASURES), unknown, ["invoice_no"], "left_anti")
