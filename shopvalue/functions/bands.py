"""Fixed-band scores of the per-customer RFM view.

Bands are inclusive and a null measure falls through to score 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Recency upper bounds in days for scores 5, 4, 3, 2 (anything above scores 1).
RECENCY_CUTS = (30, 60, 90, 120)
# Frequency lower bounds in invoices for scores 5, 4, 3, 2.
FREQUENCY_CUTS = (5, 4, 3, 2)
# Monetary lower bounds in pounds for scores 5, 4, 3, 2.
MONETARY_CUTS = (150, 100, 50, 20)


def recency_band(days: Column, cuts: Sequence[float] = RECENCY_CUTS) -> Column:
    """5 if ``days <= cuts[0]``, 4 if ``<= cuts[1]``, ... else 1; null gives 1."""
    expr = F.when(days <= cuts[0], 5)
    for score, cut in zip((4, 3, 2), cuts[1:]):
        expr = expr.when(days <= cut, score)
    return expr.otherwise(1).cast("int")


def lower_bound_band(value: Column, cuts: Sequence[float]) -> Column:
    """5 if ``value >= cuts[0]``, 4 if ``>= cuts[1]``, ... else 1; null gives 1."""
    expr = F.when(value >= cuts[0], 5)
    for score, cut in zip((4, 3, 2), cuts[1:]):
        expr = expr.when(value >= cut, score)
    return expr.otherwise(1).cast("int")


def frequency_band(count: Column, cuts: Sequence[float] = FREQUENCY_CUTS) -> Column:
    return lower_bound_band(count, cuts)


def monetary_band(amount: Column, cuts: Sequence[float] = MONETARY_CUTS) -> Column:
    """Band of the amount rounded half up to two places."""
    return lower_bound_band(F.round(amount, 2), cuts)


def threshold_code(r: Column, f: Column, m: Column) -> Column:
    """The three band scores as one integer, ``100r + 10f + m``."""
    return (F.lit(100) * r + F.lit(10) * f + m).cast("int")
