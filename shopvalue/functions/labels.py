"""Text labels of the dashboard's headline figures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EURO = "€"


def days_label(mean_days: Column) -> Column:
    """Mean days with exactly one decimal followed by ``d``, e.g. ``89.6d``; null stays null."""
    return F.when(mean_days.isNotNull(), F.format_string("%.1fd", mean_days))


def euro_label(mean_amount: Column) -> Column:
    """The euro sign and the amount rounded to a whole number, no separators, e.g. ``€96``."""
    return F.when(mean_amount.isNotNull(), F.concat(F.lit(EURO), F.format_string("%.0f", mean_amount)))
