"""Arrival-order operators: what the stream had seen before each row arrived.

Rows land in ``loaded_at`` order, which differs from sale order. For every arrival
instant the operator computes the latest sale time among rows that landed strictly
earlier - a prefix maximum over the arrival order. Rows landing at the same instant
do not see each other.

The prefix maximum is distributed like the ranking operator: one row per distinct
instant, range-partitioned and frozen, the maximum of each partition (one small row
per partition) turned into "maximum before this partition", then a running maximum
inside each partition.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopvalue.operators.ranking import ROWS_PER_PARTITION
from shopvalue.session import materialize

_PART = "__arrival_part"
# Fixed-width text of a time; it orders like the times it spells.
_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def prior_max(
    df: DataFrame,
    instant_col: str,
    value_col: str,
    out_col: str = "prior_max",
    *,
    initial: Column | None = None,
    rows_per_partition: int = ROWS_PER_PARTITION,
) -> DataFrame:
    """One row per distinct ``instant_col``: max ``value_col`` of strictly earlier instants.

    ``initial`` is folded in as the maximum of everything seen before ``df``; the
    result is null for instants with nothing earlier.
    """
    per_instant = df.groupBy(instant_col).agg(F.max(value_col).alias("__m"))
    parts = max(1, math.ceil(per_instant.count() / rows_per_partition))
    frozen = materialize(
        per_instant.repartitionByRange(parts, F.col(instant_col).asc()).withColumn(_PART, F.spark_partition_id())
    )
    dtype = df.schema[value_col].dataType
    # Times travel as exact text so that no time-zone conversion can shift them.
    as_text = isinstance(dtype, (T.TimestampType, T.TimestampNTZType))
    top = F.date_format(F.max("__m"), _TEXT) if as_text else F.max("__m")
    maxima = dict(frozen.groupBy(_PART).agg(top).collect())
    before, running = [None], None
    for part in range(max(maxima, default=-1)):
        value = maxima.get(part)
        if value is not None:
            running = value if running is None else max(running, value)
        before.append(running)
    head = F.element_at(F.array(*[F.lit(b).cast(dtype) for b in before]), F.col(_PART) + 1)
    inside = Window.partitionBy(_PART).orderBy(instant_col).rowsBetween(Window.unboundedPreceding, -1)
    out = frozen.withColumn(out_col, F.greatest(head, F.max("__m").over(inside)))
    if initial is not None:
        out = out.withColumn(out_col, F.greatest(F.col(out_col), initial))
    return out.select(instant_col, out_col)


def late_arrivals(
    invoices: DataFrame,
    delay: str = "1 day",
    *,
    initial: Column | None = None,
    **kwargs,
) -> DataFrame:
    """Invoices sold before the watermark in force when they landed.

    watermark = latest invoice_date among invoices landed strictly earlier, minus
    ``delay``; null for the first arrivals. Columns: invoice_no, invoice_date,
    loaded_at, watermark.
    """
    prior = prior_max(invoices, "loaded_at", "invoice_date", "__prior", initial=initial, **kwargs)
    joined = invoices.join(prior, "loaded_at")
    watermark = F.col("__prior") - F.expr(f"INTERVAL {delay}")
    return joined.select("invoice_no", "invoice_date", "loaded_at", watermark.alias("watermark")).where(
        F.col("invoice_date") < F.col("watermark")
    )
