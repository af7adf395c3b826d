"""Fast estimates with stated error bounds: quantile edges, distinct buyers, best sellers.

* Quintile edges come from ``percentile_approx`` (a mergeable quantile sketch):
  each edge is an input value whose rank is within ``n / accuracy`` of the target.
* Distinct buyers per country come from ``approx_count_distinct`` (HyperLogLog++).
* Best sellers come from Misra-Gries summaries: every partition keeps at most ``k``
  counters, obtained from its exact counts by subtracting the ``(k+1)``-th largest,
  and the summaries are summed. Each estimate undercounts by at most ``N / (k+1)``,
  so with ``k = 1000`` a product is reported when its estimate reaches the lower
  threshold, which catches every product above the upper one and none below the
  lower one. Only the small summaries are shuffled, never one row per distinct name.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopvalue.session import materialize

# Ship this module's code with the pandas function, so workers need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

QUINTILE_POINTS = [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]


def approx_quantile_edges(df: DataFrame, value_col: str, accuracy: int = 10_000) -> DataFrame:
    """Rows ``(j, edge)`` for j = 0..5: approximate value quintile edges of ``value_col``."""
    dtype = df.schema[value_col].dataType
    edges = df.agg(F.percentile_approx(value_col, QUINTILE_POINTS, accuracy).alias("__e"))
    return edges.select(F.posexplode("__e").alias("j", "edge")).select(
        F.col("j").cast("int").alias("j"), F.col("edge").cast(dtype).alias("edge")
    )


def approx_distinct_by(df: DataFrame, group_col: str, value_col: str, out_col: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ``value_col`` per ``group_col`` (relative standard error ``rsd``)."""
    return df.groupBy(group_col).agg(F.approx_count_distinct(value_col, rsd).cast("long").alias(out_col))


SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("item", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("total", T.LongType()),
    ]
)


def _summaries(k: int):
    def summarise(batches):
        counts = None
        for pdf in batches:
            c = pdf["item"].dropna().value_counts()
            counts = c if counts is None else counts.add(c, fill_value=0)
        if counts is None or counts.empty:
            return
        total = int(counts.sum())
        if len(counts) > k:
            cut = counts.nlargest(k + 1).iloc[-1]
            counts = counts[counts > cut] - cut
        yield pd.DataFrame(
            {"item": counts.index.astype(str), "count": counts.values.astype("int64"), "total": 0}
        )
        yield pd.DataFrame({"item": [None], "count": [0], "total": [total]})

    return summarise


def heavy_hitters(df: DataFrame, item_col: str, share: float = 0.01, slack: float = 0.001) -> DataFrame:
    """Items holding at least ``share`` of the non-null rows, found in one pass.

    Reported: every item with true count >= ``share * N``; none below
    ``(share - slack) * N``; each estimate within ``slack * N`` below the true count.
    Columns: item_col, lines.
    """
    k = int(1 / slack)
    summaries = df.select(F.col(item_col).alias("item")).mapInPandas(_summaries(k), SUMMARY_SCHEMA)
    # Both the total and the items come from these few rows, so the data are read once.
    merged = materialize(summaries.groupBy("item").agg(F.sum("count").alias("count"), F.sum("total").alias("total")))
    n = merged.where(F.col("item").isNull()).agg(F.sum("total")).scalar()
    threshold = (F.lit(share - slack) * n).cast("double")
    return merged.where(F.col("item").isNotNull() & (F.col("count") >= threshold)).select(
        F.col("item").alias(item_col), F.col("count").cast("long").alias("lines")
    )
