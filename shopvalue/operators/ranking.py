"""Distributed global ranking.

Quantile scoring needs every customer's position 1..n in one global order, with ties
broken by a unique key. ``row_number()`` over an unpartitioned window would pull all
rows into a single task, so rows are ranked in three steps instead:

1. range-partition on the full ordering key (value plus unique key, so a value held by
   a third of all rows is still split across many partitions) and sort each partition;
2. store each row's partition number and position inside its partition, and freeze
   the result with a reliable checkpoint, so every later job sees the same partitions;
3. count rows per partition (one small row per partition reaches the driver), turn
   the counts into prefix offsets, and add ``offset[partition] + position``.

A small input simply gets one partition.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopvalue.session import materialize

ROWS_PER_PARTITION = 1_000_000

# Groups whose statistics every task may hold: some 10 MB.
GROUPS_SENT = 100_000

_PART = "__rank_part"
_POS = "__rank_pos"


def _order(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in cols]


def global_rank(
    df: DataFrame,
    order_by: Sequence[str | Column],
    rank_col: str = "rank",
    *,
    count: int | None = None,
    rows_per_partition: int = ROWS_PER_PARTITION,
) -> DataFrame:
    """Add ``rank_col``: 1..n in ascending ``order_by`` order (nulls first).

    ``order_by`` must identify rows uniquely (end it with a key column), so that the
    ranks are a permutation of 1..n and do not depend on partitioning or row order.
    ``count`` may pass an already known row count.
    """
    n = df.count() if count is None else count
    order = _order(order_by)
    parts = max(1, math.ceil(n / rows_per_partition))
    ranged = (
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn(_PART, F.spark_partition_id())
        # monotonically_increasing_id() is partition index << 33 plus the row's
        # position inside the partition; keep only the position.
        .withColumn(_POS, F.monotonically_increasing_id() - F.shiftleft(F.col(_PART).cast("long"), 33))
    )
    frozen = materialize(ranged)
    counts = dict(frozen.groupBy(_PART).agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, running = [], 0
    for part in range(max(counts, default=-1) + 1):
        offsets.append(running)
        running += counts.get(part, 0)
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets or [0]]), F.col(_PART) + 1)
    return frozen.withColumn(rank_col, offset + F.col(_POS) + 1).drop(_PART, _POS)


def group_rank(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str | Column],
    rank_col: str = "rank",
    size_col: str = "group_size",
    **kwargs,
) -> DataFrame:
    """Add ``rank_col`` (1..n inside each group) and ``size_col`` (the group's n).

    The groups are ranked as one global order ``(group_by, order_by)``, so a group
    holding most rows is still spread over many partitions; a group's first global
    rank and its size come from one small per-group aggregate joined back.
    """
    ranked = global_rank(df, [*group_by, *order_by], "__global_rank", **kwargs)
    stats = ranked.groupBy(*group_by).agg(
        F.min("__global_rank").alias("__first_rank"),
        F.count(F.lit(1)).alias(size_col),
    )
    joined = join_null_safe(ranked, sent_if_few(stats), group_by)
    return joined.withColumn(rank_col, F.col("__global_rank") - F.col("__first_rank") + 1).drop(
        "__global_rank", "__first_rank"
    )


def sent_if_few(groups: DataFrame) -> DataFrame:
    """One row per group, marked for broadcast if there are at most ``GROUPS_SENT``.

    One country or month may hold most rows, which a join by key would send to one task.
    Beyond that number of groups the join shuffles, and adaptive execution splits hot keys.
    """
    groups = materialize(groups)
    return F.broadcast(groups) if groups.count() <= GROUPS_SENT else groups


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null matches null (a null country is one group)."""
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys]
    out = left.join(renamed, cond, how)
    return out.drop(*[f"__r_{k}" for k in keys])
