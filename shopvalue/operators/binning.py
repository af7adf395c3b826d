"""Exact value quintile bins with merged duplicate edges.

With ``n`` values sorted as ``x[0] <= ... <= x[n-1]``, edge ``j`` (``j = 0..5``) sits at
position ``j(n-1)/5``, linearly interpolated between ``x[p]`` and ``x[p+1]`` where
``p, m = divmod(j(n-1), 5)``. Equal edges merge, and a value's bin is the number of
distinct edges ``e`` with ``x[0] < e < value``, so 0..4; one distinct value gives bin 0.

All arithmetic is exact: edges are kept multiplied by five,
``5*e = 5*x[p] + m*(x[p+1] - x[p])``, and compared with ``5*value``, which stays in
integers or decimals. Only the at most twelve order statistics around the edges are
fetched from the ranked values; no value list is gathered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopvalue.operators.ranking import global_rank, group_rank, join_null_safe, sent_if_few

QUINTILES = 5


def edge_positions(n: int, q: int = QUINTILES) -> list[tuple[int, int]]:
    """``(p, m)`` for every edge ``j = 0..q``: ``j(n-1) = q*p + m``."""
    return [divmod(j * (n - 1), q) for j in range(q + 1)]


def needed_ranks(n: int, q: int = QUINTILES) -> list[int]:
    """1-based ranks whose values determine the edges."""
    ranks = set()
    for p, m in edge_positions(n, q):
        ranks.add(p + 1)
        if m:
            ranks.add(p + 2)
    return sorted(ranks)


def scaled_edges(value_at_rank: dict, n: int, q: int = QUINTILES) -> list:
    """The ``q+1`` edges multiplied by ``q``, from the values at ``needed_ranks``."""
    out = []
    for p, m in edge_positions(n, q):
        lo = value_at_rank[p + 1]
        out.append(q * lo + (m * (value_at_rank[p + 2] - lo) if m else 0))
    return out


def interior_edges(scaled: Sequence) -> list:
    """Distinct scaled edges strictly above the minimum, ascending."""
    return sorted({e for e in scaled if e > scaled[0]})


def bin_from_edges(value: Column, edges: Sequence, q: int = QUINTILES) -> Column:
    """Number of literal scaled edges below ``q * value``."""
    flags = [F.when(F.lit(q) * value > F.lit(e), 1).otherwise(0) for e in edges]
    total = F.lit(0)
    for flag in flags:
        total = total + flag
    return total.cast("int")


def rank_bin(rank: Column, n: Column | int, q: int = QUINTILES) -> Column:
    """Bin of a rank among the ranks 1..n, whose edges are ``1 + j(n-1)/q``.

    Ranks are distinct, so the edges never merge for n >= 2, and ``bin = #{j in 1..q-1:
    j(n-1) < q(rank-1)}``; n = 1 gives 0.
    """
    # 64-bit throughout: the products exceed 32 bits from about 500 million ranks on.
    last = (n if isinstance(n, Column) else F.lit(n)).cast("long") - 1
    before = rank.cast("long") - 1
    total = F.lit(0)
    for j in range(1, q):
        total = total + F.when(last * j < before * q, 1).otherwise(0)
    return total.cast("int")


def ordinal_rank(
    df: DataFrame, value_col: str, tie_break: str = "customer_id", rank_col: str = "rank", **rank_kwargs
) -> DataFrame:
    """Add ``rank_col``: positions 1..n by ``value_col`` ascending, ties in ``tie_break`` order.

    Equal values get different ranks (lower keys first), so the ranks are a
    permutation of 1..n; distributed as described in :mod:`shopvalue.operators.ranking`.
    """
    return global_rank(df, [value_col, tie_break], rank_col, **rank_kwargs)


def quantile_bin(
    df: DataFrame,
    value_col: str,
    key_col: str,
    bin_col: str = "bin",
    *,
    count: int | None = None,
    q: int = QUINTILES,
    **rank_kwargs,
) -> DataFrame:
    """Add ``bin_col``: the value-quintile bin of ``value_col`` over all rows.

    ``key_col`` must be unique; it only makes the ranking deterministic. ``df`` should
    be materialised, since it is read more than once.
    """
    n = df.count() if count is None else count
    if n == 0:
        return df.withColumn(bin_col, F.lit(0).cast("int"))
    ranked = global_rank(df.select(key_col, value_col), [value_col, key_col], "__r", count=n, **rank_kwargs)
    wanted = needed_ranks(n, q)
    rows = ranked.where(F.col("__r").isin(wanted)).select("__r", value_col).collect()
    values = {r["__r"]: r[value_col] for r in rows}
    edges = interior_edges(scaled_edges(values, n, q))
    return df.withColumn(bin_col, bin_from_edges(F.col(value_col), edges, q))


def grouped_quantile_bin(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    key_col: str,
    bin_col: str = "bin",
    *,
    q: int = QUINTILES,
    **rank_kwargs,
) -> DataFrame:
    """Add ``bin_col``: the value-quintile bin of ``value_col`` within each group.

    Every group gets its own edges. Groups are ranked together in one distributed
    order, at most ``2(q+1)`` order statistics per group are kept, and the per-group
    edges (one small row per group) are joined back on the group key, null-safe.
    """
    ranked = group_rank(
        df.select(*group_cols, key_col, value_col),
        group_cols,
        [value_col, key_col],
        "__gr",
        "__n",
        **rank_kwargs,
    )
    n = F.col("__n")
    pos = [(F.floor(F.lit(j) * (n - 1) / q), F.pmod(F.lit(j) * (n - 1), F.lit(q))) for j in range(q + 1)]
    keep = F.lit(False)
    for p, m in pos:
        keep = keep | (F.col("__gr") == p + 1) | ((m > 0) & (F.col("__gr") == p + 2))
    stats = (
        ranked.where(keep)
        .groupBy(*group_cols, "__n")
        .agg(F.map_from_entries(F.collect_list(F.struct(F.col("__gr"), F.col(value_col)))).alias("__x"))
    )
    x = F.col("__x")
    scaled = []
    for p, m in pos:
        lo = F.element_at(x, (p + 1).cast("long"))
        hi = F.element_at(x, (p + 2).cast("long"))
        scaled.append(F.lit(q) * lo + F.when(m > 0, m * (hi - lo)).otherwise(F.lit(0)))
    edges = stats.select(*group_cols, *[e.alias(f"__e{j}") for j, e in enumerate(scaled)])
    joined = join_null_safe(df, sent_if_few(edges), group_cols, "left")
    value = F.lit(q) * F.col(value_col)
    total = F.lit(0)
    for k in range(1, q):
        fresh = F.col(f"__e{k}") > F.col(f"__e{k - 1}")
        total = total + F.when(fresh & (value > F.col(f"__e{k}")), 1).otherwise(0)
    return joined.withColumn(bin_col, total.cast("int")).drop(*[f"__e{j}" for j in range(q + 1)])


def grouped_rank_bin(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    rank_col: str,
    bin_col: str,
    *,
    q: int = QUINTILES,
    **rank_kwargs,
) -> DataFrame:
    """Add the rank 1..n inside each group and the bin of that rank."""
    ranked = group_rank(df, group_cols, order_by, rank_col, "__n", **rank_kwargs)
    return ranked.withColumn(bin_col, rank_bin(F.col(rank_col), F.col("__n"), q)).drop("__n")
