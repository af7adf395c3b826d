"""Parallel extraction of a database table over JDBC.

The batch job's input lives in a relational database. Reading it through one
connection would serialise the whole extract, so the table is read in ranges of an
orderable column, one task and one connection per range. The ranges are built as
explicit predicates that tile the column's domain exactly: each row matches one
predicate, borders belong to one side only, and rows whose column is null get a
range of their own.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def _literal(value) -> str:
    if isinstance(value, dt.datetime):
        return f"TIMESTAMP '{value.isoformat(sep=' ')}'"
    if isinstance(value, dt.date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        return "'" + value.replace("'", "''") + "'"
    return repr(value)


def range_predicates(column: str, bounds: Sequence) -> list[str]:
    """Predicates that split ``column`` at the sorted ``bounds``, nulls included once.

    With bounds ``b1 < ... < bk`` the ranges are ``< b1``, ``[b1, b2)``, ...,
    ``>= bk`` and ``IS NULL``; together they cover every row exactly once.
    """
    cuts = sorted(set(bounds))
    if not cuts:
        return [f"{column} IS NOT NULL", f"{column} IS NULL"]
    preds = [f"{column} < {_literal(cuts[0])}"]
    for lo, hi in zip(cuts, cuts[1:]):
        preds.append(f"{column} >= {_literal(lo)} AND {column} < {_literal(hi)}")
    preds.append(f"{column} >= {_literal(cuts[-1])}")
    preds.append(f"{column} IS NULL")
    return preds


def even_bounds(low, high, parts: int) -> list:
    """``parts - 1`` evenly spaced cut points strictly inside ``[low, high]``."""
    if parts <= 1 or low is None or high is None or low == high:
        return []
    step = (high - low) / parts
    cuts = [low + step * i for i in range(1, parts)]
    if isinstance(low, int) and isinstance(high, int):
        cuts = [int(c) for c in cuts]
    return sorted({c for c in cuts if low < c <= high})


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    num_partitions: int = 8,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel ranges of ``partition_column``.

    The column's minimum and maximum are fetched by one pushed-down query; the
    ranges come from :func:`range_predicates`, so the result does not depend on the
    number of ranges. Without a partition column the table is read by one task.
    """
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    bounds_query = f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) b"
    row = {k.lower(): v for k, v in spark.read.jdbc(url, bounds_query, properties=props).first().asDict().items()}
    cuts = even_bounds(row["lo"], row["hi"], num_partitions)
    return spark.read.jdbc(url, table, predicates=range_predicates(partition_column, cuts), properties=props)
