"""Sinks and readers of scored customers: the results table and the CSV export.

The two sinks differ on purpose. The results table stores the id as text, rounds
the euro amount half up to two places and stamps the load time; the CSV export keeps
the nine result columns as computed, with a header, for the dashboard. Both are
published tables (see :mod:`shopvalue.sources.store`): each write replaces what
readers see, and a stopped write leaves the previous contents in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopvalue.sources.store import current_version, publish, read_published
from shopvalue.sources.tables import MONEY, RESULT_COLUMNS

# Schema of the CSV export as read back: rfm_score stays text.
RESULTS_CSV_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("recency", T.IntegerType()),
        T.StructField("frequency", T.IntegerType()),
        T.StructField("monetary", T.DoubleType()),
        T.StructField("r_score", T.IntegerType()),
        T.StructField("f_score", T.IntegerType()),
        T.StructField("m_score", T.IntegerType()),
        T.StructField("rfm_score", T.StringType()),
        T.StructField("segment", T.StringType()),
    ]
)

# Schema of the results table.
RESULTS_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("recency", T.IntegerType()),
        T.StructField("frequency", T.IntegerType()),
        T.StructField("monetary", MONEY),
        T.StructField("r_score", T.IntegerType()),
        T.StructField("f_score", T.IntegerType()),
        T.StructField("m_score", T.IntegerType()),
        T.StructField("rfm_score", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

# Any text comes back as it was: quotes, line breaks, outer spaces, empty and null.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_WRITE_OPTIONS = {**CSV_OPTIONS, "emptyValue": '""'}
CSV_READ_OPTIONS = {**CSV_OPTIONS, "emptyValue": "", "multiLine": "true", "enforceSchema": "false"}


def results_table_rows(scored: DataFrame) -> DataFrame:
    """The stored form: id as decimal text, monetary rounded half up, created_at now."""
    return scored.select(
        F.col("customer_id").cast("long").cast("string").alias("customer_id"),
        F.col("recency").cast("int").alias("recency"),
        F.col("frequency").cast("int").alias("frequency"),
        F.round(F.col("monetary").cast("decimal(38,10)"), 2).cast(MONEY).alias("monetary"),
        F.col("r_score").cast("int").alias("r_score"),
        F.col("f_score").cast("int").alias("f_score"),
        F.col("m_score").cast("int").alias("m_score"),
        F.col("rfm_score").cast("string").alias("rfm_score"),
        F.col("segment").cast("string").alias("segment"),
        F.current_timestamp().alias("created_at"),
    )


def write_results(scored: DataFrame, table_root: str) -> str:
    """Replace the results table at ``table_root`` with ``scored`` in stored form."""
    return publish(results_table_rows(scored), table_root)


def read_results(spark: SparkSession, table_root: str) -> DataFrame:
    """The current contents of the results table."""
    return read_published(spark, table_root, schema=RESULTS_TABLE_SCHEMA)


def stored_segments(given: DataFrame, table_root: str | None) -> DataFrame:
    """The scored-customer table published at ``table_root``; before its first version, ``given``."""
    spark = given.sparkSession
    if table_root is None or current_version(spark, table_root) is None:
        return given
    return read_published(spark, table_root, schema=given.schema)


def write_results_csv(scored: DataFrame, export_root: str) -> str:
    """Replace the CSV export: a header and the nine result columns in fixed order."""
    return publish(scored.select(*RESULT_COLUMNS), export_root, "csv", CSV_WRITE_OPTIONS)


def read_results_csv(spark: SparkSession, export_root: str, schema: T.StructType = RESULTS_CSV_SCHEMA) -> DataFrame:
    """The current CSV export, read with a fixed schema (no type inference)."""
    return read_published(spark, export_root, "csv", schema, CSV_READ_OPTIONS)
