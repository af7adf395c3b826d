"""Jobs that write scored customers to their sinks and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shopvalue.session import published_path
from shopvalue.sources.results import (
    RESULTS_CSV_SCHEMA,
    read_results,
    read_results_csv,
    write_results,
    write_results_csv,
)
from shopvalue.sources.tables import MONEY, RESULT_COLUMNS, Shop

# The export read back with money as the stored decimal.
EXPORT_SCHEMA = T.StructType(
    [T.StructField(f.name, MONEY if f.name == "monetary" else f.dataType) for f in RESULTS_CSV_SCHEMA.fields]
)


def results_table_write(spark: SparkSession, base_dir: str, table_root: str | None = None) -> DataFrame:
    """Replace the results table with the stored scored customers and read it back."""
    scored = Shop(spark, base_dir).rfm_segments.select(*RESULT_COLUMNS)
    root = table_root or published_path(spark, "results_table", base_dir)
    write_results(scored, root)
    return read_results(spark, root)


def results_csv_write(spark: SparkSession, base_dir: str, export_root: str | None = None) -> DataFrame:
    """Replace the CSV export with the stored scored customers and read it back."""
    scored = Shop(spark, base_dir).rfm_segments
    root = export_root or published_path(spark, "results_csv", base_dir)
    write_results_csv(scored, root)
    return read_results_csv(spark, root, EXPORT_SCHEMA)


RESULTS_CSV_WRITE_SQL = """
SELECT customer_id, recency, frequency, monetary, r_score, f_score, m_score, rfm_score, segment FROM rfm_segments
"""

RESULTS_TABLE_WRITE_SQL = """
SELECT CAST(customer_id AS VARCHAR) AS customer_id, recency, frequency, monetary, r_score, f_score, m_score,
       rfm_score, segment FROM rfm_segments
"""
