"""Customer-value (RFM) analytics for retail transactions, built on Spark DataFrames.

Sub-packages:

* ``sources``   - fixed-schema readers for the shop tables, exchange-rate documents,
  result sinks (table, CSV) and the parallel JDBC reader.
* ``functions`` - column expressions: segment rules, fixed score bands, colour and
  action lookups, label formatting, case- and accent-insensitive text keys.
* ``operators`` - DataFrame-to-DataFrame building blocks: spend joins, clean order
  lines, RFM measures, distributed ranking and exact quantile binning, reports,
  dashboard tables, tag maintenance and integrity checks.
* ``plans``     - end-to-end jobs that read a folder of shop tables and return the
  result of one business question (``job(spark, base_dir) -> DataFrame``).
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
