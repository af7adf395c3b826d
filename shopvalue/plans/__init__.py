"""Jobs: ``job(spark, base_dir, ...) -> DataFrame``, one per business question.

Each module also holds reference SQL (DuckDB dialect) stating the results of its
jobs directly over the base tables, used by the tests.
"""
