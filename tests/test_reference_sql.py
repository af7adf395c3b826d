"""Every job against the reference SQL that states its result, on two data folders."""

import pytest

from compare import assert_same_rows, data_dir
from shopvalue.plans import  publishing, scoring, tags


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_results_table_write_matches_apart_from_load_time(spark, folder):
    df = publishing.results_table_write(spark, data_dir(folder)).drop("created_at")
    assert_same_rows(df, data_dir(folder), publishing.RESULTS_TABLE_WRITE_SQL)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_upsert_merge_matches_apart_from_merge_time(spark, folder):
    df = scoring.results_upsert_merge(spark, data_dir(folder)).drop("created_at")
    assert_same_rows(df, data_dir(folder), scoring.RESULTS_UPSERT_MERGE_SQL)
