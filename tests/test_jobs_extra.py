"""Jobs without a fixed result: checked against brute force and their own laws."""

import pandas as pd
import pytest

from compare import data_dir
from shopvalue.plans import reports, scoring, tags


def test_report_script_counts_every_step(spark, tmp_path):
    folder = data_dir("sf0.001")
    counts = {r.step: r.rows for r in reports.advanced_report_script(spark, folder, str(tmp_path / "t")).collect()}
    assert counts == {
        "top_customers": reports.top_customers(spark, folder).count(),
        "country_revenue": reports.country_revenue(spark, folder).count(),
        "top_products": reports.top_products(spark, folder).count(),
        "above_average_customers": reports.above_average_customers(spark, folder).count(),
        "ranked_customers": reports.ranked_customers(spark, folder).count(),
        "customer_rfm_view": reports.customer_rfm_view(spark, folder).count(),
        "threshold_scores": reports.threshold_scores(spark, folder).count(),
        "refresh_recency_scores": reports.refresh_recency_scores(spark, folder, str(tmp_path / "r")).count(),
    }


@pytest.mark.parametrize("job", [scoring.results_upsert_merge, tags.tag_maintenance_run])
def test_reruns_give_the_same_rows(spark, tmp_path, job):
    folder = data_dir("odd")
    root = str(tmp_path / "published")
    first = job(spark, folder, root).drop("created_at").toPandas()
    second = job(spark, folder, root).drop("created_at").toPandas()
    key = list(first.columns)
    pd.testing.assert_frame_equal(
        first.sort_values(key).reset_index(drop=True), second.sort_values(key).reset_index(drop=True)
    )


def test_batch_run_publishes_table_and_export(spark, tmp_path):
    from shopvalue.sources.results import read_results, read_results_csv

    root = str(tmp_path / "rfm")
    scored = scoring.rfm_batch_run(spark, data_dir("sf0.001"), root)
    table = read_results(spark, f"{root}/results_table")
    export = read_results_csv(spark, f"{root}/results_csv")
    assert table.count() == export.count() == scored.count()
    assert dict(table.dtypes)["customer_id"] == "string"
    scoring.rfm_batch_run(spark, data_dir("sf0.001"), root)
    assert read_results(spark, f"{root}/results_table").count() == scored.count()
