"""The command line finds every job and runs one."""

from compare import data_dir
from shopvalue import cli


def test_every_plan_job_is_listed():
    names = set(cli.jobs())
    assert {"rfm_batch_run", "top_customers", "dashboard_refresh", "integrity_report", "add_tags"} <= names
    assert all(not n.startswith("_") for n in names)


def test_run_and_publish(spark, tmp_path, capsys):
    assert cli.main(["country_customer_counts", data_dir("sf0.001"), "--out", str(tmp_path / "out")]) == 0
    from shopvalue.sources.store import read_published

    assert read_published(spark, str(tmp_path / "out")).count() > 0
