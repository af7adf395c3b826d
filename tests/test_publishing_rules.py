"""Publishing to a stable place, complete commits, large ranks and lapsed buyers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, data_dir
from shopvalue.operators import integrity
from shopvalue.operators.binning import rank_bin
from shopvalue.operators.rfm import lapsed_buyers
from shopvalue.plans import reports, scoring
from shopvalue.session import published_path
from shopvalue.sources import store
from shopvalue.sources.rates import rate_from_payload


@pytest.mark.parametrize("n", [600_000_000, 2_147_000_000, 3_000_000_000])
def test_bins_of_hundreds_of_millions_of_ranks(spark, n):
    ranks = spark.createDataFrame([(1,), (n // 2,), (n,)], "rank long")
    size = F.lit(n) if n > 2**31 else F.lit(n).cast("int")
    assert [r[0] for r in ranks.select(rank_bin(F.col("rank"), size)).collect()] == [0, 2, 4]


def test_published_place_depends_on_job_and_source_only(spark):
    place = published_path(spark, "results", "/data/shop")
    assert place == published_path(spark, "results", "/data/shop/")
    assert place.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert len({place, published_path(spark, "results", "/data/other"), published_path(spark, "tags", "/data/shop")}) == 3


def test_a_commit_that_stops_half_way_is_repeated(spark, tmp_path, monkeypatch):
    root, rows = str(tmp_path / "table"), spark.range(3)
    files = store._fs

    class Stopped(Exception):
        pass

    def stop_before_rename(session, path):
        fs, hpath = files(session, path)

        class Store:
            def __getattr__(self, name):
                return getattr(fs, name)

            def rename(self, *paths):
                raise Stopped

        return Store(), hpath

    monkeypatch.setattr(store, "_fs", stop_before_rename)
    with pytest.raises(Stopped):
        store.publish(rows, root, version="epoch-1")
    monkeypatch.setattr(store, "_fs", files)
    assert store.committed(spark, root) == []
    store.publish(rows, root, version="epoch-1")
    assert store.committed(spark, root) == ["epoch-1"]
    assert store.read_published(spark, root).count() == 3


def test_only_lapsed_buyers_are_listed(spark):
    def day(n, hour=0):
        return dt.datetime(2011, 1, 1, hour) + dt.timedelta(days=n)

    # Usual gaps of 10 days; silent for exactly 20 days, an hour longer, and one invoice only.
    rows = [(1, "a", day(0)), (1, "b", day(10)), (2, "c", day(0)), (2, "d", day(10)), (2, "e", day(9, 23)), (3, "f", day(0)), (4, "g", day(30))]
    invoices = spark.createDataFrame(rows, "customer_id long, invoice_no string, invoice_date timestamp_ntz")
    customers = spark.createDataFrame([(n, "X") for n in (1, 2, 3, 4)], "customer_id long, country string")
    found = lapsed_buyers(invoices, customers).collect()
    assert [(r.customer_id, r.invoices, r.mean_gap_days, r.recency) for r in found] == [(2, 3, 5.0, 20)]


def test_only_whole_json_documents_give_a_rate(spark):
    good = '{"rates": {"EUR": 1.2}}'
    spoilt = [f"{good}{rest}" for rest in (" trailing", "] x", "} x", ', {"a": 1}', ', "a": 1', " {}")]
    payloads = spark.createDataFrame([(p,) for p in [good, f" {good}\n", *spoilt, None, "", "<html>"]], "payload string")
    found = [r[0] for r in payloads.select(rate_from_payload(F.col("payload"))).collect()]
    assert found == [1.2, 1.2] + [None] * 9


def test_merge_and_refresh_replace_the_same_table(spark, tmp_path):
    folder, root = data_dir("sf0.001"), str(tmp_path / "segments")
    merged = {r.customer_id: r for r in scoring.results_upsert_merge(spark, folder, root).collect()}
    reports.refresh_recency_scores(spark, folder, root)
    stored = store.read_published(spark, root).collect()
    assert len(stored) == len(merged)
    # The refresh changes nothing but the recency score of what the merge has stored.
    assert all(r.asDict() | {"r_score": 0} == merged[r.customer_id].asDict() | {"r_score": 0} for r in stored)
    assert any(r.r_score != merged[r.customer_id].r_score for r in stored)


def test_reports_of_the_script_can_be_read_back(spark, tmp_path):
    folder, home = data_dir("sf0.001"), str(tmp_path / "reports")
    counts = reports.advanced_report_script(spark, folder, str(tmp_path / "segments"), home).collect()
    sql = {
        "top_customers": reports.TOP_CUSTOMERS_SQL,
        "country_revenue": reports.COUNTRY_REVENUE_SQL,
        "top_products": reports.TOP_PRODUCTS_SQL,
        "above_average_customers": reports.ABOVE_AVERAGE_CUSTOMERS_SQL,
        "ranked_customers": reports.RANKED_CUSTOMERS_SQL,
        "customer_rfm_view": reports.CUSTOMER_RFM_VIEW_SQL,
        "threshold_scores": reports.THRESHOLD_SCORES_SQL,
    }
    assert {r.step for r in counts} == {*sql, "refresh_recency_scores"}
    for name, query in sql.items():
        assert_same_rows(store.read_published(spark, f"{home}/{name}"), folder, query)


def test_quarantined_rows_keep_types_nulls_and_microseconds(spark):
    at = dt.datetime(2011, 1, 1, 9, 0, 0, 123456)
    customers = spark.createDataFrame([(1,)], "customer_id long")
    invoices = spark.createDataFrame(
        [("a", 1, at), ("b", None, at), ("c", 9, at)], "invoice_no string, customer_id long, invoice_date timestamp_ntz"
    )
    failed = sorted(map(tuple, integrity.quarantined_invoices(customers, invoices).collect()), key=str)
    assert failed == [("b", None, at, "null_customer"), ("c", 9, at, "unknown_customer")]
    lines = spark.createDataFrame(
        [("a", "X", 1, 2, 2), ("a", None, None, 2, 2), ("z", "Y", None, 1, 1)],
        "invoice_no string, product_name string, quantity int, unit_price int, line_total int",
    )
    failed = sorted(map(tuple, integrity.quarantined_order_items(invoices, lines).collect()), key=str)
    assert failed == [
        ("a", None, None, 2, 2, "null_measure"),
        ("z", "Y", None, 1, 1, "null_measure"),
        ("z", "Y", None, 1, 1, "unknown_invoice"),
    ]


def test_rows_that_share_a_key(spark):
    rows = [(1, "a", 1), (1, "a", 2), (1, None, 3), (1, None, 3), (2, "a", 5), (None, "b", 6)]
    df = spark.createDataFrame(rows, "k int, name string, v int")
    assert sorted(r.v for r in integrity.key_violations(df, ["k", "name"]).collect()) == [1, 2, 3, 3]
    assert integrity.key_violations(df, ["v"]).select("k").distinct().count() == 1
    assert integrity.key_violations(df.limit(0), ["k"]).count() == 0
