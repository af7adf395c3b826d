"""Streaming refreshes over landed arrival files equal the batch results."""

import tempfile

import pytest
from pyspark.sql import functions as F

import shop_fixture as shop
from shopvalue.operators.arrival import late_arrivals
from shopvalue.operators.rfm import rfm_metrics, rfm_pipeline
from shopvalue.operators.tags import add_tags
from shopvalue.streaming.arrivals import invoice_arrival_rows
from shopvalue.streaming.late import refresh_late_invoices
from shopvalue.streaming.measures import current_measures, refresh_measures, refresh_scores
from shopvalue.streaming.revenue import refresh_daily_revenue
from shopvalue.streaming.tag_requests import refresh_tags


def land(rows, landing, groups, start=0):
    """Write each group of invoice numbers as one arrival file, in order."""
    for i, group in enumerate(groups, start=start):
        rows.where(F.col("invoice_no").isin(group)).repartition(1).sortWithinPartitions("loaded_at").write.parquet(
            f"{landing}/arrival-{i:05d}"
        )


ORDER = [["A2", "E1", "F2"], ["D1", "C1", "F1"], ["B1", "X1"], ["A1", "H1"]]


def sorted_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_measures_and_scores_after_restart(spark):
    c, i, items = shop.customers(spark), shop.invoices(spark), shop.order_items(spark)
    arrivals = invoice_arrival_rows(i, items)
    base = tempfile.mkdtemp(dir="/tmp")
    land(arrivals, f"{base}/landing", ORDER[:2])
    refresh_measures(spark, f"{base}/landing", f"{base}/work")
    land(arrivals, f"{base}/landing", ORDER[2:], start=2)
    scores = refresh_scores(spark, f"{base}/landing", c, 1.16, f"{base}/work")
    assert sorted_rows(current_measures(spark, f"{base}/work", c)) == sorted_rows(rfm_metrics(c, i, items))
    assert sorted_rows(scores) == sorted_rows(rfm_pipeline(c, i, items, 1.16))


def test_daily_revenue_corrects_old_days(spark):
    i, items = shop.invoices(spark), shop.order_items(spark)
    base = tempfile.mkdtemp(dir="/tmp")
    land(invoice_arrival_rows(i, items), f"{base}/landing", ORDER)
    out = {r.day.isoformat(): (r.invoices, r.revenue) for r in refresh_daily_revenue(spark, f"{base}/landing", base).collect()}
    assert out["2011-12-09"] == (1, 150)
    assert out["2011-12-20"] == (1, None)
    assert out["2011-11-01"] == (2, 70)
    assert len(out) == 9


def test_late_invoices_match_batch_definition(spark):
    i, items = shop.invoices(spark), shop.order_items(spark)
    base = tempfile.mkdtemp(dir="/tmp")
    # Arrival order differs from sale order; load stamps follow the landing order.
    order = [no for group in ORDER for no in group]
    stamped = i.withColumn(
        "loaded_at",
        F.timestamp_seconds(F.lit(1325376000) + F.array_position(F.array(*[F.lit(x) for x in order]), F.col("invoice_no")) * 60),
    )
    rows = invoice_arrival_rows(stamped, items)
    land(rows, f"{base}/landing", ORDER[:2])
    refresh_late_invoices(spark, f"{base}/landing", base, files_per_batch=1)
    land(rows, f"{base}/landing", ORDER[2:], start=2)
    got = sorted_rows(refresh_late_invoices(spark, f"{base}/landing", base, files_per_batch=1))
    assert got == sorted_rows(late_arrivals(stamped))
    assert {r[0] for r in got} == {"E1", "F2", "D1", "F1", "A1", "H1"}


def test_tag_requests_stream_equals_batch(spark):
    names = ["regulier", "Export", None, "EXPORT", "Straße", "STRASSE", "  VIP", ""]
    requests = shop.tag_requests(spark, names)
    base = tempfile.mkdtemp(dir="/tmp")
    for k, ids in enumerate([[1, 2, 3], [4, 5], [6, 7, 8]]):
        requests.where(F.col("request_id").isin(ids)).repartition(1).write.parquet(f"{base}/landing/arrival-{k:05d}")
    got = refresh_tags(spark, f"{base}/landing", shop.tags(spark), base, files_per_batch=1)
    assert sorted_rows(got) == sorted_rows(add_tags(shop.tags(spark), requests))


@pytest.mark.parametrize("files_per_batch", [1, 3, 100])
def test_uploads_in_parts_with_overlapping_times(spark, files_per_batch):
    """Rows of one upload are dealt over files at random, so batches cut across its times."""
    i = shop.invoices(spark).withColumn("loaded_at", F.timestamp_seconds(F.lit(1325376000) + F.pmod(F.xxhash64("invoice_no"), F.lit(7)) * 60))
    rows = invoice_arrival_rows(i, shop.order_items(spark))
    requests = shop.tag_requests(spark, ["Zoo", "ZOO", "new", "Straße", "STRASSE", "NEW", "zoo", None, "vip"])
    base = tempfile.mkdtemp(dir="/tmp")
    middle = F.lit(1325376000 + 180)
    for upload, early in enumerate((True, False)):
        rows.where((F.unix_seconds("loaded_at") <= middle) == early).repartition(5).write.parquet(f"{base}/invoices/{upload}")
        late = refresh_late_invoices(spark, f"{base}/invoices", base, files_per_batch=files_per_batch)
        requests.where((F.col("request_id") <= 5) == early).repartition(4).write.parquet(f"{base}/requests/{upload}")
        grown = refresh_tags(spark, f"{base}/requests", shop.tags(spark), base, files_per_batch=files_per_batch)
    assert sorted_rows(late) == sorted_rows(late_arrivals(i)) != []
    assert sorted_rows(grown) == sorted_rows(add_tags(shop.tags(spark), requests))
    assert sorted_rows(refresh_late_invoices(spark, f"{base}/invoices", base)) == sorted_rows(late)
    assert sorted_rows(refresh_tags(spark, f"{base}/requests", shop.tags(spark), base)) == sorted_rows(grown)


def test_compacted_log_reads_like_the_full_log(spark):
    from shopvalue.sources.store import publish
    from shopvalue.streaming.runner import compact_updates, epoch_name, latest_rows

    root = tempfile.mkdtemp(dir="/tmp") + "/log"
    for epoch, rows in enumerate([[(1, 10), (2, 20)], [(2, 21)], [(3, 30), (1, 11)]]):
        df = spark.createDataFrame(rows, "k long, v long").withColumn("epoch", F.lit(epoch).cast("long"))
        publish(df, root, version=epoch_name(epoch))
    full = sorted_rows(latest_rows(spark, root, ["k"]))
    compact_updates(spark, root, ["k"], min_epochs=1)
    publish(
        spark.createDataFrame([(3, 31)], "k long, v long").withColumn("epoch", F.lit(3).cast("long")),
        root,
        version=epoch_name(3),
    )
    assert full == [(1, 11), (2, 21), (3, 30)]
    assert sorted_rows(latest_rows(spark, root, ["k"])) == [(1, 11), (2, 21), (3, 31)]
