"""Operators on the small hand-made shop, against answers worked out by hand."""

from decimal import Decimal

import pytest

import shop_fixture as shop
from shopvalue.operators import dashboard as dash
from shopvalue.operators import reports as rep
from shopvalue.operators import tags as tag_ops
from shopvalue.operators import view as rfm_view
from shopvalue.operators.lines import clean_order_lines, order_lines
from shopvalue.operators.rfm import rfm_metrics, rfm_pipeline, snapshot_date
from shopvalue.sources.rates import exchange_rate_value


@pytest.fixture(scope="module")
def tables(spark):
    return shop.customers(spark), shop.invoices(spark), shop.order_items(spark)


@pytest.fixture(scope="module")
def scored(spark, tables):
    return rfm_pipeline(*tables, 1.16).cache()


def test_clean_lines_drop_only_nulls(tables):
    lines = clean_order_lines(*tables)
    assert lines.count() == 12
    assert lines.where("quantity < 0").count() == 1
    assert order_lines(*tables).count() == 13


def test_snapshot_ignores_later_invoices_without_clean_lines(tables):
    import datetime as dt

    assert snapshot_date(clean_order_lines(*tables)).first()["snapshot"] == dt.datetime(2011, 12, 9, 12, 0)


def test_metrics_floor_elapsed_days(tables):
    rows = {r.customer_id: r for r in rfm_metrics(*tables).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6]
    assert rows[2].recency == 0  # 18 hours earlier, previous calendar day
    assert (rows[6].recency, rows[6].frequency, rows[6].monetary_gbp) == (69, 3, Decimal("13.00"))


EXPECTED_SCORES = {
    1: (0, 4, 197.20, "655", "Champions"),
    2: (0, 2, 116.00, "633", "Loyal Customers"),
    3: (38, 1, 58.00, "612", "Others"),
    4: (98, 1, 23.20, "411", "Others"),
    5: (359, 1, 139.20, "324", "At Risk"),
    6: (69, 3, 15.08, "541", "Champions"),
}


@pytest.mark.parametrize("paths", [{}, {"rows_per_partition": 2}])
def test_quintile_scores(tables, paths):
    rows = {r.customer_id: r for r in rfm_pipeline(*tables, 1.16, **paths).collect()}
    assert set(rows) == set(EXPECTED_SCORES)
    for cid, (recency, frequency, monetary, code, segment) in EXPECTED_SCORES.items():
        r = rows[cid]
        assert (r.recency, r.frequency, r.rfm_score, r.segment) == (recency, frequency, code, segment)
        assert r.monetary == pytest.approx(monetary)


EXPECTED_VIEW = {
    1: (22, 2, Decimal("170.00"), Decimal("85.00"), 525),
    2: (23, 1, Decimal("100.00"), Decimal("100.00"), 514),
    3: (60, 1, Decimal("50.00"), Decimal("50.00"), 413),
    4: (120, 1, Decimal("20.00"), Decimal("20.00"), 212),
    5: (381, 1, Decimal("120.00"), Decimal("120.00"), 114),
    6: (91, 2, Decimal("13.00"), Decimal("6.50"), 221),
    7: (None, 0, None, None, 111),
    8: (11, 1, None, None, 511),
}


def test_view_and_fixed_bands(tables):
    view = rfm_view.customer_rfm_view(*tables)
    codes = {r.customer_id: r.rfm_score for r in rfm_view.threshold_scores(view).collect()}
    for r in view.collect():
        recency, frequency, monetary, avg, code = EXPECTED_VIEW[r.customer_id]
        assert (r.recency_days, r.frequency, r.monetary_value, r.avg_order_value) == (recency, frequency, monetary, avg)
        assert codes[r.customer_id] == code


def test_customer_reports(tables):
    order = [r.customer_id for r in rep.top_customers(*tables, k=10).collect()]
    assert order == [1, 5, 2, 3, 4, 6, 7, 8]
    ranked = rep.ranked_customers(*tables).collect()
    assert [(r.customer_id, r.rank) for r in ranked][:3] == [(1, 1), (5, 2), (2, 3)]
    assert [tuple(r) for r in rep.country_revenue(*tables).collect()] == [("UK", 3, Decimal("283.00"))]
    assert [r.customer_id for r in rep.above_average_customers(*tables).collect()] == [1, 5, 2]
    assert [r.customer_id for r in rep.customers_over_spend(tables[1], tables[2]).collect()] == [1, 5]
    buyers = {r.customer_id for r in rep.above_average_buyers(tables[1], tables[2]).collect()}
    assert buyers == {1, 5, 2}


def test_product_reports(tables):
    top = [(r.product_name, r.times_sold, r.total_quantity, round(r.avg_price, 6)) for r in rep.top_products(*tables).collect()]
    assert top == [("MUG", 6, 32, 4.666667), ("CARD", 4, 75, 1.0), ("LAMP", 2, 3, 40.0)]
    counts = [tuple(r) for r in rep.product_line_counts(*tables).collect()]
    assert counts == [("CARD", 4), ("LAMP", 2), ("MUG", 6)]
    assert {tuple(r) for r in rep.country_customer_counts(tables[0]).collect()} == {("FR", 3), ("UK", 3)}


def test_recency_refresh_keeps_customers_outside_the_view(spark, tables):
    stored = shop.rfm_segments(spark, [(1, 6), (7, 4), (99, 3)])
    view = rfm_view.customer_rfm_view(*tables)
    once = rfm_view.refresh_recency_scores(stored, view)
    assert {(r.customer_id, r.r_score) for r in once.collect()} == {(1, 5), (7, 1), (99, 3)}
    twice = rfm_view.refresh_recency_scores(once, view)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_dashboard_figures(scored):
    kpis = dash.segment_kpis(scored).first()
    assert kpis.customers == 6
    assert kpis.mean_recency == pytest.approx(94.0)
    assert kpis.mean_monetary == pytest.approx(91.4467, abs=1e-4)
    labels = dash.kpi_labels(dash.segment_kpis(scored)).first()
    assert (labels.recency_label, labels.monetary_label) == ("94.0d", "€91")
    empty = dash.segment_kpis(dash.filter_segment(scored, "Hibernating")).first()
    assert (empty.customers, empty.mean_recency, empty.mean_monetary) == (0, None, None)
    dist = {r.segment: r.customers for r in dash.segment_distribution(scored).collect()}
    assert dist == {"Champions": 2, "Others": 2, "At Risk": 1, "Loyal Customers": 1}
    revenue = [(r.segment, float(r.revenue)) for r in dash.revenue_by_segment(scored).collect()]
    assert revenue == [("Champions", 212.28), ("At Risk", 139.2), ("Loyal Customers", 116.0), ("Others", 81.2)]
    assert dash.filter_segment(scored, "champions").count() == 0


def test_add_tags_skips_case_and_accent_duplicates(spark):
    grown = tag_ops.add_tags(shop.tags(spark), shop.tag_requests(spark, ["cafe club", "Export", None, "EXPORT"]))
    assert sorted(map(tuple, grown.collect())) == [*shop.SEED_TAGS, (13, "Export")]
    again = tag_ops.add_tags(grown, shop.tag_requests(spark, ["NOEL", "Export"]))
    assert again.count() == grown.count()


def test_assign_tags_appends_only_valid_new_pairs(spark, tables):
    requests = shop.tag_assignments(spark, [*shop.SEED_PAIRS, (1, 2), (99, 2), (2, 9), (4, 3)])
    bridge = tag_ops.assign_tags(requests, tables[0], shop.tags(spark))
    assert sorted(map(tuple, bridge.collect())) == sorted([*shop.SEED_PAIRS, (4, 3)])


@pytest.mark.parametrize(
    "payloads,rate",
    [
        (['{"rates": {"EUR": 1.17}}'], 1.17),
        (['{"rates": {"USD": 1.3}}'], 1.16),
        (["oops"], 1.16),
        ([], 1.16),
        (['{"rates": {"EUR": 1.2}}', '{"rates": {"EUR": null}}'], 1.16),
        (['{"rates": {"EUR": 1.2}}', '{"rates": {"EUR": -3}}'], 1.16),
        (['{"rates": {"EUR": 1.2}}', '{"rates": {"EUR": 1.25'], 1.16),
        (['{"rates": {"EUR": "1.2"}}'], 1.16),
        (['{"rates": {"EUR": true}}'], 1.16),
        (['<html><body>503</body></html>'], 1.16),
        (['{"rates": {"EUR": 2, "JPY": "n/a"}}'], 2.0),
    ],
)
def test_exchange_rate_pick(spark, payloads, rate):
    assert exchange_rate_value(shop.rate_documents(spark, payloads)) == pytest.approx(rate)


def test_sql_function_matches_threshold_scores(spark, tables):
    view = rfm_view.customer_rfm_view(*tables)
    rfm_view.register_rfm_sql(spark, view)
    got = spark.sql(
        "SELECT customer_id, calculate_rfm_score(recency_days, frequency, monetary_value) AS code FROM v_customer_rfm"
    )
    assert {r.customer_id: r.code for r in got.collect()} == {c: v[4] for c, v in EXPECTED_VIEW.items()}
