"""Jobs over order lines move no more of them between tasks than their results need."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest

import shop_fixture as shop
from shopvalue.operators import integrity, lines, recommendations
from shopvalue.streaming.arrivals import invoice_arrival_rows


def plan(df, mode):
    out = StringIO()
    with redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


@pytest.fixture
def no_broadcasts(spark):
    """Joins by key shuffle both sides, as they do when neither table is small."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    yield
    spark.conf.set(key, before)


@pytest.mark.parametrize(
    "check",
    [
        lambda invoices, items: integrity.orphan_rows(items, invoices, "invoice_no"),
        integrity.quarantined_order_items,
        integrity.validated_order_items,
    ],
)
def test_key_checks_shuffle_keys_only(spark, no_broadcasts, check):
    known = shop.invoices(spark).where("invoice_no <> 'A1'")
    checked = check(known, shop.order_items(spark))
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan(checked, "formatted"))
    assert not [cols for cols in shuffled if "product_name" in cols]
    assert checked.where("invoice_no = 'A1'").count() == (0 if check is integrity.validated_order_items else 3)


def test_lines_without_a_number_match_no_invoice(spark):
    items = shop.order_items(spark).where("product_name = 'LAMP'").selectExpr(
        "nullif(invoice_no, 'B1') AS invoice_no", "product_name", "quantity", "unit_price", "line_total"
    )
    assert integrity.orphan_rows(items, shop.invoices(spark), "invoice_no").count() == 0
    assert [r.invoice_no for r in integrity.quarantined_order_items(shop.invoices(spark), items).collect()] == [None]
    assert integrity.validated_order_items(shop.invoices(spark), items).count() == items.count() - 1


def test_repeated_rows_are_counted_after_the_shuffle(spark):
    items = shop.order_items(spark)
    repeated = integrity.repeated_rows(items.union(items.where("invoice_no = 'D1'")))
    text = plan(repeated, "simple")
    assert text.rindex("Exchange") > text.rindex("Aggregate")
    assert sorted((r.product_name, r.copies) for r in repeated.collect()) == [("CARD", 2), ("MUG", 2)]


@pytest.mark.parametrize("sent", [100, 2])
def test_coded_products_keep_their_names(spark, monkeypatch, sent):
    monkeypatch.setattr(lines, "GROUPS_SENT", sent)
    items = shop.order_items(spark).selectExpr("invoice_no", "nullif(product_name, 'CARD') AS product_name").union(
        spark.createDataFrame([("Z1", "PEN")], "invoice_no string, product_name string")
    )
    coded, names = lines.coded_products(items)
    assert dict(coded.dtypes)["product"] == ("bigint" if sent == 100 else "string")
    back = coded.join(names, "product", "left").select("invoice_no", "product_name")
    assert sorted(back.collect(), key=str) == sorted(items.collect(), key=str)
    assert sorted(lines.named_products(coded, names).collect(), key=str) == sorted(items.collect(), key=str)


def test_recommendations_shuffle_each_owned_product_once(spark, no_broadcasts):
    rows = [(i, p) for i in range(10) for p in ("AB" if i < 6 else "CD")] + [(10, "C")]
    got = recommendations.recommended(spark.createDataFrame(rows, "customer_id long, product_name string"), 2)
    assert "Exchange hashpartitioning" not in plan(got, "simple")  # buyers are whole rows by then
    assert [r.product_name for r in got.where("customer_id = 10").orderBy("rank").collect()] == ["D", "A"]


def test_owned_products_travel_without_dates(spark, no_broadcasts):
    sold = shop.order_items(spark).where("quantity > 0").selectExpr("invoice_no", "product_name AS product")
    owned = recommendations.owned_products(shop.customers(spark), shop.invoices(spark), sold)
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan(owned, "formatted"))
    assert not [cols for cols in shuffled if "product" in cols and "invoice_date" in cols]
    orders = {}
    for r in sold.join(shop.invoices(spark), "invoice_no").join(shop.customers(spark), "customer_id").collect():
        orders.setdefault(r.customer_id, {}).setdefault((r.invoice_date, r.invoice_no), set()).add(r.product)
    expected = {
        (c, p, any(p in o[i] for i in o if i != max(o)), p in o[max(o)]) for c, o in orders.items() for p in set().union(*o.values())
    }
    assert expected and {tuple(r) for r in owned.collect()} == expected


def test_arriving_lines_meet_their_invoices_without_names(spark, no_broadcasts):
    items = shop.order_items(spark)
    rows = invoice_arrival_rows(shop.invoices(spark), items)
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan(rows, "formatted"))
    assert shuffled and not [cols for cols in shuffled if "product_name" in cols]
    landed = rows.where("is_line").select(*items.columns)
    assert sorted(landed.collect(), key=str) == sorted(items.join(shop.invoices(spark), "invoice_no", "left_semi").collect(), key=str)
