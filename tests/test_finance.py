"""Returns matched to sales against a queue of units, and rates as of a sale."""

import datetime as dt
import itertools
import statistics
from collections import Counter, defaultdict

import pytest

import shop_fixture as shop
from compare import data_dir
from shopvalue.operators.returns import invoice_units, match_returns
from shopvalue.plans import finance
from shopvalue.sources.rates import rates_as_of
from shopvalue.sources.tables import INVOICES, ORDER_ITEMS, Shop


def queued(invoices, lines):
    """Every unit returned takes the first unit still standing in its buyer's queue."""
    heads = {r[0]: (r[2], r[0], r[1]) for r in invoices}
    sold, back = Counter(), Counter()
    for no, product, quantity, *_ in lines:
        if quantity and no in heads:
            (sold if quantity > 0 else back)[heads[no], product] += abs(quantity)
    queues, out = defaultdict(list), Counter()
    keys = sorted(set(sold) | set(back), key=lambda k: k[0][:2])
    for _, now in itertools.groupby(keys, key=lambda k: k[0][0]):
        now = list(now)
        for head, product in now:
            queues[head[2], product].append([head[1], sold[head, product]])
        for head, product in now:
            left, queue = back[head, product], queues[head[2], product]
            while left and queue and None not in (head[2], product):
                units = min(left, queue[0][1])
                if units:
                    out[head[1], head[2], product, queue[0][0], units] += 1
                queue[0][1] -= units
                left -= units
                if not queue[0][1]:
                    queue.pop(0)
            if left:
                out[head[1], head[2], product, None, left] += 1
    return out


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_returns_of_whole_tables(spark, folder):
    tables = Shop(spark, data_dir(folder))
    wanted = queued(tables.invoices.collect(), tables.order_items.collect())
    assert Counter(map(tuple, finance.returns_matching(spark, data_dir(folder)).collect())) == wanted
    assert any(k[3] for k in wanted) and any(k[3] is None for k in wanted)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_refund_risk(spark, folder):
    tables = Shop(spark, data_dir(folder))
    invoices, lines = tables.invoices.collect(), tables.order_items.collect()
    day = {r[0]: r[2].date() for r in invoices}
    sold, returned, waits = Counter(), Counter(), defaultdict(list)
    for no, product, quantity, *_ in lines:
        if no in day and quantity and product is not None:
            (sold if quantity > 0 else returned)[product] += abs(quantity)
    for (back, _, product, sale, units), times in queued(invoices, lines).items():
        if sale is not None:
            waits[product] += [(day[back] - day[sale]).days] * units * times
    got = {r.product_name: tuple(r)[1:] for r in finance.refund_risk_by_product(spark, data_dir(folder)).collect()}
    assert got == {
        p: (n, len(waits[p]), returned[p] - len(waits[p]), len(waits[p]) / n, statistics.median(waits[p]) if waits[p] else None)
        for p, n in sold.items()
    }
    assert any(waits.values())


def test_returns_before_and_beyond_sales(spark):
    day = [dt.datetime(2011, 1, d) for d in range(1, 9)]
    heads = [("C1", 1, day[0]), ("2", 1, day[1]), ("3", 1, day[1]), ("C4", 1, day[2]), ("C5", 1, day[3]), ("6", 1, day[4])]
    heads += [("C7", 1, day[5]), ("8", None, day[0]), ("C9", None, day[6]), ("A", 1, day[6])]
    lines = [("C1", "MUG", -3), ("2", "MUG", 5), ("3", "MUG", 2), ("C4", "MUG", -1), ("C4", "MUG", -5), ("C5", "MUG", -4)]
    lines += [("6", "MUG", 10), ("C7", "MUG", -2), ("C7", None, -1), ("8", "MUG", 9), ("C9", "MUG", -1), ("lost", "MUG", -1)]
    lines += [("A", "CUP", 2), ("A", "CUP", -3), ("A", "CUP", None), ("A", "CUP", 0)]
    invoices = spark.createDataFrame([(*h, h[2]) for h in heads], INVOICES)
    items = spark.createDataFrame([(*line, None, None) for line in lines], ORDER_ITEMS)
    got = {(r.return_invoice_no, r.product_name, r.sale_invoice_no): r.quantity for r in match_returns(invoice_units(invoices, items)).collect()}
    assert got == {
        ("C1", "MUG", None): 3, ("C4", "MUG", "2"): 5, ("C4", "MUG", "3"): 1, ("C5", "MUG", "3"): 1, ("C5", "MUG", None): 3,
        ("C7", "MUG", "6"): 2, ("C7", None, None): 1, ("C9", "MUG", None): 1, ("A", "CUP", "A"): 2, ("A", "CUP", None): 1,
    }
    assert match_returns(invoice_units(invoices, items.limit(0))).count() == 0


@pytest.mark.parametrize("rows_per_partition", [1, 1000])
def test_rates_as_of_each_sale(spark, rows_per_partition):
    # One document a day from 2011-01-01; the third one is broken on purpose.
    documents = shop.rate_documents(spark, ['{"rates": {"EUR": 1.1}}', '{"rates": {"EUR": 1.2}}', "<html>", '{"rates": {"EUR": 1.4}}'])
    times = {"2010-12-31 23:59:59.999999": 1.16, "2011-01-01": 1.1, "2011-01-01 23:59:59.999999": 1.1, "2011-01-02": 1.2, "2011-01-03 12:00": 1.16, "2011-06-01": 1.4}
    sales = spark.createDataFrame([(t,) for t in times], "t string").selectExpr("t", "cast(t AS timestamp_ntz) AS at")
    for zone in ("UTC", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            got = {r.t: r.rate for r in rates_as_of(sales, "at", documents, rows_per_partition=rows_per_partition).collect()}
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert got == times
