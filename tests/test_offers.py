"""Offers against brute force, and forecasts against what is already known."""

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import shop_fixture as shop
from shopvalue.operators.forecast import repurchase_probability
from shopvalue.operators.recommendations import recommended
from shopvalue.plans.scoring import rfm_metrics_job
from shopvalue.sources.store import read_published
from shopvalue.sources.tables import INVOICES, ORDER_ITEMS


def orders(spark, rows):
    """Invoices and lines from (customer_id, day, products)."""
    start = dt.datetime(2011, 1, 1)
    heads = [(str(i), c, start + dt.timedelta(days=d), start) for i, (c, d, _) in enumerate(rows)]
    lines = [(str(i), p, 1, None, None) for i, (_, _, products) in enumerate(rows) for p in products]
    return spark.createDataFrame(heads, INVOICES), spark.createDataFrame(lines, ORDER_ITEMS)


def ranked_share(again, probability):
    """How often a buyer that bought again stands above one that didn't."""
    yes, no = probability[again], np.sort(probability[~again])
    return (np.searchsorted(no, yes, "left") + np.searchsorted(no, yes, "right")).mean() / 2 / len(no)


def test_later_purchases_change_no_probability(spark):
    rng = np.random.default_rng(1)
    day = lambda n: dt.datetime(2011, 1, 1) + dt.timedelta(days=int(n))
    early = [(int(c), day(d)) for c, d in zip(rng.integers(0, 60, 400), rng.integers(0, 200, 400))]
    until = F.lit("2011-07-19").cast("timestamp_ntz")
    runs = []
    for later in ([(1, day(250))], [(c, day(210)) for c in range(0, 60, 2)]):
        df = spark.createDataFrame(early + later, "customer_id long, invoice_date timestamp_ntz").repartition(3)
        runs.append({r.customer_id: r.probability for r in repurchase_probability(df, until).collect()})
    assert runs[0] == runs[1] and 0 < min(runs[0].values()) < max(runs[0].values()) < 1
    new = spark.createDataFrame([(1, day(199)), (2, day(198))], "customer_id long, invoice_date timestamp_ntz")
    assert [r.probability for r in repurchase_probability(new, until).collect()] == [0.5, 0.5]  # nothing to learn from
    assert repurchase_probability(new.limit(0), until).count() == 0


def test_recommendations_follow_what_others_own(spark):
    rows = [(i, p) for i in range(10) for p in ("AB" if i < 6 else "CD")] + [(10, "C"), (11, "A"), (12, "A"), (12, "B"), (12, "C"), (12, "D")]
    owned = spark.createDataFrame(rows, "customer_id long, product_name string")
    got = defaultdict(list)
    for r in recommended(owned, 2).orderBy("customer_id", "rank").collect():
        got[r.customer_id].append(r.product_name)
    assert got[10] == ["D", "A"] and got[11] == ["B", "C"] and 12 not in got
    assert recommended(owned.limit(0)).count() == 0
