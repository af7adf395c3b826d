"""Column functions: segment grid, fixed bands, lookups, labels and name keys."""

import pytest
from pyspark.sql import functions as F

from shopvalue.functions.bands import frequency_band, monetary_band, recency_band
from shopvalue.functions.labels import days_label, euro_label
from shopvalue.functions.segments import segment_action, segment_colour, segment_of
from shopvalue.functions.text import fold_text

GRID = {
    "high": ["Others", "Potential Loyalists", "Loyal Customers", "Champions", "Champions"],
    "mid": ["Others", "At Risk", "Loyal Customers", "Loyal Customers", "Loyal Customers"],
    "low": ["Others", "Hibernating", "Hibernating", "Cant Lose Them", "Cant Lose Them"],
}


def test_segment_grid_ignores_monetary(spark):
    rows = [(r, f, m) for r in range(1, 7) for f in range(1, 6) for m in (1, 5)]
    df = spark.createDataFrame(rows, "r int, f int, m int").select("r", "f", segment_of(F.col("r"), F.col("f")).alias("s"))
    for r in df.collect():
        band = "high" if r.r >= 4 else "mid" if r.r == 3 else "low"
        assert r.s == GRID[band][r.f - 1]


@pytest.mark.parametrize(
    "band,cases",
    [
        (recency_band, [(30, 5), (31, 4), (60, 4), (61, 3), (90, 3), (91, 2), (120, 2), (121, 1), (-5, 5), (None, 1)]),
        (frequency_band, [(5, 5), (4, 4), (3, 3), (2, 2), (1, 1), (0, 1), (None, 1)]),
        (monetary_band, [(150, 5), (149.99, 4), (100, 4), (50, 3), (49.99, 2), (20, 2), (19.99, 1), (None, 1)]),
    ],
)
def test_fixed_bands_are_inclusive(spark, band, cases):
    df = spark.createDataFrame([(None if v is None else float(v),) for v, _ in cases], "v double")
    got = [r[0] for r in df.select(band(F.col("v"))).collect()]
    assert got == [s for _, s in cases]


def test_colour_and_action_lookups(spark):
    df = spark.createDataFrame([("Champions",), ("At Risk",), ("Hibernating",), ("mystery",), (None,)], "s string")
    rows = df.select(segment_colour(F.col("s")).alias("c"), segment_action(F.col("s")).alias("a")).collect()
    assert [r.c for r in rows] == ["#2E7D32", "#FB8C00", "#757575", "#95a5a6", "#95a5a6"]
    assert [r.a for r in rows] == ["Récompenser", "Reconquérir", None, None, None]


def test_labels(spark):
    df = spark.createDataFrame([(89.6, 96.2), (None, None)], "d double, m double")
    rows = df.select(days_label(F.col("d")).alias("d"), euro_label(F.col("m")).alias("m")).collect()
    assert [tuple(r) for r in rows] == [("89.6d", "€96"), (None, None)]


def test_fold_text_cases():
    # Names made up for the test.
    assert fold_text("Straße Partner") == fold_text("STRASSE PARTNER")
    assert fold_text("Ñandú Club") == fold_text("nandu club") == fold_text("Ñandú Club")
    assert fold_text("  Museum Shop ") != fold_text("Museum Shop")
    assert fold_text("") == ""
