"""Published tables, result sinks and the JDBC range predicates."""

import datetime as dt
import tempfile

from shopvalue.sources.jdbc import even_bounds, range_predicates
from shopvalue.sources.results import read_results, read_results_csv, write_results, write_results_csv
from shopvalue.sources.store import committed, publish, read_all_published, read_published
from shopvalue.sources.tables import RESULT_COLUMNS


def scored(spark, rows):
    return spark.createDataFrame(
        rows,
        "customer_id bigint, recency int, frequency int, monetary double, r_score int, f_score int, "
        "m_score int, rfm_score string, segment string",
    )


ROWS = [
    (12, 3, 4, 10.005, 6, 5, 5, "655", "Champions"),
    (7, 90, 1, 2.674999, 2, 1, 1, "211", "Others"),
]


def test_publish_replaces_without_deleting(spark):
    root = tempfile.mkdtemp(dir="/tmp") + "/table"
    publish(spark.range(3), root)
    publish(spark.range(5, 7), root)
    assert sorted(r.id for r in read_published(spark, root).collect()) == [5, 6]
    assert len(committed(spark, root)) == 2


def test_named_versions_are_written_once(spark):
    root = tempfile.mkdtemp(dir="/tmp") + "/log"
    publish(spark.range(2), root, version="epoch-000000000001")
    publish(spark.range(10, 12), root, version="epoch-000000000001")
    assert sorted(r.id for r in read_all_published(spark, root).collect()) == [0, 1]


def test_results_table_stored_form(spark):
    root = tempfile.mkdtemp(dir="/tmp") + "/results"
    write_results(scored(spark, ROWS), root)
    write_results(scored(spark, ROWS[:1]), root)
    rows = read_results(spark, root).collect()
    assert [(r.customer_id, str(r.monetary)) for r in rows] == [("12", "10.01")]
    assert rows[0].created_at is not None


def test_csv_export_header_and_round_trip(spark):
    root = tempfile.mkdtemp(dir="/tmp") + "/export"
    write_results_csv(scored(spark, ROWS), root)
    back = read_results_csv(spark, root)
    assert back.columns == RESULT_COLUMNS
    assert sorted(map(tuple, back.collect())) == sorted(ROWS)
    header = spark.read.text(root + "/versions/*").first()[0]
    assert header == ",".join(RESULT_COLUMNS)


def test_csv_export_keeps_any_text(spark):
    root = tempfile.mkdtemp(dir="/tmp") + "/export"
    # Made-up labels that plain CSV would change.
    texts = [" padded ", "", None, "two\nlines", 'a "quoted", b', "back\\slash\\", "\\N ", "null", "\t", "'", "é,;", '"', "cr\r\n"]
    rows = [(i, 1, 1, None if i == 3 else 0.1 + i, 1, 1, 1, "111", text) for i, text in enumerate(texts)]
    write_results_csv(scored(spark, rows).repartition(3), root)
    assert sorted(map(tuple, read_results_csv(spark, root).collect())) == rows


def test_range_predicates_tile_the_domain():
    preds = range_predicates("invoice_date", [dt.datetime(2011, 1, 1), dt.datetime(2010, 1, 1)])
    assert preds == [
        "invoice_date < TIMESTAMP '2010-01-01 00:00:00'",
        "invoice_date >= TIMESTAMP '2010-01-01 00:00:00' AND invoice_date < TIMESTAMP '2011-01-01 00:00:00'",
        "invoice_date >= TIMESTAMP '2011-01-01 00:00:00'",
        "invoice_date IS NULL",
    ]
    assert range_predicates("x", []) == ["x IS NOT NULL", "x IS NULL"]


def test_even_bounds():
    assert even_bounds(0, 100, 4) == [25, 50, 75]
    assert even_bounds(5, 5, 4) == []
    assert len(even_bounds(dt.datetime(2010, 1, 1), dt.datetime(2012, 1, 1), 8)) == 7
