"""Records written and read back, with payloads that look like archives themselves."""

import hashlib

import pyarrow as pa
import pytest

from shopvalue.llm.warc import _candidates, read_warc, write_warc

SCHEMA = "page_id long, url string, html string, file string"


def expected(rows):
    first = {}
    for page_id, _, html, _ in rows:
        data = (html or "").encode()
        if len(data) >= 100:
            first[data] = min(page_id, first.get(data, page_id))
    out = set()
    for page_id, _, html, _ in rows:
        data = (html or "").encode()
        to = first.get(data, page_id)
        digest = hashlib.sha256(data).hexdigest()
        out.add((page_id, len(data), digest, *(("response", None) if to == page_id else ("revisit", to))))
    return out


@pytest.mark.parametrize("range_bytes", [700, 5000, 1 << 25])
def test_round_trip(spark, tmp_path, range_bytes):
    # Made-up payloads: whole records, bare record starts and broken headers inside pages.
    inner = "WARC/1.1\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    rows = [
        (1, "http://a/1", "é" * 90, "x"),
        (2, "http://a/2 b\r\nX: y", "é" * 90, "x"),
        (3, None, None, "x"),
        (4, "u", "", None),
        (5, "u", inner * 300, None),
        (6, "u", "WARC/1.1\r\n" * 50, None),
        (7, "u", "WARC/1.1\r\nContent-Length: 99999999\r\n\r\n", None),
        (8, "u", inner * 300, None),
        (2**60 + 1, "u", "long " * 9000 + inner, None),
        *[(n, "u", f"page {n} " * 40 + inner, None) for n in range(10, 60)],
    ]
    path = f"{tmp_path}/archive"
    write_warc(spark.createDataFrame(rows, SCHEMA).coalesce(2), path)
    found = read_warc(spark, path, range_bytes=range_bytes, with_payload=True).collect()
    assert {(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found} == expected(rows)
    assert len(found) == len(rows) and all(r.intact for r in found)
    html = {r[0]: (r[2] or "").encode() for r in rows}
    assert all(bytes(r.payload) == html[r.page_id] for r in found if r.record_type == "response")


def test_empty_table_and_repeated_rows(spark, tmp_path):
    write_warc(spark.createDataFrame([], SCHEMA), f"{tmp_path}/none")
    assert read_warc(spark, f"{tmp_path}/none").count() == 0
    row = (1, None, "x" * 200, None)
    write_warc(spark.createDataFrame([row, row, (None, None, "x" * 200, None)], SCHEMA), f"{tmp_path}/twice")
    found = read_warc(spark, f"{tmp_path}/twice").collect()
    assert sorted((r.page_id or 0, r.record_type, r.refers_to) for r in found) == [
        (0, "revisit", 1),
        (1, "response", None),
        (1, "response", None),
    ]


def test_many_bare_starts_in_one_payload():
    # Made-up payload: had each start to look for its own blank line, this would take hours.
    body = b"WARC/1.1\r\n" * 400_000
    record = b"WARC/1.1\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n"
    data = record % (len(body), body) + record % (5, b"hello")
    found = list(_candidates(pa.BufferReader(data), len(data), 0, len(data), False))
    second = len(record % (len(body), body))
    assert {(0, second), (second, len(data))} <= {(f["offset"], f["next"]) for f in found}
    assert len(found) < 4
