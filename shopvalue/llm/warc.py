"""WARC archives: writing pages as records, and reading records back in parallel.

**Writing.** A page becomes a ``response`` record whose block is an HTTP response. Pages
with equal payloads of at least ``MIN_REVISIT_BYTES`` share one response, the one with
the smallest id; the others become ``revisit`` records that refer to it and carry no
payload.

**Reading.** Archives are cut into byte ranges, one per task. A task can't know where
the first record of its range starts, and a payload may itself hold text that looks like
a record. So each task lists every place in its range that could start a record together
with the place where that record's successor would start. The true records are those
that the chain from the start of the file reaches. Tasks follow the chain inside their
range; across ranges pointer jumping does, doubling its stride each time, so a file of
n ranges takes log2(n) small joins.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopvalue.llm.storage import open_store, stored

MIN_REVISIT_BYTES = 100
RANGE_BYTES = 32 << 20

MAGIC = b"WARC/1.1\r\n"
END = b"\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_COLUMNS = (
    "page_id long, record_type string, refers_to long, url string, payload_bytes long, "
    "payload_digest string, intact boolean"
)


def _lines(*parts: str | Column) -> Column:
    """Header lines; a line with a null part is left out."""
    return F.concat(*[F.lit(p) if isinstance(p, str) else p for p in parts])


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def write_warc(
    pages: DataFrame, path: str, *, page_id: str = "page_id", url: str = "url", html: str = "html"
) -> None:
    """Write one record per row of ``pages`` to the new folder ``path``.

    A null payload is written as an empty one, a null URL as no URL; white space and
    control characters in a URL become ``%20``. A row without an id gets a record whose
    id is empty. Rows that repeat the smallest id of their payload are all responses.
    An empty table gives a folder without records. Other columns are ignored.
    """
    payload = F.coalesce(pages[html], F.lit(""))
    rows = pages.select(
        pages[page_id].cast("long").alias("id"),
        F.regexp_replace(pages[url], r"[\x00-\x20\x7F]", "%20").alias("url"),
        payload.alias("payload"),
        F.sha2(payload.cast("binary"), 256).alias("digest"),
        F.octet_length(payload).cast("long").alias("size"),
    )
    # Only digests that occur more than once, and no payload, are shuffled here.
    shared = (
        rows.where(F.col("size") >= MIN_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("digest", "first_id")
    )
    rows = rows.join(stored(shared, "shared-payloads"), "digest", "left")
    revisit = F.col("first_id").isNotNull() & F.coalesce(F.col("id") > F.col("first_id"), F.lit(True))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("size").cast("string"),
        F.lit("\r\n\r\n"),
    )
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("payload")))
    size = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("size"))
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    record = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.when(revisit, "WARC-Type: revisit").otherwise("WARC-Type: response"),
        _lines("WARC-Record-ID: ", F.coalesce(_record_id(F.col("id")), F.lit("<urn:page:>"))),
        _lines("WARC-Target-URI: ", F.col("url")),
        F.lit(f"WARC-Date: {now}"),
        _lines("WARC-Payload-Digest: sha256:", F.col("digest")),
        F.when(revisit, _lines("WARC-Refers-To: ", _record_id(F.col("first_id")))),
        F.when(revisit, f"WARC-Profile: {SAME_PAYLOAD}"),
        F.lit("Content-Type: application/http;msgtype=response"),
        _lines("Content-Length: ", size.cast("string")),
        F.lit(""),
        block,
    )
    # The text writer ends each value with its separator, as WARC ends each record.
    rows.select(record.alias("value")).write.option("lineSep", END.decode()).text(path)


def _fields(head: bytes) -> dict[str, str]:
    found = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n"))
    return {name.strip().lower(): value.strip() for name, colon, value in found if colon}


def _page_id(record_id: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", record_id or "")
    return int(found[1]) if found else None


def _head(file, size: int, data: bytes, at: int, begin: int) -> bytes | None:
    """What stands from ``at`` to the next blank line, if need be behind the end of ``data``."""
    end = data.find(END, at)
    if end >= 0:
        return data[at:end]
    head, more = data[at:], 4096
    while END not in head and begin + len(head) < size:
        head += file.read_at(min(more, size - begin - len(head)), begin + len(head))
        more *= 2
    head, end, _ = head.partition(END)
    return head if end else None


def _candidates(file, size: int, start: int, stop: int, with_payload: bool) -> Iterator[dict]:
    """Every place in [start, stop) that reads like a record, with its successor's place.

    A record starts its file or follows a blank line, as every record ends with one. So no
    two candidates share a header, and each byte is searched once.
    """
    origin = max(0, start - len(END))
    data = file.read_at(min(size, stop + len(MAGIC) - 1) - origin, origin)

    def read(first: int, last: int) -> bytes:
        held = data[first - origin : last - origin]
        return held if len(held) == last - first else file.read_at(last - first, first)

    at = data.find(MAGIC, start - origin)
    while at >= 0:
        begin = origin + at
        head = _head(file, size, data, at, begin) if begin == 0 or data[max(0, at - len(END)) : at] == END else None
        fields = _fields((head or b"")[len(MAGIC) :])
        length = fields.get("content-length", "")
        body = begin + len(head or b"") + len(END)
        if length.isascii() and length.isdigit() and body + int(length) + len(END) <= size:
            stop_at = body + int(length)
            if read(stop_at, stop_at + len(END)) == END:
                http, _, payload = read(body, stop_at).partition(END)
                digest = fields.get("warc-payload-digest", "").removeprefix("sha256:")
                revisit = fields.get("warc-type") == "revisit"
                own = digest if revisit else hashlib.sha256(payload).hexdigest()
                told = _fields(http).get("content-length", "")
                yield {
                    "offset": begin,
                    "next": stop_at + len(END),
                    "page_id": _page_id(fields.get("warc-record-id")),
                    "record_type": fields.get("warc-type"),
                    "refers_to": _page_id(fields.get("warc-refers-to")),
                    "url": fields.get("warc-target-uri"),
                    "payload_bytes": int(told) if revisit and told.isdigit() else len(payload),
                    "payload_digest": own,
                    "intact": own == digest,
                } | ({"payload": None if revisit else payload} if with_payload else {})
        at = data.find(MAGIC, at + 1)


def _follow(found: list[dict], stop: int) -> None:
    """Give each candidate ``leaves``: where the chain from it first leaves the range."""
    leaves: dict[int, int | None] = {}
    for row in reversed(found):
        row["leaves"] = row["next"] if row["next"] >= stop else leaves.get(row["next"])
        leaves[row["offset"]] = row["leaves"]


def _reached(group: pa.Table) -> pa.Table:
    """The candidates of one range that the chain from its entry passes."""
    group = group.sort_by("offset")
    at, keep = None, []
    for offset, after, entry in zip(*(group[c].to_pylist() for c in ("offset", "next", "entry")), strict=True):
        at = offset if entry else at
        keep.append(offset == at)
        at = after if offset == at else at
    return group.filter(pa.array(keep, pa.bool_())).drop_columns("entry")


def read_warc(
    spark: SparkSession, path: str, *, range_bytes: int = RANGE_BYTES, with_payload: bool = False
) -> DataFrame:
    """The records of all uncompressed archives in the folder ``path``.

    Columns: page_id, record_type, refers_to, url, payload_bytes and payload_digest of the
    full payload, intact (the digest fits the bytes), file, offset, and payload if asked
    for. What follows a damaged record can't be reached and isn't returned. An empty
    folder has no records.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "length")
    ranges = files.where("length > 0").select(
        F.col("path").alias("file"),
        F.col("length").alias("size"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(range_bytes).cast("long"))).alias("start"),
    )
    n, last = ranges.agg(F.count(F.lit(1)), F.max("start")).first()
    columns = f"{RECORD_COLUMNS}, offset long, next long" + ", payload binary" * with_payload

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, size, start in batch.itertuples(index=False):
                store, inside = open_store(file)
                stop = min(size, start + range_bytes)
                with store.open_input_file(inside) as opened:
                    found = list(_candidates(opened, size, start, stop, with_payload))
                _follow(found, stop)
                if found:
                    rows = pd.DataFrame(found, dtype=object).assign(file=file, start=start)
                    whole = ["page_id", "refers_to", "leaves"]
                    yield rows.astype(dict.fromkeys(whole, "Int64"))[names]

    schema = f"{columns}, leaves long, file string, start long"
    names = [part.split()[0] for part in schema.split(", ")]
    # One task per range: the ranges themselves are a few bytes each.
    found = stored(ranges.repartition(max(1, n)).mapInPandas(scan, schema), "record-candidates")

    first = F.col("offset") == 0
    if last:
        entries = _entries(found, math.ceil(math.log2(last // range_bytes + 1)))
        found = found.join(entries.withColumn("entry", F.lit(True)), ["file", "offset"], "left")
        found = found.withColumn("entry", F.coalesce("entry", F.lit(False)))
    else:
        found = found.withColumn("entry", first)
    kept = found.select(*names, "entry").groupBy("file", "start").applyInArrow(_reached, schema)
    return kept.drop("start", "next", "leaves")


def _entries(found: DataFrame, rounds: int) -> DataFrame:
    """(file, offset) of the first true record of each range, by pointer jumping."""
    targets = found.select("file", F.col("leaves").alias("offset")).distinct()
    possible = found.select("file", "offset", "leaves")
    jumps = stored(
        possible.join(targets, ["file", "offset"], "left_semi").union(
            possible.where("offset = 0").join(targets, ["file", "offset"], "left_anti")
        ),
        "range-jumps",
    )
    reached = jumps.where("offset = 0").select("file", "offset")
    for _ in range(rounds):
        onward = reached.join(jumps, ["file", "offset"]).select("file", F.col("leaves").alias("offset"))
        reached = stored(reached.union(onward).distinct(), "range-entries")
        further = jumps.select("file", F.col("offset").alias("leaves"), F.col("leaves").alias("beyond"))
        jumps = stored(
            jumps.join(further, ["file", "leaves"]).select("file", "offset", F.col("beyond").alias("leaves")),
            "range-jumps",
        )
    return reached
