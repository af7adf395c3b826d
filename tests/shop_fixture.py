"""A small hand-made shop whose answers were worked out by hand.

Customer 7 has no invoices; invoice H1 has no lines and X1 no customer, both later
than the snapshot; B1 is 18 hours before the snapshot but on the previous day; D1
has a line with nulls, F1 a return, and F2 lies exactly on the 2011-01-01 filter.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shopvalue.sources.tables import CUSTOMERS, INVOICES, ORDER_ITEMS, RATE_DOCUMENTS, RFM_SEGMENTS, TAG_ASSIGNMENTS
from shopvalue.sources.tables import TAG_REQUESTS, TAGS

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


CUSTOMER_ROWS = [(1, "UK"), (2, "UK"), (3, "FR"), (4, "FR"), (5, "DE"), (6, "UK"), (7, "ES"), (8, "FR")]

INVOICE_ROWS = [
    ("A1", 1, "2011-12-09 12:00:00"),
    ("A2", 1, "2011-11-01 09:00:00"),
    ("B1", 2, "2011-12-08 18:00:00"),
    ("C1", 3, "2011-11-01 12:00:00"),
    ("D1", 4, "2011-09-02 12:00:00"),
    ("E1", 5, "2010-12-15 12:00:00"),
    ("F1", 6, "2011-10-01 12:00:00"),
    ("F2", 6, "2011-01-01 00:00:00"),
    ("H1", 8, "2011-12-20 12:00:00"),
    ("X1", None, "2011-12-25 12:00:00"),
]

LINE_ROWS = [
    ("A1", "MUG", 10, "5.00", "50.00"),
    ("A1", "LAMP", 2, "40.00", "80.00"),
    ("A1", "CARD", 20, "1.00", "20.00"),
    ("A2", "MUG", 4, "5.00", "20.00"),
    ("B1", "LAMP", 1, "40.00", "40.00"),
    ("B1", "MUG", 12, "5.00", "60.00"),
    ("C1", "CARD", 50, "1.00", "50.00"),
    ("D1", "MUG", 4, "5.00", "20.00"),
    ("D1", "CARD", None, "1.00", None),
    ("E1", "LAMP", 3, "40.00", "120.00"),
    ("F1", "MUG", 3, "4.00", "12.00"),
    ("F1", "MUG", -1, "4.00", "-4.00"),
    ("F2", "CARD", 5, "1.00", "5.00"),
    ("X1", "LAMP", 1, "40.00", "40.00"),
]

# Tags with gaps between their ids, accents and mixed case; and valid customer-tag pairs.
SEED_TAGS = [(2, "Café Club"), (3, "trade"), (7, "Überfällig"), (8, "GIFT buyer"), (12, "Noël")]
SEED_PAIRS = [(1, 2), (1, 12), (2, 7), (4, 8)]


def _dec(v):
    return None if v is None else Decimal(v)


def customers(spark):
    return spark.createDataFrame(CUSTOMER_ROWS, CUSTOMERS)


def invoices(spark):
    rows = [(no, cid, ts(d), ts(d).replace(tzinfo=UTC) + dt.timedelta(hours=1)) for no, cid, d in INVOICE_ROWS]
    return spark.createDataFrame(rows, INVOICES)


def order_items(spark):
    rows = [(no, p, q, _dec(u), _dec(t)) for no, p, q, u, t in LINE_ROWS]
    return spark.createDataFrame(rows, ORDER_ITEMS)


def tags(spark):
    return spark.createDataFrame(SEED_TAGS, TAGS)


def tag_requests(spark, names):
    start = dt.datetime(2011, 1, 1, tzinfo=UTC)
    rows = [(i + 1, n, start + dt.timedelta(minutes=i)) for i, n in enumerate(names)]
    return spark.createDataFrame(rows, TAG_REQUESTS)


def tag_assignments(spark, pairs):
    start = dt.datetime(2011, 1, 1, tzinfo=UTC)
    return spark.createDataFrame([(c, t, start) for c, t in pairs], TAG_ASSIGNMENTS)


def rate_documents(spark, payloads):
    start = dt.datetime(2011, 1, 1, tzinfo=UTC)
    rows = [(i + 1, "GBP", start + dt.timedelta(days=i), p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, RATE_DOCUMENTS)


def rfm_segments(spark, rows):
    """Stored scored customers from (customer_id, r_score) pairs; other values fixed."""
    created = dt.datetime(2011, 6, 1, tzinfo=UTC)
    full = [(c, 10, 2, Decimal("10.00"), r, 2, 2, f"{r}22", "Others", created) for c, r in rows]
    return spark.createDataFrame(full, RFM_SEGMENTS)
