"""The landing format of streamed invoices and their lines.

Invoices land together with their lines. Each invoice contributes one header row
(``is_line = false``, line fields null) and one row per order line (``is_line =
true``) carrying the invoice's fields. Invoice counts are then counts of header
rows, so no distinct aggregation is needed (streaming aggregations do not support
it), and an invoice without lines is just a header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopvalue.operators.lines import coded_products, named_products
from shopvalue.sources.tables import INVOICES, ORDER_ITEMS

LINE_FIELDS = [f for f in ORDER_ITEMS.fields if f.name != "invoice_no"]

ARRIVAL_SCHEMA = T.StructType(
    [*INVOICES.fields, *LINE_FIELDS, T.StructField("is_line", T.BooleanType())]
)


def invoice_arrival_rows(invoices: DataFrame, order_items: DataFrame) -> DataFrame:
    """Invoices and their lines in the landing format (headers plus line rows).

    Lines meet their invoices without the names of products, which are most of their bytes.
    """
    headers = invoices.select(
        *INVOICES.names,
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in LINE_FIELDS],
        F.lit(False).alias("is_line"),
    )
    coded, names = coded_products(order_items)
    lines = named_products(coded.join(invoices, "invoice_no"), names).select(
        *INVOICES.names, *[f.name for f in LINE_FIELDS], F.lit(True).alias("is_line")
    )
    return headers.unionByName(lines)
