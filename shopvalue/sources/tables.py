"""Fixed schemas of the shop tables and a reader that never infers types.

Every table lives as ``<base_dir>/<name>.parquet`` (a file or a folder of parts).
Reading with an explicit schema keeps money as ``DECIMAL(18,2)``, invoice dates as
zoneless ``TIMESTAMP_NTZ`` shop time and load stamps as UTC ``TIMESTAMP`` instants,
whatever the writer of the files inferred.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
    ]
)

INVOICES = T.StructType(
    [
        T.StructField("invoice_no", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("invoice_date", T.TimestampNTZType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

ORDER_ITEMS = T.StructType(
    [
        T.StructField("invoice_no", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", MONEY),
        T.StructField("line_total", MONEY),
    ]
)

TAGS = T.StructType(
    [
        T.StructField("tag_id", T.IntegerType()),
        T.StructField("tag_name", T.StringType()),
    ]
)

TAG_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("tag_name", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

TAG_ASSIGNMENTS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("tag_id", T.IntegerType()),
        T.StructField("assigned_at", T.TimestampType()),
    ]
)

RATE_DOCUMENTS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("base", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

# The nine columns of a scoring result, in export order.
RESULT_COLUMNS = [
    "customer_id",
    "recency",
    "frequency",
    "monetary",
    "r_score",
    "f_score",
    "m_score",
    "rfm_score",
    "segment",
]

RFM_SEGMENTS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("recency", T.IntegerType()),
        T.StructField("frequency", T.IntegerType()),
        T.StructField("monetary", MONEY),
        T.StructField("r_score", T.IntegerType()),
        T.StructField("f_score", T.IntegerType()),
        T.StructField("m_score", T.IntegerType()),
        T.StructField("rfm_score", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    "customers": CUSTOMERS,
    "invoices": INVOICES,
    "order_items": ORDER_ITEMS,
    "tags": TAGS,
    "tag_requests": TAG_REQUESTS,
    "tag_assignments": TAG_ASSIGNMENTS,
    "rate_documents": RATE_DOCUMENTS,
    "rfm_segments": RFM_SEGMENTS,
}


# A ``base_dir`` of the form ``catalog:<database>`` names catalog tables instead of files.
CATALOG_PREFIX = "catalog:"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one shop table with its fixed schema, from files or from a catalog database.

    Catalog tables keep their bucketing (see :mod:`shopvalue.sources.bucketing`), so
    joins and aggregations on the bucket key need no shuffle.
    """
    if base_dir.startswith(CATALOG_PREFIX):
        table = spark.table(f"{base_dir[len(CATALOG_PREFIX):]}.{name}")
        return table.select(*[table[f.name].cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])
    return spark.read.schema(SCHEMAS[name]).parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Shop:
    """Lazy handles on every shop table of one folder."""

    spark: SparkSession
    base_dir: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @property
    def invoices(self) -> DataFrame:
        return self.table("invoices")

    @property
    def order_items(self) -> DataFrame:
        return self.table("order_items")

    @property
    def tags(self) -> DataFrame:
        return self.table("tags")

    @property
    def tag_requests(self) -> DataFrame:
        return self.table("tag_requests")

    @property
    def tag_assignments(self) -> DataFrame:
        return self.table("tag_assignments")

    @property
    def rate_documents(self) -> DataFrame:
        return self.table("rate_documents")

    @property
    def rfm_segments(self) -> DataFrame:
        return self.table("rfm_segments")
