"""Streaming detection of invoices landing behind the watermark.

For each invoice, the watermark is the latest sale time among invoices that landed
strictly earlier, minus a delay. The stream logs invoice headers; a refresh then judges all
new ones together, so that neither the size of micro-batches nor the cut of an upload into
files matters. Uploads come in ``loaded_at`` order, so between refreshes only three values
need to be kept: the last arrival instant, the latest sale time of everything before that
instant, and the latest sale time overall. They are published together with the late invoices
that the refresh found, so a refresh stopped half-way is simply done again.

The state values travel as exact text and microsecond counts, never as Python
datetimes, so no time-zone conversion can shift them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopvalue.operators.arrival import late_arrivals, prior_max
from shopvalue.session import materialize
from shopvalue.sources.store import committed, current_version, publish, publish_tables, version_path
from shopvalue.streaming.arrivals import ARRIVAL_SCHEMA
from shopvalue.streaming.runner import epoch_name, read_arrivals, run_available, unread

STATE_SCHEMA = "last_us long, before_last string, overall string"
LATE_COLUMNS = ["invoice_no", "invoice_date", "loaded_at", "watermark"]
LATE_SCHEMA = T.StructType(
    [
        T.StructField("invoice_no", T.StringType()),
        T.StructField("invoice_date", T.TimestampNTZType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("watermark", T.TimestampNTZType()),
    ]
)
HEAD_SCHEMA = T.StructType([f for f in LATE_SCHEMA.fields if f.name != "watermark"])
_NTZ_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _text(ntz: Column) -> Column:
    return F.date_format(ntz, _NTZ_TEXT)


def _ntz(text: str | None) -> Column:
    return F.lit(text).cast("timestamp_ntz")


def _late_with_state(heads: DataFrame, state, delay: str) -> DataFrame:
    if state is None or state["last_us"] is None:
        return late_arrivals(heads, delay)
    # Rows at the previous refresh's last instant see only what landed before that instant.
    at_last = F.unix_micros("loaded_at") == F.lit(state["last_us"])
    seen = F.when(at_last, _ntz(state["before_last"])).otherwise(_ntz(state["overall"]))
    prior = prior_max(heads, "loaded_at", "invoice_date", "__prior")
    joined = heads.join(prior, "loaded_at").withColumn("__prior", F.greatest(F.col("__prior"), seen))
    watermark = F.col("__prior") - F.expr(f"INTERVAL {delay}")
    return joined.select("invoice_no", "invoice_date", "loaded_at", watermark.alias("watermark")).where(
        F.col("invoice_date") < F.col("watermark")
    )


def _next_state(spark: SparkSession, heads: DataFrame, state) -> DataFrame:
    stats = heads.agg(
        F.unix_micros(F.max("loaded_at")).alias("last_us"),
        _text(F.max("invoice_date")).alias("top"),
    ).first()
    if stats["last_us"] is None:
        rows = [] if state is None else [(state["last_us"], state["before_last"], state["overall"])]
        return spark.createDataFrame(rows, STATE_SCHEMA)
    last = stats["last_us"]
    earlier = heads.where(F.unix_micros("loaded_at") < F.lit(last)).agg(_text(F.max("invoice_date"))).first()[0]
    before = [earlier]
    overall = [stats["top"]]
    if state is not None and state["last_us"] is not None:
        overall.append(state["overall"])
        before.append(state["overall"] if state["last_us"] < last else state["before_last"])
    # Fixed-width text of the same format orders like the times it spells.
    pick = [v for v in before if v is not None]
    tops = [v for v in overall if v is not None]
    return spark.createDataFrame([(last, max(pick) if pick else None, max(tops) if tops else None)], STATE_SCHEMA)


def _judge_new(spark: SparkSession, log_root: str, found_root: str, delay: str) -> None:
    """Publish the late ones among the invoices logged since the last refresh."""
    heads, last_epoch = unread(spark, log_root, found_root, HEAD_SCHEMA)
    if heads is None:
        return
    version = current_version(spark, found_root)
    state = spark.read.schema(STATE_SCHEMA).parquet(f"{version_path(spark, found_root, version)}/state.parquet").first() if version else None
    heads = materialize(heads)
    tables = {"late": _late_with_state(heads, state, delay).select(*LATE_COLUMNS), "state": _next_state(spark, heads, state)}
    publish_tables(tables, found_root, last_epoch)


def refresh_late_invoices(
    spark: SparkSession, landing_dir: str, work_root: str, delay: str = "1 day", files_per_batch: int = 100
) -> DataFrame:
    """Process new arrivals and return every late invoice found so far."""
    log_root, found_root = f"{work_root}/late_heads", f"{work_root}/late_invoices"

    def log(batch: DataFrame, epoch_id: int) -> None:
        publish(batch.where(~F.col("is_line")).select(*HEAD_SCHEMA.names), log_root, version=epoch_name(epoch_id))

    stream = read_arrivals(spark, landing_dir, ARRIVAL_SCHEMA, files_per_batch)
    run_available(stream, log, f"{work_root}/late_checkpoint", "append")
    _judge_new(spark, log_root, found_root, delay)
    found = [f"{version_path(spark, found_root, v)}/late.parquet" for v in committed(spark, found_root)]
    return spark.read.schema(LATE_SCHEMA).parquet(*found) if found else spark.createDataFrame([], LATE_SCHEMA)


# Every invoice behind the one-day watermark, stated directly over the invoices table.
LATE_INVOICES_SQL = """
WITH inst AS (SELECT loaded_at, max(invoice_date) AS m FROM invoices GROUP BY loaded_at),
prior AS (
  SELECT loaded_at, max(m) OVER (ORDER BY loaded_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p
  FROM inst
)
SELECT i.invoice_no, i.invoice_date, i.loaded_at, p.p - INTERVAL 1 DAY AS watermark
FROM invoices i JOIN prior p ON p.loaded_at = i.loaded_at
WHERE i.invoice_date < p.p - INTERVAL 1 DAY
"""
