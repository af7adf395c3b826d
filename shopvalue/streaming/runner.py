"""Running incremental jobs as Structured Streaming queries over a landing folder.

Arrivals are files dropped into sub-folders of a landing folder, in arrival order.
Each refresh runs the streaming query with ``availableNow``: it processes every
file not yet processed, in micro-batches, and stops. Progress (which files were
read) and any aggregation state live in the query's checkpoint folder, so a refresh
stopped half-way and started again neither skips nor repeats arrivals.

Micro-batch output is published per epoch (see :mod:`shopvalue.sources.store`):
a replayed epoch after a failure finds its name already committed, or writes it
again under the same name, so the published log holds each epoch exactly once.

Micro-batches may cut an upload of several files anywhere. Jobs whose result depends on the
order of arrival therefore only log their batches, and judge all that is new in the log once
the stream has stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopvalue.sources.store import committed, current_version, publish, version_path

EPOCH = "epoch"
SNAPSHOTS = "compacted"


def read_arrivals(spark: SparkSession, landing_dir: str, schema: StructType, files_per_batch: int = 100) -> DataFrame:
    """Stream of the Parquet files landing under ``landing_dir/*`` (oldest first).

    A micro-batch takes up to ``files_per_batch`` arrival files; results don't depend on it.
    """
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{landing_dir.rstrip('/')}/*")
    )


def epoch_name(epoch_id: int) -> str:
    return f"epoch-{epoch_id:012d}"


def publish_epoch(root: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` handler publishing each batch, tagged with its epoch, once."""

    def handle(batch: DataFrame, epoch_id: int) -> None:
        publish(batch.withColumn(EPOCH, F.lit(epoch_id).cast("long")), root, version=epoch_name(epoch_id))

    return handle


def unread(spark: SparkSession, log_root: str, done_root: str, schema: StructType) -> tuple[DataFrame | None, str]:
    """All rows logged since the epoch that names the newest version of ``done_root``.

    Also returns the name of the last epoch read, to commit what is made of them; None and an
    empty name if nothing is new.
    """
    done = current_version(spark, done_root) or ""
    new = [name for name in committed(spark, log_root) if name > done]
    if not new:
        return None, ""
    return spark.read.schema(schema).parquet(*[version_path(spark, log_root, name) for name in new]), new[-1]


def run_available(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    output_mode: str = "update",
    name: str | None = None,
) -> None:
    """Process everything that has arrived, then stop (one refresh)."""
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _epoch_of(name: str) -> int:
    return int(name.rsplit("-", 1)[1])


def latest_rows(spark: SparkSession, root: str, keys: list[str]) -> DataFrame | None:
    """For each key, the row of the latest epoch in a published update log.

    Reads the newest compacted snapshot (see :func:`compact_updates`) and only the
    epochs published after it, so reads do not grow with the age of the stream.
    """
    snapshot_root = f"{root}/{SNAPSHOTS}"
    snapshots = committed(spark, snapshot_root)
    covered = _epoch_of(snapshots[-1]) if snapshots else -1
    newer = [n for n in committed(spark, root) if _epoch_of(n) > covered]
    paths = [version_path(spark, root, n) for n in newer]
    if snapshots:
        paths.append(version_path(spark, snapshot_root, snapshots[-1]))
    if not paths:
        return None
    log = spark.read.parquet(*paths)
    values = [c for c in log.columns if c not in keys and c != EPOCH]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(EPOCH)).alias("__v"))
    return latest.select(*keys, *[F.col(f"__v.{c}").alias(c) for c in values])


def compact_updates(spark: SparkSession, root: str, keys: list[str], min_epochs: int = 8) -> None:
    """Fold the update log into one row per key, published as a snapshot.

    Runs once at least ``min_epochs`` epochs have been published since the last
    snapshot. The snapshot is named after the last epoch it covers and its rows
    carry that epoch, so later epochs still win over it. Older epochs stay on disk
    untouched.
    """
    names = committed(spark, root)
    if not names:
        return
    last = _epoch_of(names[-1])
    snapshot_root = f"{root}/{SNAPSHOTS}"
    done = committed(spark, snapshot_root)
    covered = _epoch_of(done[-1]) if done else -1
    if sum(1 for n in names if _epoch_of(n) > covered) < min_epochs:
        return
    rows = latest_rows(spark, root, keys)
    publish(rows.withColumn(EPOCH, F.lit(last).cast("long")), snapshot_root, version=f"upto-{last:012d}")
