"""Applying tag-name requests as they stream in.

The stream logs requests. A refresh then applies all new ones together to the current tag list,
with the same rule as the batch job (case- and accent-insensitive uniqueness, ids counting up
in request order), and publishes the grown list under the name of the last epoch applied.
Uploads come in request order, so the final list equals one batch run over all requests,
however an upload is cut into files and micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopvalue.operators.tags import add_tags
from shopvalue.session import materialize
from shopvalue.sources.store import current_version, publish, read_published
from shopvalue.sources.tables import TAG_REQUESTS
from shopvalue.streaming.runner import epoch_name, read_arrivals, run_available, unread


def refresh_tags(
    spark: SparkSession, landing_dir: str, tags: DataFrame, work_root: str, files_per_batch: int = 100
) -> DataFrame:
    """Apply every newly landed request and return the current tag list."""
    log_root, root = f"{work_root}/tag_log", f"{work_root}/tags"

    def log(batch: DataFrame, epoch_id: int) -> None:
        publish(batch, log_root, version=epoch_name(epoch_id))

    stream = read_arrivals(spark, landing_dir, TAG_REQUESTS, files_per_batch)
    run_available(stream, log, f"{work_root}/tags_checkpoint", "append")
    requests, last_epoch = unread(spark, log_root, root, TAG_REQUESTS)
    current = read_published(spark, root) if current_version(spark, root) else tags.select("tag_id", "tag_name")
    if requests is None:
        return current
    publish(materialize(add_tags(current, requests)), root, version=last_epoch)
    return read_published(spark, root)
