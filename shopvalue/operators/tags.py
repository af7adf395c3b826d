"""Tag list maintenance and the customer-tag bridge.

The tag list has a generated key and a unique name; the bridge has a composite key
and two foreign keys. Instead of rejecting a whole batch on the first violation,
the operators skip offending requests, so every run is idempotent: running the
same requests again adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopvalue.functions.text import fold_key
from shopvalue.operators.ranking import global_rank


def accepted_tag_names(tags: DataFrame, requests: DataFrame) -> DataFrame:
    """Requests that add a new name: request_id, requested_at, tag_name.

    Null names are skipped; a name is skipped when its folded key equals an existing
    tag's or an earlier request's (by requested_at, then request_id). Each key keeps
    its first request, found with a partial ``min`` per key, so a name requested
    very often does not end up in one task.
    """
    existing = tags.select(fold_key(F.col("tag_name")).alias("__key"))
    named = requests.where(F.col("tag_name").isNotNull()).withColumn("__key", fold_key(F.col("tag_name")))
    fresh = named.join(existing, "__key", "left_anti")
    first = fresh.groupBy("__key").agg(F.min(F.struct("requested_at", "request_id", "tag_name")).alias("__first"))
    return first.select("__first.requested_at", "__first.request_id", "__first.tag_name")


def add_tags(tags: DataFrame, requests: DataFrame) -> DataFrame:
    """Existing tags plus accepted names, numbered ``max(tag_id) + 1, + 2, ...`` in request order."""
    accepted = accepted_tag_names(tags, requests)
    numbered = global_rank(accepted, ["requested_at", "request_id"], "__pos")
    top = tags.agg(F.coalesce(F.max("tag_id"), F.lit(0))).scalar()
    added = numbered.select((top + F.col("__pos")).cast("int").alias("tag_id"), "tag_name")
    return tags.select("tag_id", "tag_name").unionByName(added)


def assign_tags(tag_assignments: DataFrame, customers: DataFrame, tags: DataFrame) -> DataFrame:
    """One row per distinct (customer_id, tag_id) request naming a known customer and tag."""
    pairs = (
        tag_assignments.select("customer_id", "tag_id")
        .join(tags.select("tag_id"), "tag_id", "left_semi")
        .dropDuplicates(["customer_id", "tag_id"])
    )
    return pairs.join(customers.select("customer_id"), "customer_id", "left_semi").select("customer_id", "tag_id")


def duplicate_tag_assignments(tag_assignments: DataFrame) -> DataFrame:
    """Customer-tag pairs requested in more than one row, with that row count."""
    return (
        tag_assignments.groupBy("customer_id", "tag_id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )
