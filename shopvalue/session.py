"""Session helpers: recommended settings, the shared work folder and materialisation.

Several jobs need to freeze an intermediate result (for example the per-customer
measures that quantile scoring reads several times). They cut the lineage with a
reliable ``DataFrame.checkpoint()`` into the folder named by ``spark.checkpoint.dir``,
which on a cluster must be a shared file system. Only a ``local[...]`` session with
no folder configured gets a private temporary folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Streaming state holds a row per buyer, which is too much for executor heaps.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str | None = "local[*]", app_name: str = "shopvalue", **conf: str) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and skew-join handling on.

    ``master=None`` keeps the master chosen by ``spark-submit`` or the cluster.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, configured on first use if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master == "local" or sc.master.startswith("local["):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shopvalue-work-"))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder (HDFS, S3, ...) "
            "so that intermediate results survive the loss of an executor"
        )
    return sc.getCheckpointDir().rstrip("/")


def published_path(spark: SparkSession, name: str, base_dir: str) -> str:
    """The default home of a table published from the shop tables of ``base_dir``.

    It lies in the folder that ``spark.checkpoint.dir`` names and depends on nothing but
    ``name`` and ``base_dir``, so later applications publish to the same place and
    replace what readers see there (see :mod:`shopvalue.sources.store`). Only sessions
    without that setting publish into their own work folder.
    """
    home = spark.conf.get("spark.checkpoint.dir", None) or work_dir(spark)
    source = hashlib.sha256(base_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{home.rstrip('/')}/published/{source}/{name}"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder under the shared work folder."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    Later actions re-read the checkpoint files instead of recomputing the plan, and
    the frozen partitions stay identical across jobs, which the ranking operator
    relies on.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
