"""Published tables that are replaced atomically and never lose a committed version.

A published table is a folder holding immutable versions and a commit log::

    <root>/versions/<version>/...   data files written by Spark
    <root>/_commits/<version>       marker naming the data folder, created once it is complete

Readers open the newest committed version, so a job stopped half-way leaves the
previous contents visible and a rerun simply commits a new version; "replace what
the table held" never needs deleting anything. Named commits (for example one per
streaming micro-batch) make a write idempotent: if the name is already committed,
the write is skipped.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _new_version() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def committed(spark: SparkSession, root: str) -> list[str]:
    """Committed version names of a published table, oldest first."""
    fs, path = _fs(spark, f"{root.rstrip('/')}/_commits")
    if not fs.exists(path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(path))
    return sorted(n for n in names if not n.startswith((".", "_")))


def current_version(spark: SparkSession, root: str) -> str | None:
    versions = committed(spark, root)
    return versions[-1] if versions else None


def _commit(spark: SparkSession, root: str, name: str, folder: str) -> None:
    """Create the commit marker ``name``; its content names the data folder.

    The marker appears under its name only once it is complete, so a run that stops
    half-way leaves no commit, and the next run writes it again.
    """
    fs, path = _fs(spark, f"{root}/_commits/{name}")
    _, draft = _fs(spark, f"{root}/_commits/_{name}.{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    out.write(bytearray(folder.encode("utf-8")))
    out.close()
    if not fs.rename(draft, path):
        raise FileExistsError(f"{name} is already committed at {root}")


def publish(
    df: DataFrame,
    root: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    version: str | None = None,
) -> str:
    """Write ``df`` as a new version of the table at ``root`` and commit it.

    Data goes to a fresh folder first; the commit marker is created only after the
    write succeeded. With an explicit ``version`` name the write is idempotent: an
    already committed name is left as it is. Returns the committed version name.
    """
    spark = df.sparkSession
    root = root.rstrip("/")
    name = version or _new_version()
    if version is not None and name in committed(spark, root):
        return name
    folder = f"{name}.{uuid.uuid4().hex[:8]}"
    df.write.format(fmt).options(**(options or {})).mode("errorifexists").save(f"{root}/versions/{folder}")
    _commit(spark, root, name, folder)
    return name


def publish_tables(tables: dict[str, DataFrame], root: str, version: str | None = None) -> str:
    """Write several tables as one new version of ``root``; readers see all of them or none.

    Each lies in ``<name>.parquet`` of the returned folder, so that the folder can be read like
    the one that the tables came from.
    """
    root, name = root.rstrip("/"), version or _new_version()
    folder = f"{name}.{uuid.uuid4().hex[:8]}"
    for table, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{root}/versions/{folder}/{table}.parquet")
        spark = df.sparkSession
    _commit(spark, root, name, folder)
    return f"{root}/versions/{folder}"


def version_path(spark: SparkSession, root: str, version: str) -> str:
    """Data folder of a committed version."""
    root = root.rstrip("/")
    fs, path = _fs(spark, f"{root}/_commits/{version}")
    jvm = spark.sparkContext._jvm
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(path), "UTF-8"))
    folder = reader.readLine()
    reader.close()
    return f"{root}/versions/{folder}"


def read_published(
    spark: SparkSession,
    root: str,
    fmt: str = "parquet",
    schema: StructType | None = None,
    options: dict[str, str] | None = None,
    version: str | None = None,
) -> DataFrame:
    """The newest committed version of a published table (or a named one)."""
    name = version or current_version(spark, root)
    if name is None:
        raise FileNotFoundError(f"nothing has been published at {root}")
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(version_path(spark, root, name))


def read_all_published(
    spark: SparkSession, root: str, fmt: str = "parquet", schema: StructType | None = None
) -> DataFrame | None:
    """Every committed version together (for append-style logs), or None."""
    names = committed(spark, root)
    if not names:
        return None
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load([version_path(spark, root, n) for n in names])
