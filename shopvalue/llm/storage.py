"""Shared intermediate tables, and reading files from tasks.

Everything that one stage leaves for another goes to the session's shared work folder
(``spark.checkpoint.dir``), never to a machine's own disk.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from shopvalue.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    It cuts the lineage like a checkpoint. Unlike one, the plans that read it know its
    size in bytes, so Spark broadcasts it exactly when it is below the session's limit.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def open_store(uri: str):
    """The pyarrow file system of a Hadoop-style path, and the path inside it."""
    from pyarrow import fs

    uri = re.sub("^file:/+", "file:///", re.sub("^s3[an]:", "s3:", uri))
    return fs.FileSystem.from_uri(uri)
