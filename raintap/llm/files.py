"""Files that tasks write to and read from shared folders, through Arrow's file systems."""

from __future__ import annotations

import re
import uuid

from pyarrow import fs
from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession, folder: str) -> str:
    """``folder`` made, if it is missing, and as a full address that every task understands.

    A path without a scheme lies on the cluster's own file system, as for Spark's writers.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    store.mkdirs(path)
    return re.sub(r"^file:/+", "file:///", store.makeQualified(path).toString())


def write_whole(uri: str, data: bytes) -> None:
    """Write a file that appears under its name only when complete; a repeated task replaces it."""
    store, path = fs.FileSystem.from_uri(uri)
    part = f"{path}.{uuid.uuid4().hex}.part"
    with store.open_output_stream(part) as out:
        out.write(data)
    store.move(part, path)


def open_for_ranges(uri: str):
    """An open file that can read any range: ``read_at(n_bytes, offset)`` and ``size()``."""
    store, path = fs.FileSystem.from_uri(uri)
    return store.open_input_file(path)
