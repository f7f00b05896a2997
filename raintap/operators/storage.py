"""Where and how jobs store the tables they produce.

Stored tables go to a shared folder that every executor can reach. By default
that is the session's checkpoint folder (``spark.checkpoint.dir`` or
``SparkContext.setCheckpointDir``), which a cluster points at shared storage;
callers can pass an explicit folder instead. Each run writes to a new folder,
so a DataFrame read back from it stays valid for as long as the caller keeps it.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def storage_root(spark: SparkSession) -> str:
    """The shared folder named by the session for checkpoints."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise ValueError(
            "No shared folder for stored tables: set spark.checkpoint.dir "
            "(or pass an explicit output folder)."
        )
    return root.rstrip("/")


def new_table_path(spark: SparkSession, name: str, base: str | None = None) -> str:
    """A fresh folder for one run of a job that stores ``name``."""
    root = (base or storage_root(spark)).rstrip("/")
    return f"{root}/raintap/{name}/{uuid.uuid4().hex}"


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                  mode: str = "overwrite") -> str:
    """Write ``df`` as Parquet, replacing any earlier version at ``path``."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def store_and_reload(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` and return the stored table, which also cuts the lineage."""
    write_parquet(df, path, partition_by)
    return df.sparkSession.read.parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` stored once in the shared folder and read back (survives lost executors).

    Raises ``ValueError`` when the session names no shared folder.
    """
    return store_and_reload(df, new_table_path(df.sparkSession, "steps"))
