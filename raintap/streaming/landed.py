"""Ingesting landed archives as they appear in a landing folder.

The ``binaryFile`` stream source lists the folder, takes each new file once
(its checkpoint remembers the files taken, ordered by modification time) and
hands each micro-batch to the same archive reader as the batch job. Rows are
written into a partition named by the micro-batch id, replaced if that batch
is replayed after a stop, so every file's rows are stored exactly once.
"""

from __future__ import annotations

import re

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raintap.plans.landed import landed_bound_lines
from raintap.sources.delimited import FACT_HEADER, canonical_fact_rows, misshapen_lines

BATCH = "stream_batch"

# Columns of the stored rows.
ROW_SCHEMA = ", ".join(["path string, member string, line_no long", *(f"{c.lower()} string" for c in FACT_HEADER),
                        f"{BATCH} long"])

# Columns of Spark's binaryFile source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def landed_file_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """New files of ``folder`` (recursively) as a stream in the landed-files listing shape."""
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
              .option("recursiveFileLookup", "true"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    df = reader.load(folder)
    return df.select("path", F.col("modificationTime").alias("modification_time"), "length", "content")


def relative_paths(df: DataFrame, root: str) -> DataFrame:
    """Replace ``path`` by its part below ``root`` (URI scheme and leading slashes ignored)."""
    body = re.escape(re.sub(r"^[a-z]+:", "", root).strip("/"))
    rel = F.regexp_extract("path", rf"^(?:[a-z]+:)?/*{body}/(.*)$", 1)
    return df.withColumn("path", F.when(rel != "", rel).otherwise(F.col("path")))


def stream_landed_ingest(files: DataFrame, out_path: str, checkpoint: str, root: str | None = None,
                         trigger: dict | None = None) -> DataFrame:
    """Canonical fact rows of every landed archive, appended as files arrive.

    ``files`` has the columns of a landed-files listing, from :func:`landed_file_stream` or from a stored
    listing read as a stream. Misshapen lines go to ``out_path-quarantine``. Returns the stored rows: an
    empty table if nothing has arrived.
    """
    spark = files.sparkSession
    # Makes the folder, so that the stored rows can be read before the first of them arrives.
    spark.createDataFrame([], ROW_SCHEMA).write.mode("append").partitionBy(BATCH).parquet(out_path)
    quarantine_path = f"{out_path}-quarantine"

    def ingest(batch: DataFrame, batch_id: int) -> None:
        if root:
            batch = relative_paths(batch, root)
        # Bound once per micro-batch and kept for its two writes, so each archive is unzipped once.
        bound = landed_bound_lines(batch).persist(StorageLevel.MEMORY_AND_DISK)
        for df, path in ((canonical_fact_rows(bound), out_path), (misshapen_lines(bound), quarantine_path)):
            (df.withColumn(BATCH, F.lit(batch_id)).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(path))
        bound.unpersist()

    q = (files.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint)
         .trigger(**(trigger or {"availableNow": True})).start())
    q.awaitTermination()
    return spark.read.schema(ROW_SCHEMA).parquet(out_path).drop(BATCH)
