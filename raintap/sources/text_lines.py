"""Numbered lines of plain text files, however large.

Spark's text source cuts a large file into blocks, read by different tasks, and gives no line numbers.
A first pass counts the lines of every block; the sum of the counts before a block is then added to the
position of a line within it. The counts are one row per block, not per line.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from raintap.operators.joins import bounded_broadcast
from raintap.operators.storage import cut_lineage


@dataclass
class TextLines:
    """``lines`` of all files and their ``first_lines``, both as ``(path, member, line_no, line)``."""

    lines: DataFrame
    first_lines: DataFrame


def _columns(df: DataFrame, line_no, line) -> DataFrame:
    return df.select("path", F.element_at(F.split("path", "/"), -1).alias("member"),
                     line_no.cast("long").alias("line_no"), line.alias("line"))


def numbered_lines(spark: SparkSession, folder: str, glob: str | None = None) -> TextLines:
    """Lines of the files in ``folder`` and its subfolders whose names match ``glob``.

    Lines end in LF or CRLF. A file is UTF-8, or ISO-8859-1 if any of its lines is not valid UTF-8.
    ``member`` is the file's name. Empty files give no rows.
    """
    reader = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    # A task reads a block from start to end, so ids grow by one from line to line of the block.
    raw = reader.text(folder).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("id"), "value")
    blocks = raw.groupBy("path", "block").agg(
        F.count(F.lit(1)).alias("n"), F.min("id").alias("first_id"), F.min_by("value", "id").alias("first_line"),
        F.bool_and(F.is_valid_utf8("value")).alias("utf8"))
    file = Window.partitionBy("path")
    before = F.sum("n").over(file.orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    blocks = cut_lineage(blocks.select(
        "path", "block", "first_id", "first_line", F.coalesce(before, F.lit(0)).alias("before"),
        F.bool_and("utf8").over(file).alias("utf8")))

    def text(value: str):
        decoded = F.when(F.col("utf8"), F.col(value)).otherwise(F.decode(F.col(value).cast("binary"), "ISO-8859-1"))
        return F.regexp_replace(decoded, r"\r\z", "")

    lines = raw.join(bounded_broadcast(blocks.drop("first_line")), ["path", "block"])
    starts = blocks.where("before = 0").groupBy("path").agg(F.min_by(F.struct("first_line", "utf8"), "block").alias("b"))
    return TextLines(
        _columns(lines, F.col("before") + F.col("id") - F.col("first_id") + 1, text("value")),
        _columns(starts.select("path", "b.*"), F.lit(1), text("first_line")))
