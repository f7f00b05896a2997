"""Readers for the stored raw tables of the study.

Each table is a Parquet dataset named ``<name>.parquet`` inside a data folder:

* ``validation_records`` - one row per line of a quarterly fact file, all text,
  plus the file name and its publication time;
* ``weather_obs`` - one row per line of the yearly station files, all text;
* ``landed_files`` - downloaded files as a binary-file listing
  (path, modification_time, length, content);
* ``order_responses`` - the weather service's answers to data orders.

Readers return lazy DataFrames; Catalyst prunes the columns and pushes the
filters of whatever query consumes them down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from raintap.operators.joins import bounded_broadcast
from raintap.sources.delimited import header_names, split_fields

RECORDS = "validation_records"
WEATHER = "weather_obs"
LANDED = "landed_files"
RESPONSES = "order_responses"

# The nine columns of a stored fact row, in table order.
RECORD_COLUMNS = (
    "jour", "code_stif_trns", "code_stif_res", "code_stif_ligne", "libelle_ligne",
    "categorie_titre", "nb_vald", "file_name", "published_at",
)

# The six columns that together name one published count (day, operator, network, line, label, ticket).
RECORD_KEY = RECORD_COLUMNS[:6]

# Columns whose texts many records share: those of a line, and the ticket category.
SHARED_TEXTS = (RECORD_KEY[1:5], RECORD_KEY[5:])


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def as_glob(path: str) -> str:
    """``path`` as a one-element glob, which the file stream source accepts for a single file."""
    head, _, name = path.rstrip("/").rpartition("/")
    return f"{head}/{{{name}}}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RECORDS)


def read_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, WEATHER)


def read_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LANDED)


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RESPONSES)


# Columns of a station's yearly observation file, all kept as text.
WEATHER_FILE_COLUMNS = ("poste", "date", "rr", "tn", "tx", "tm", "um", "ffm")


def read_weather_files(spark: SparkSession, paths: str | list[str], null_value: str | None = None) -> DataFrame:
    """Station files (``;``-separated, header line, decimal commas) as weather rows, all text.

    Each file's fields are bound by its own header line, the one that names ``DATE``, so files may order
    their columns differently; case is ignored and a file without such a line gives no rows.
    ``file_name`` is the name of the file each row came from. Blank fields are empty strings unless
    ``null_value`` names the text that stands for a missing value; columns a file lacks are NULL.
    """
    lines = (spark.read.option("recursiveFileLookup", True).text(paths)
             .select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("line")))
    is_header = F.col("line").rlike(r'(?i)(^|;)\uFEFF?\s*"?date"?\s*(;|$)')
    headers = (lines.where(is_header).groupBy("file").agg(F.first("line").alias("header"))
               .select("file", header_names("header", F.lit(";")).alias("names")))
    rows = (lines.where(~is_header & (F.trim("line") != "")).join(bounded_broadcast(headers), "file")
            .withColumn("fields", split_fields("line", F.lit(";"))))

    def text(name: str) -> Column:
        at = F.array_position("names", name.upper()).cast("int")
        value = F.coalesce(F.try_element_at("fields", at), F.lit(""))
        return F.when(at > 0, value if null_value is None else F.nullif(value, F.lit(null_value))).alias(name)

    return rows.select(*map(text, WEATHER_FILE_COLUMNS), F.element_at(F.split("file", "/"), -1).alias("file_name"))
