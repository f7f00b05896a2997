"""Typed views of the raw tables, and the records-to-weather join.

``cleaned_records`` adds typed columns beside the raw text; Catalyst keeps
only the ones a query uses. ``joined_records`` is the row-level join the study
is built on: each fact row is paired with every weather row of its service
day, and fact rows without one are kept once with NULL weather.

Day texts repeat across millions of rows, so the strict date parser runs per
distinct text: ``day_sums`` sums by the raw text before parsing, and
``day_lookup``/``with_day`` attach parsed days (and weather) to fact rows
through a small broadcast table keyed by the raw text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raintap.functions.cleaning import canonical_category, service_day, validation_count
from raintap.operators.joins import join_on_day, weather_by_day, weather_rows
from raintap.sources.tables import RECORD_COLUMNS

# Columns of the joined table: the day, the nine fact columns, then the weather date and rainfall.
JOINED_COLUMNS = ("date_parsed", *RECORD_COLUMNS, "date", "rr")


def cleaned_records(records: DataFrame) -> DataFrame:
    """Fact rows with ``date_parsed`` (date), ``n`` (int) and ``categorie_clean`` added."""
    return records.withColumns({
        "date_parsed": service_day("jour"),
        "n": validation_count("nb_vald"),
        "categorie_clean": canonical_category("categorie_titre"),
    })


def dated_records(records: DataFrame) -> DataFrame:
    """:func:`cleaned_records`, under the name that day-level reports use."""
    return cleaned_records(records)


def day_sums(records: DataFrame, by_category: bool = False) -> DataFrame:
    """Per service day (and canonical category): ``total_validations`` and ``n_records``.

    Rows are first summed per raw day text (and raw category), then the few
    thousand distinct texts are parsed and summed again. Each text maps to one
    day, so the result is the same as parsing every row, while the strict
    date parser runs once per distinct text instead of once per fact row.
    Unreadable days form one NULL day.
    """
    raw = ["jour", "categorie_titre"] if by_category else ["jour"]
    by_text = records.groupBy(*raw).agg(
        F.sum(validation_count("nb_vald").cast("bigint")).alias("total_validations"),
        F.count(F.lit(1)).alias("n_records"))
    keys = [service_day("jour").alias("date_parsed")]
    if by_category:
        keys.append(canonical_category("categorie_titre").alias("categorie_clean"))
    return by_text.groupBy(*keys).agg(
        F.sum("total_validations").alias("total_validations"),
        F.sum("n_records").alias("n_records"))


def with_day(facts: DataFrame, weather: DataFrame | None = None) -> DataFrame:
    """``facts`` with their ``date_parsed``, and ``weight``: how often a row appears in the join to ``weather``.

    Without weather every row counts once.
    """
    dated = facts.withColumn("date_parsed", service_day("jour"))
    if weather is None:
        return dated.withColumn("weight", F.lit(1).cast("bigint"))
    return with_join_weight(dated, weather)


def joined_records(records: DataFrame, weather: DataFrame) -> DataFrame:
    """Every fact row with the ``date`` and ``rr`` of each weather row of its day.

    Nothing is filtered or deduplicated: a day with two weather rows repeats
    its fact rows, and fact rows with an unreadable day keep NULL weather.
    """
    wx = weather_rows(weather).select("weather_day", "date", "rr")
    return join_on_day(records.withColumn("date_parsed", service_day("jour")), wx).select(*JOINED_COLUMNS)


def day_multiplicity(weather: DataFrame) -> DataFrame:
    """``(weather_day, weather_rows)``: how many weather rows each readable day has."""
    return weather_by_day(weather).select("weather_day", "weather_rows")


def with_join_weight(facts: DataFrame, weather: DataFrame, day: str = "date_parsed",
                     name: str = "weight") -> DataFrame:
    """Add how many times each fact row appears in the row-level join (at least 1).

    Summing ``n * weight`` over facts equals summing ``n`` over the joined rows,
    without building them.
    """
    joined = join_on_day(facts, day_multiplicity(weather), fact_day=day)
    return joined.withColumn(name, F.coalesce(F.col("weather_rows"), F.lit(1)).cast("bigint")).drop("weather_rows")
