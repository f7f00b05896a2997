"""Joining validation records to the station's daily weather.

The weather side is small (one station, one row per day, a few thousand rows
for a decade) while the fact side is the whole network. A broadcast hash join
keeps the fact side in place, but its size is proven before it is broadcast:
a side over the row bound is joined with an ordinary shuffle join instead,
which adaptive execution can still split when one day is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raintap.functions.cleaning import decimal_comma, rainfall_mm, weather_day

# Largest side, in rows, that joins are allowed to broadcast. Ten years of one
# station is under 4,000 rows; this bound still keeps the hash table to a few MB.
BROADCAST_ROW_LIMIT = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows, else unchanged.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even when
    the bound is exceeded.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def weather_rows(weather: DataFrame) -> DataFrame:
    """Raw weather rows with their parsed day and cleaned rainfall.

    Columns: ``weather_day`` (date or NULL), ``date`` and ``rr`` (raw text),
    ``mm`` (float, never NULL).
    """
    return weather.select(
        weather_day("date").alias("weather_day"),
        "date",
        "rr",
        rainfall_mm("rr").alias("mm"),
    )


def weather_by_day(weather: DataFrame) -> DataFrame:
    """One row per readable weather day.

    ``mm`` is the largest cleaned rainfall of the day's rows; ``rr``, ``tm``, ``um`` and
    ``ffm`` the largest readable rainfall, mean temperature, humidity and wind speed (NULL when none);
    ``weather_rows`` how many rows the day has, i.e. how many times the
    row-level join repeats each of its records.
    """
    readings = ("rr", "tm", "um", "ffm")
    return (
        weather.select(
            weather_day("date").alias("weather_day"),
            rainfall_mm("rr").alias("mm"),
            *[F.nanvl(decimal_comma(c, "double"), F.lit(None).cast("double")).alias(c) for c in readings],
        )
        .where(F.col("weather_day").isNotNull())
        .groupBy("weather_day")
        .agg(
            F.max("mm").alias("mm"),
            *[F.max(c).alias(c) for c in readings],
            F.count(F.lit(1)).alias("weather_rows"),
        )
    )


def join_on_day(facts: DataFrame, days: DataFrame, how: str = "left",
                fact_day: str = "date_parsed", other_day: str = "weather_day",
                max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Equi-join ``facts`` to a day-keyed table; the day key of ``days`` is dropped.

    NULL fact days match nothing, as in SQL. ``days`` is broadcast only when
    its size is proven under ``max_rows``.
    """
    small = bounded_broadcast(days, max_rows)
    joined = facts.join(small, facts[fact_day] == small[other_day], how)
    return joined.drop(small[other_day])
