"""Days set against the usual level of their surroundings: public holidays, and the days around rain.

The usual level of a day is the mean total of ordinary days one and two weeks before and after it, so that
weekday and season cancel out. Everything here works on one row per calendar day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raintap.functions.cleaning import rain_bucket
from raintap.operators.joins import join_on_day, weather_by_day
from raintap.operators.storage import cut_lineage
from raintap.plans.maintenance import current_records
from raintap.plans.network_days import daily_totals
from raintap.plans.sql import RECORDS_CTE, WEATHER_CTE, with_ctes

# Distances in days of the days that make up the usual level.
SURROUNDINGS = (-14, -7, 7, 14)

# Public holidays of France: on a fixed (month, day), or so many days after Easter Sunday.
FIXED_HOLIDAYS = {
    "new_year": (1, 1), "labour_day": (5, 1), "victory_day": (5, 8), "national_day": (7, 14), "assumption": (8, 15),
    "all_saints": (11, 1), "armistice": (11, 11), "christmas": (12, 25),
}
EASTER_HOLIDAYS = {"easter_monday": 1, "ascension": 39, "whit_monday": 50}

# Days around rain that are reported, and the rain levels that count as rain.
AROUND_RAIN = range(-3, 8)


def easter_sunday(year: int) -> dt.date:
    """Gregorian Easter: the Sunday after the first church full moon from 21 March on."""
    century = year // 100
    # Age of the moon on 1 January, corrected for skipped leap days and the drift of the lunar cycle.
    epact = (11 * (year % 19) + 8 - century + century // 4 + (8 * century + 13) // 25) % 30
    if epact == 24 or (epact == 25 and year % 19 > 10):
        epact += 1
    moon = dt.date(year, 3, 21) + dt.timedelta(days=(23 - epact) % 30)
    return moon + dt.timedelta(days=6 - moon.weekday() or 7)


def holidays(years: Iterable[int]) -> list[tuple[dt.date, str]]:
    """Public holidays and bridge days of ``years``.

    A bridge is a Monday before a holiday on Tuesday, or a Friday after one on Thursday, if it is no holiday.
    """
    found = []
    for year in years:
        found += [(dt.date(year, *day), name) for name, day in FIXED_HOLIDAYS.items()]
        found += [(easter_sunday(year) + dt.timedelta(days=n), name) for name, n in EASTER_HOLIDAYS.items()]
    days = {day for day, _ in found}
    bridges = {day + dt.timedelta(days={1: -1, 3: 1}[day.weekday()]) for day in days if day.weekday() in (1, 3)}
    return found + [(day, "bridge") for day in sorted(bridges - days)]


def with_deviation(days: DataFrame, ordinary: str) -> DataFrame:
    """``days`` with ``deviation``: how far, as a share, each total lies from its usual level.

    Only days for which the column ``ordinary`` holds make up usual levels. Days without one above 0 have NULL.
    """
    near = F.explode(F.array(*map(F.lit, SURROUNDINGS)))
    usual = (days.where(ordinary).select("total_validations", "date_parsed", near.alias("distance"))
             .groupBy(F.date_add("date_parsed", F.col("distance")).alias("near_day")).agg(F.avg("total_validations").alias("usual")))
    deviation = F.when(F.col("usual") > 0, F.col("total_validations") / F.col("usual") - 1)
    return join_on_day(days, usual, other_day="near_day").withColumn("deviation", deviation).drop("usual")


def holiday_impact(records: DataFrame) -> DataFrame:
    """Per public holiday, and for bridge days: days with records, their mean total and mean deviation.

    Only current records count. A day with two names counts for both.
    """
    days = cut_lineage(daily_totals(current_records(records, ["jour", "nb_vald"])).select("date_parsed", "total_validations"))
    years = {r[0] for r in days.select(F.year("date_parsed")).distinct().collect()}
    # The last Monday of a year may lead to New Year's Day.
    named = holidays(sorted(y for y in years | {y + 1 for y in years} if y < dt.MAXYEAR))
    names = days.sparkSession.createDataFrame(named, "holiday_day date, holiday string")
    special = names.groupBy("holiday_day").agg(F.collect_set("holiday").alias("names"))
    days = join_on_day(days, special, other_day="holiday_day").withColumn("ordinary", F.col("names").isNull())
    return (with_deviation(days, "ordinary").where("deviation IS NOT NULL")
            .select(F.explode("names").alias("holiday"), "total_validations", "deviation").groupBy("holiday")
            .agg(F.count(F.lit(1)).alias("n_days"), F.avg("total_validations").alias("avg_validations"),
                 F.avg("deviation").alias("mean_deviation")))


def rain_aftermath(records: DataFrame, weather: DataFrame) -> DataFrame:
    """How far ridership lies from its usual level on rainy days and on the dry days around them.

    One row per rain level and distance in days from the rainy day (0 is that day itself). Only current
    records count, and only dry days make up usual levels. A day near several rainy ones counts for each.
    """
    days = join_on_day(daily_totals(current_records(records, ["jour", "nb_vald"])), weather_by_day(weather).select("weather_day", "mm"))
    days = days.select("date_parsed", "total_validations", rain_bucket(F.coalesce("mm", F.lit(0.0))).alias("rain_bucket_id"))
    days = cut_lineage(days.withColumn("dry", F.col("rain_bucket_id") == 0))
    deviations = with_deviation(days, "dry").where("deviation IS NOT NULL").select("date_parsed", "dry", "deviation")
    after = F.explode(F.array(*map(F.lit, AROUND_RAIN)))
    events = days.where("NOT dry").select("rain_bucket_id", "date_parsed", after.alias("days_after")).select(
        "rain_bucket_id", "days_after", F.date_add("date_parsed", F.col("days_after")).alias("date_parsed"))
    return (events.join(deviations, "date_parsed").where("dry OR days_after = 0").groupBy("rain_bucket_id", "days_after")
            .agg(F.count(F.lit(1)).alias("n_days"), F.avg("deviation").alias("mean_deviation"),
                 F.stddev_samp("deviation").alias("std_dev")))


_DAYS = """
, days AS (
  SELECT day, sum(n) AS total
  FROM (SELECT day, n, row_number() OVER (
          PARTITION BY jour, code_stif_trns, code_stif_res, code_stif_ligne, libelle_ligne, categorie_titre
          ORDER BY published_at DESC, nb_vald DESC NULLS LAST) AS rn FROM rec) r
  WHERE rn = 1 AND day IS NOT NULL GROUP BY day
)"""

# Easter Sundays are those of the years that the published files cover, and of the next.
HOLIDAY_IMPACT_SQL = with_ctes(RECORDS_CTE) + _DAYS + """
, easter(e) AS (VALUES (DATE '2016-03-27'), (DATE '2017-04-16'), (DATE '2018-04-01'), (DATE '2019-04-21'), (DATE '2020-04-12'),
  (DATE '2021-04-04'), (DATE '2022-04-17'), (DATE '2023-04-09'), (DATE '2024-03-31'), (DATE '2025-04-20')
), holiday AS (
  SELECT make_date(year(e), m, d) AS h, name FROM easter CROSS JOIN (VALUES (1, 1, 'new_year'), (5, 1, 'labour_day'),
    (5, 8, 'victory_day'), (7, 14, 'national_day'), (8, 15, 'assumption'), (11, 1, 'all_saints'), (11, 11, 'armistice'),
    (12, 25, 'christmas')) f(m, d, name)
  UNION ALL SELECT e + n, name FROM easter CROSS JOIN (VALUES (1, 'easter_monday'), (39, 'ascension'), (50, 'whit_monday')) f(n, name)
), special AS (
  SELECT h, name FROM holiday
  UNION SELECT b, 'bridge' FROM (SELECT CASE isodow(h) WHEN 2 THEN h - 1 WHEN 4 THEN h + 1 END AS b FROM holiday) t
  WHERE b IS NOT NULL AND b NOT IN (SELECT h FROM holiday)
), compared AS (
  SELECT d.day, d.total, avg(o.total) AS usual
  FROM days d JOIN days o ON abs(d.day - o.day) IN (7, 14) AND o.day NOT IN (SELECT h FROM special) GROUP BY 1, 2
)
SELECT name AS holiday, count(*) AS n_days, avg(total) AS avg_validations, avg(total / usual - 1) AS mean_deviation
FROM compared JOIN special ON day = h WHERE usual > 0 GROUP BY 1
"""

RAIN_AFTERMATH_SQL = with_ctes(RECORDS_CTE, WEATHER_CTE) + _DAYS + """
, leveled AS (
  SELECT day, total, CASE WHEN coalesce(mm, 0) >= 15 THEN 2.0 WHEN coalesce(mm, 0) >= 1 THEN 1.0 ELSE 0.0 END AS level
  FROM days LEFT JOIN wday ON day = wday.wday
), compared AS (
  SELECT d.day, d.level, d.total / avg(o.total) - 1 AS deviation
  FROM leveled d JOIN leveled o ON abs(d.day - o.day) IN (7, 14) AND o.level = 0 GROUP BY d.day, d.level, d.total HAVING avg(o.total) > 0
)
SELECT e.level AS rain_bucket_id, CAST(c.day - e.day AS INTEGER) AS days_after, count(*) AS n_days,
       avg(deviation) AS mean_deviation, CASE WHEN count(*) > 1 THEN stddev_samp(deviation) END AS std_dev
FROM leveled e JOIN compared c ON c.day - e.day BETWEEN -3 AND 7 AND (c.level = 0 OR c.day = e.day)
WHERE e.level > 0 GROUP BY 1, 2
"""
