"""Reports over network daily totals: one value per service day, then grouped.

Every report here starts from :func:`daily_totals`, which folds the fact table
to one row per readable service day on the map side; a decade is a few
thousand rows whatever the size of the fact table. Weather enters as one row
per day (the largest rainfall when a day was reported twice), so there is no
join fan-out in these reports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raintap.functions.cleaning import RAIN_SPLITS, rain_bucket
from raintap.operators.aggregates import mean_of_totals
from raintap.operators.joins import bounded_broadcast, join_on_day, weather_by_day
from raintap.plans.records import day_sums
from raintap.plans.sql import DAILY_CTE, RECORDS_CTE, WEATHER_CTE, with_ctes

# Daily mean temperature bands in degrees C: (upper bound, name), checked in order; 'hot' above.
TEMPERATURE_BANDS = ((5.0, "cold"), (15.0, "mild"), (25.0, "warm"))
TEMPERATURE_TOP = "hot"

# Daily mean wind speed bands in m/s: (upper bound, name), checked in order; 'windy' above.
WIND_BANDS = ((3.0, "calm"), (6.0, "breezy"))
WIND_TOP = "windy"

# z-score beyond which a day is reported as unusual for its weekday and year.
ANOMALY_Z = 3.0


def daily_totals(records: DataFrame) -> DataFrame:
    """``(date_parsed, total_validations, n_records)`` per readable service day."""
    return day_sums(records).where(F.col("date_parsed").isNotNull())


def daily_with_weather(records: DataFrame, weather: DataFrame,
                       splits: Sequence[float] = RAIN_SPLITS) -> DataFrame:
    """Daily totals with the day's rainfall ``mm`` (0 when missing), rain level, ``tm`` and ``ffm``."""
    days = join_on_day(daily_totals(records), weather_by_day(weather).drop("weather_rows"))
    mm = F.coalesce(F.col("mm"), F.lit(0.0).cast("float")).cast("float")
    return days.withColumn("mm", mm).withColumn("rain_bucket_id", rain_bucket(mm, splits))


def _band(value: str, bands: Sequence[tuple[float, str]], top: str):
    c = F.col(value)
    expr = F.when(c.isNull(), F.lit("unknown"))
    for bound, name in bands:
        expr = expr.when(c < F.lit(bound), F.lit(name))
    return expr.otherwise(F.lit(top))


def weekday_weekend_comparison(records: DataFrame) -> DataFrame:
    """Mean daily validations of weekend days (Saturday, Sunday) against working weekdays."""
    days = daily_totals(records).withColumn(
        "day_type",
        F.when(F.dayofweek("date_parsed").isin(1, 7), F.lit("weekend")).otherwise(F.lit("weekday")))
    return mean_of_totals(days, ["day_type"])


def seasonal_profile(records: DataFrame) -> DataFrame:
    """Mean daily validations per calendar month, all years pooled."""
    days = daily_totals(records).withColumn("month", F.month("date_parsed"))
    return mean_of_totals(days, ["month"])


def monthly_totals(records: DataFrame) -> DataFrame:
    """Validations per (year, month) with the number of service days seen and the daily mean."""
    days = daily_totals(records)
    out = days.groupBy(F.year("date_parsed").alias("year"), F.month("date_parsed").alias("month")).agg(
        F.sum("total_validations").alias("total_validations"),
        F.count(F.lit(1)).alias("num_days"))
    return out.withColumn("avg_daily", F.col("total_validations") / F.col("num_days"))


def weekday_profile_by_year(records: DataFrame) -> DataFrame:
    """Mean daily validations per weekday (1 = Sunday), separately for each year."""
    days = daily_totals(records).select(
        F.year("date_parsed").alias("year"), F.dayofweek("date_parsed").alias("day_of_week"),
        "total_validations")
    return mean_of_totals(days, ["year", "day_of_week"])


def daily_network_totals(records: DataFrame, weather: DataFrame) -> DataFrame:
    """One row per service day: weekday, total, record count, rainfall and rain level."""
    days = daily_with_weather(records, weather)
    return days.select(
        "date_parsed", F.dayofweek("date_parsed").alias("day_of_week"), "total_validations",
        "n_records", F.col("mm").alias("rr_mm"), "rain_bucket_id")


def rolling_7day_totals(records: DataFrame, window_days: int = 7) -> DataFrame:
    """Validations over the ``window_days`` calendar days ending on each service day.

    Each daily total is sent to the days whose window contains it, and one
    aggregation adds them up: a single shuffle keyed by day, with no global
    ordered window that would gather every day into one task.
    """
    days = daily_totals(records)
    spread = days.select(
        F.explode(F.sequence(F.lit(0), F.lit(window_days - 1))).alias("offset"),
        "date_parsed", "total_validations")
    spread = spread.withColumn("target", F.date_add("date_parsed", F.col("offset")))
    out = spread.groupBy("target").agg(
        F.max(F.when(F.col("offset") == 0, F.col("total_validations"))).alias("total_validations"),
        F.sum("total_validations").alias("rolling_7d"),
        F.count(F.lit(1)).cast("int").alias("days_in_window"))
    return (out.where(F.col("total_validations").isNotNull())
            .select(F.col("target").alias("date_parsed"), "total_validations", "rolling_7d", "days_in_window"))


def anomaly_days(records: DataFrame, z_limit: float = ANOMALY_Z) -> DataFrame:
    """Days whose total is more than ``z_limit`` population standard deviations from
    the mean of the same weekday in the same year."""
    days = daily_totals(records).withColumns({
        "year": F.year("date_parsed"), "dow": F.dayofweek("date_parsed")})
    stats = days.groupBy("year", "dow").agg(
        F.avg(F.col("total_validations").cast("double")).alias("expected"),
        F.stddev_pop(F.col("total_validations").cast("double")).alias("sd"))
    # At most 7 rows per four-digit year (70,000 rows), so the broadcast needs no size check.
    joined = days.join(F.broadcast(stats), ["year", "dow"])
    z = F.when(F.col("sd") != 0, (F.col("total_validations") - F.col("expected")) / F.col("sd"))
    return (joined.withColumn("z", z).where(F.abs(F.col("z")) > z_limit)
            .select("date_parsed", "total_validations", "expected", "z"))


def approx_daily_total_quantiles(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of daily totals per weekday, with the exact day count."""
    days = daily_totals(records).withColumn("day_of_week", F.dayofweek("date_parsed"))
    q = F.percentile_approx("total_validations", [0.5, 0.9], accuracy)
    out = days.groupBy("day_of_week").agg(q.alias("q"), F.count(F.lit(1)).alias("num_days"))
    return out.select("day_of_week", F.col("q")[0].cast("bigint").alias("p50"),
                      F.col("q")[1].cast("bigint").alias("p90"), "num_days")


def rain_impact_by_year(records: DataFrame, weather: DataFrame) -> DataFrame:
    """Mean daily validations per (year, rain level), with each day counted once."""
    days = daily_with_weather(records, weather).withColumn("year", F.year("date_parsed"))
    return mean_of_totals(days, ["year", "rain_bucket_id"])


def rain_impact_by_weekday(records: DataFrame, weather: DataFrame) -> DataFrame:
    """Mean daily validations per (weekday, rain level), so the weekday mix does not bias the effect."""
    days = daily_with_weather(records, weather).withColumn("day_of_week", F.dayofweek("date_parsed"))
    return mean_of_totals(days, ["day_of_week", "rain_bucket_id"])


def temperature_impact(records: DataFrame, weather: DataFrame) -> DataFrame:
    """Mean daily validations per band of the day's mean temperature."""
    days = daily_with_weather(records, weather).withColumn(
        "temp_band", _band("tm", TEMPERATURE_BANDS, TEMPERATURE_TOP))
    return mean_of_totals(days, ["temp_band"])


def wind_impact(records: DataFrame, weather: DataFrame) -> DataFrame:
    """Mean daily validations per band of the day's mean wind speed."""
    days = daily_with_weather(records, weather).withColumn("wind_band", _band("ffm", WIND_BANDS, WIND_TOP))
    return mean_of_totals(days, ["wind_band"])


def unmatched_fact_days(records: DataFrame, weather: DataFrame) -> DataFrame:
    """Service days with records but no weather row."""
    wx_days = bounded_broadcast(weather_by_day(weather).select("weather_day"))
    days = daily_totals(records)
    out = days.join(wx_days, days["date_parsed"] == wx_days["weather_day"], "left_anti")
    return out.select("date_parsed", "n_records", "total_validations")


_HEAD = with_ctes(RECORDS_CTE, WEATHER_CTE, DAILY_CTE)

WEEKDAY_WEEKEND_COMPARISON_SQL = _HEAD + """
SELECT CASE WHEN dow IN (1, 7) THEN 'weekend' ELSE 'weekday' END AS day_type,
       avg(CAST(total AS DOUBLE)) AS avg_validations, count(*) AS num_days
FROM daily GROUP BY 1
"""

SEASONAL_PROFILE_SQL = _HEAD + """
SELECT mon AS month, avg(CAST(total AS DOUBLE)) AS avg_validations, count(*) AS num_days
FROM daily GROUP BY 1
"""

MONTHLY_TOTALS_SQL = _HEAD + """
SELECT yr AS year, mon AS month, CAST(sum(total) AS BIGINT) AS total_validations, count(*) AS num_days,
       CAST(sum(total) AS DOUBLE) / count(*) AS avg_daily
FROM daily GROUP BY 1, 2
"""

WEEKDAY_PROFILE_BY_YEAR_SQL = _HEAD + """
SELECT yr AS year, dow AS day_of_week, avg(CAST(total AS DOUBLE)) AS avg_validations, count(*) AS num_days
FROM daily GROUP BY 1, 2
"""

DAILY_NETWORK_TOTALS_SQL = _HEAD + """
SELECT day AS date_parsed, dow AS day_of_week, total AS total_validations, nrec AS n_records,
       mm AS rr_mm, bucket AS rain_bucket_id
FROM dailyw
"""

ROLLING_7DAY_TOTALS_SQL = _HEAD + """
SELECT a.day AS date_parsed, any_value(a.total) AS total_validations,
       CAST(sum(b.total) AS BIGINT) AS rolling_7d, CAST(count(*) AS INTEGER) AS days_in_window
FROM daily a JOIN daily b ON b.day BETWEEN a.day - INTERVAL 6 DAY AND a.day
GROUP BY a.day
"""

ANOMALY_DAYS_SQL = _HEAD + """
, stats AS (SELECT yr, dow, avg(CAST(total AS DOUBLE)) AS expected, stddev_pop(CAST(total AS DOUBLE)) AS sd
            FROM daily GROUP BY 1, 2)
SELECT day AS date_parsed, total AS total_validations, expected, z FROM (
  SELECT daily.*, expected, CASE WHEN sd <> 0 THEN (total - expected) / sd END AS z
  FROM daily JOIN stats USING (yr, dow)) t
WHERE abs(z) > 3
"""

RAIN_IMPACT_BY_YEAR_SQL = _HEAD + """
SELECT yr AS year, bucket AS rain_bucket_id, avg(CAST(total AS DOUBLE)) AS avg_validations, count(*) AS num_days
FROM dailyw GROUP BY 1, 2
"""

RAIN_IMPACT_BY_WEEKDAY_SQL = _HEAD + """
SELECT dow AS day_of_week, bucket AS rain_bucket_id, avg(CAST(total AS DOUBLE)) AS avg_validations,
       count(*) AS num_days
FROM dailyw GROUP BY 1, 2
"""

TEMPERATURE_IMPACT_SQL = _HEAD + """
SELECT CASE WHEN tm IS NULL THEN 'unknown' WHEN tm < 5 THEN 'cold' WHEN tm < 15 THEN 'mild'
            WHEN tm < 25 THEN 'warm' ELSE 'hot' END AS temp_band,
       avg(CAST(total AS DOUBLE)) AS avg_validations, count(*) AS num_days
FROM dailyw GROUP BY 1
"""

WIND_IMPACT_SQL = _HEAD + """
SELECT CASE WHEN ffm IS NULL THEN 'unknown' WHEN ffm < 3 THEN 'calm' WHEN ffm < 6 THEN 'breezy'
            ELSE 'windy' END AS wind_band,
       avg(CAST(total AS DOUBLE)) AS avg_validations, count(*) AS num_days
FROM dailyw GROUP BY 1
"""

UNMATCHED_FACT_DAYS_SQL = _HEAD + """
SELECT day AS date_parsed, nrec AS n_records, total AS total_validations
FROM daily WHERE day NOT IN (SELECT wday FROM wday)
"""
