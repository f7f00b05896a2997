"""The study's headline analyses: ridership by weekday, by rain level, by ticket
category and by line and year.

All of them follow the row-level join of records to weather rows, but none
builds it: fact rows are first summed per day (or per line and year) on the
map side, and only those few thousand per-day rows meet the weather. A fact
row's weight in the join (how many weather rows share its day) is applied to
the sums, so a repeated weather day counts its records twice, exactly as the
joined table does.

Two long-standing conventions of these reports are the defaults, and each can be switched:

* rain groups are keyed on the weather row's raw date text, so every record
  without weather falls into one NULL "day" (``group_day="date"``); pass
  ``group_day="date_parsed"`` to count each service day separately;
* the line ranking totals 2016-2023 and leaves 2024 out of the total.

Every analysis also runs on a stored joined table (``plans.ingest``): pass that table as
``records`` and no weather.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raintap.functions.cleaning import RAIN_SPLITS, canonical_category, rain_bucket, rainfall_mm, validation_count
from raintap.operators.aggregates import (
    STUDY_YEARS,
    group_sum,
    mean_of_totals,
    row_total,
    year_columns,
)
from raintap.operators.joins import join_on_day, weather_rows
from raintap.plans.records import day_sums, with_day, with_join_weight
from raintap.plans.sql import JOINED_CTE, RECORDS_CTE, WEATHER_CTE, with_ctes

# Years added into the default ranking total of the line report (2024 is shown but not totalled).
RANKED_YEARS = tuple(range(2016, 2024))


def weekday_profile(records: DataFrame, weather: DataFrame | None = None) -> DataFrame:
    """Mean daily validations per weekday (1 = Sunday); NULL-day records form one day."""
    daily = day_sums(records)
    daily = daily.withColumn("weight", F.lit(1)) if weather is None else with_join_weight(daily, weather)
    daily = daily.select(
        F.dayofweek("date_parsed").alias("day_of_week"),
        (F.col("total_validations") * F.col("weight")).alias("total_validations"),
    )
    return mean_of_totals(daily, ["day_of_week"]).select("day_of_week", "avg_validations").orderBy("day_of_week")


def _joined_day_sums(joined: DataFrame) -> DataFrame:
    """A stored joined table summed per day, weather row and canonical category."""
    sums = joined.groupBy("date_parsed", "date", "rr", "categorie_titre").agg(
        F.sum(validation_count("nb_vald").cast("bigint")).alias("total_validations"))
    return sums.select("date_parsed", "date", "total_validations", rainfall_mm("rr").alias("mm"),
                       canonical_category("categorie_titre").alias("categorie_clean"))


def _rain_groups(records: DataFrame, weather: DataFrame | None, keys: Sequence[str],
                 group_day: str, splits: Sequence[float]) -> DataFrame:
    """Per (group day, rain level, *keys): sum of counts over the joined rows."""
    if weather is None:
        joined = _joined_day_sums(records)
    else:
        daily = day_sums(records, by_category="categorie_clean" in keys)
        joined = join_on_day(daily, weather_rows(weather).select("weather_day", "date", "mm"))
    joined = joined.withColumn(
        "rain_bucket_id", rain_bucket(F.coalesce(F.col("mm"), F.lit(0.0)), splits))
    return group_sum(joined, [group_day, "rain_bucket_id", *keys], value="total_validations")


def rain_impact(records: DataFrame, weather: DataFrame | None = None, group_day: str = "date",
                splits: Sequence[float] = RAIN_SPLITS) -> DataFrame:
    """Mean daily validations and number of days per rain level (0 dry, 1 medium, 2 heavy)."""
    groups = _rain_groups(records, weather, [], group_day, splits)
    return mean_of_totals(groups, ["rain_bucket_id"]).orderBy("rain_bucket_id")


def rain_impact_by_service_day(records: DataFrame, weather: DataFrame | None = None,
                               splits: Sequence[float] = RAIN_SPLITS) -> DataFrame:
    """``rain_impact`` with each service day its own group, days without weather included."""
    return rain_impact(records, weather, group_day="date_parsed", splits=splits)


def rain_impact_by_category(records: DataFrame, weather: DataFrame | None = None, group_day: str = "date",
                            splits: Sequence[float] = RAIN_SPLITS) -> DataFrame:
    """Mean daily validations and day count per rain level and canonical ticket category."""
    groups = _rain_groups(records, weather, ["categorie_clean"], group_day, splits)
    out = mean_of_totals(groups, ["rain_bucket_id", "categorie_clean"])
    return (out.select("rain_bucket_id", "categorie_clean", "avg_validations", "num_days")
            .orderBy("categorie_clean", "rain_bucket_id"))


def line_year_sums(records: DataFrame, weather: DataFrame | None,
                   years: Sequence[int] = STUDY_YEARS,
                   zero_filled: Sequence[int] | None = None) -> DataFrame:
    """Validations per line (code, label) with one column per year.

    With ``weather`` given, each fact row counts as often as it appears in the
    row-level join; without it, once. Rows with an unreadable day add to no
    year but keep their line in the result.
    """
    facts = records.select("code_stif_ligne", "libelle_ligne", "jour", validation_count("nb_vald").alias("n"))
    facts = with_day(facts, weather)
    value = F.col("n").cast("bigint") * F.col("weight")
    return facts.groupBy("code_stif_ligne", "libelle_ligne").agg(
        *year_columns(value, F.year("date_parsed"), years, zero_filled))


def _rank_lines(wide: DataFrame, k: int) -> DataFrame:
    order = [F.col("total_all_years").desc(),
             F.col("code_stif_ligne").asc_nulls_first(),
             F.col("libelle_ligne").asc_nulls_first()]
    return wide.orderBy(*order).limit(k)


def top_lines_by_year(records: DataFrame, weather: DataFrame | None = None, k: int = 20,
                      years: Sequence[int] = STUDY_YEARS,
                      total_years: Sequence[int] = RANKED_YEARS) -> DataFrame:
    """The ``k`` busiest lines with yearly columns, ranked on the ``total_years`` total.

    Years outside ``total_years`` are shown but not zero-filled (NULL when the
    line has no row that year) and not totalled. Ties go to the smaller code,
    then label, NULLs first.
    """
    wide = line_year_sums(records, weather, years, zero_filled=total_years)
    wide = wide.withColumn("total_all_years", row_total([str(y) for y in total_years]))
    return _rank_lines(wide, k)


def top_lines_all_years(records: DataFrame, weather: DataFrame | None = None, k: int = 20,
                        years: Sequence[int] = STUDY_YEARS) -> DataFrame:
    """The ``k`` busiest lines, every year zero-filled and counted in the total."""
    return top_lines_by_year(records, weather, k, years, total_years=years)


_HEAD = with_ctes(RECORDS_CTE, WEATHER_CTE, JOINED_CTE)

WEEKDAY_PROFILE_SQL = _HEAD + """
SELECT dow AS day_of_week, avg(CAST(total AS DOUBLE)) AS avg_validations
FROM (SELECT day, any_value(dow) AS dow, sum(n) AS total FROM joined GROUP BY day) t
GROUP BY dow
"""

RAIN_IMPACT_SQL = _HEAD + """
SELECT bucket AS rain_bucket_id, avg(CAST(total AS DOUBLE)) AS avg_validations, count(*) AS num_days
FROM (SELECT date, bucket, sum(n) AS total FROM joined GROUP BY date, bucket) t
GROUP BY bucket
"""

RAIN_IMPACT_BY_SERVICE_DAY_SQL = _HEAD + """
SELECT bucket AS rain_bucket_id, avg(CAST(total AS DOUBLE)) AS avg_validations, count(*) AS num_days
FROM (SELECT day, bucket, sum(n) AS total FROM joined GROUP BY day, bucket) t
GROUP BY bucket
"""

RAIN_IMPACT_BY_CATEGORY_SQL = _HEAD + """
SELECT bucket AS rain_bucket_id, category AS categorie_clean,
       avg(CAST(total AS DOUBLE)) AS avg_validations, count(*) AS num_days
FROM (SELECT date, bucket, category, sum(n) AS total FROM joined GROUP BY date, bucket, category) t
GROUP BY bucket, category
"""


def _line_year_sql(zero_filled: Sequence[int], totalled: Sequence[int]) -> str:
    cols = []
    for y in STUDY_YEARS:
        s = f"sum(CASE WHEN yr = {y} THEN n END)"
        if y in zero_filled:
            s = f"coalesce({s}, 0)"
        cols.append(f'CAST({s} AS BIGINT) AS "{y}"')
    total = " + ".join(f'coalesce("{y}", 0)' for y in totalled)
    return _HEAD + f"""
SELECT *, CAST({total} AS BIGINT) AS total_all_years FROM (
  SELECT code_stif_ligne, libelle_ligne, {", ".join(cols)}
  FROM joined GROUP BY code_stif_ligne, libelle_ligne) t
ORDER BY total_all_years DESC, code_stif_ligne ASC NULLS FIRST, libelle_ligne ASC NULLS FIRST
LIMIT 20
"""


TOP_LINES_BY_YEAR_SQL = _line_year_sql(RANKED_YEARS, RANKED_YEARS)
TOP_LINES_ALL_YEARS_SQL = _line_year_sql(STUDY_YEARS, STUDY_YEARS)
