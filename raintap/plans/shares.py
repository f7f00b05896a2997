"""Yearly network figures and the shares of categories and operators in them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raintap.operators.aggregates import group_sum, mean_of_totals, with_share
from raintap.plans.records import dated_records, day_sums
from raintap.plans.sql import RECORDS_CTE, with_ctes


def _dated(records: DataFrame) -> DataFrame:
    return (dated_records(records).where(F.col("date_parsed").isNotNull())
            .withColumn("year", F.year("date_parsed")))


def yearly_network_totals(records: DataFrame) -> DataFrame:
    """Per year (NULL for unreadable days): validations, service days, active lines, records."""
    # Distinct counts copy their input once each, so they run over a row per day and line.
    line_days = dated_records(records).groupBy("date_parsed", "code_stif_ligne").agg(
        F.sum(F.col("n").cast("bigint")).alias("n"), F.count(F.lit(1)).alias("rows"))
    return line_days.groupBy(F.year("date_parsed").alias("year")).agg(
        F.sum("n").alias("total_validations"),
        F.countDistinct("date_parsed").alias("num_days"),
        F.countDistinct("code_stif_ligne").alias("n_lines"),
        F.sum("rows").alias("n_records"))


def category_share_by_year(records: DataFrame) -> DataFrame:
    """Validations of each canonical ticket category and its share of the year's total."""
    sums = group_sum(_dated(records), ["year", "categorie_clean"])
    return with_share(sums, ["year"])


def operator_share_by_year(records: DataFrame) -> DataFrame:
    """Validations, active lines and yearly share of each transport operator code."""
    sums = _dated(records).groupBy("year", "code_stif_trns").agg(
        F.sum(F.col("n").cast("bigint")).alias("total_validations"),
        F.countDistinct("code_stif_ligne").alias("n_lines"))
    return with_share(sums, ["year"])


def weekday_profile_by_category(records: DataFrame) -> DataFrame:
    """Mean daily validations per weekday (1 = Sunday) within each canonical category."""
    cat_days = day_sums(records, by_category=True).where(F.col("date_parsed").isNotNull())
    cat_days = cat_days.withColumn("day_of_week", F.dayofweek("date_parsed"))
    return mean_of_totals(cat_days, ["categorie_clean", "day_of_week"])


_HEAD = with_ctes(RECORDS_CTE)

YEARLY_NETWORK_TOTALS_SQL = _HEAD + """
SELECT yr AS year, CAST(sum(n) AS BIGINT) AS total_validations, count(DISTINCT day) AS num_days,
       count(DISTINCT code_stif_ligne) AS n_lines, count(*) AS n_records
FROM recd GROUP BY 1
"""

CATEGORY_SHARE_BY_YEAR_SQL = _HEAD + """
SELECT yr AS year, category AS categorie_clean, CAST(sum(n) AS BIGINT) AS total_validations,
       CASE WHEN sum(sum(n)) OVER (PARTITION BY yr) <> 0
            THEN CAST(sum(n) AS DOUBLE) / sum(sum(n)) OVER (PARTITION BY yr) END AS share
FROM recd WHERE day IS NOT NULL GROUP BY 1, 2
"""

OPERATOR_SHARE_BY_YEAR_SQL = _HEAD + """
SELECT yr AS year, code_stif_trns, CAST(sum(n) AS BIGINT) AS total_validations,
       count(DISTINCT code_stif_ligne) AS n_lines,
       CASE WHEN sum(sum(n)) OVER (PARTITION BY yr) <> 0
            THEN CAST(sum(n) AS DOUBLE) / sum(sum(n)) OVER (PARTITION BY yr) END AS share
FROM recd WHERE day IS NOT NULL GROUP BY 1, 2
"""

WEEKDAY_PROFILE_BY_CATEGORY_SQL = _HEAD + """
SELECT category AS categorie_clean, dow AS day_of_week, avg(CAST(total AS DOUBLE)) AS avg_validations,
       count(*) AS num_days
FROM (SELECT category, day, any_value(dow) AS dow, sum(n) AS total FROM recd WHERE day IS NOT NULL GROUP BY 1, 2) t
GROUP BY 1, 2
"""
