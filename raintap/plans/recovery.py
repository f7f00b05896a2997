"""How far each line's ridership has come back since the slump of 2020."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from raintap.functions.cleaning import line_code, service_day, validation_count
from raintap.operators.series import filled_months
from raintap.plans.maintenance import current_records
from raintap.plans.sql import RECORDS_CTE, with_ctes


def line_recovery(records: DataFrame, base_year: int = 2019, last_year: int = 2024,
                  first_month: dt.date = dt.date(2021, 2, 1)) -> DataFrame:
    """Per line: validations in ``base_year`` and ``last_year``, their ratio, and the month of recovery.

    Only the current version of each record counts, and a line is its code with leading zeros restored,
    whatever its label. ``recovered_month`` is the earliest month from ``first_month`` to the end of
    ``last_year`` whose twelve months ending with it reach the total of ``base_year``; months without
    records add 0. Lines without validations in ``base_year`` are left out.
    """
    facts = current_records(records, ["jour", "code_stif_ligne", "nb_vald"]).select(
        line_code("code_stif_ligne").alias("line_code"), F.trunc(service_day("jour"), "month").alias("month"),
        validation_count("nb_vald").cast("bigint").alias("n"))
    sums = (facts.where(F.col("line_code").isNotNull() & F.col("month").isNotNull())
            .groupBy("line_code", "month").agg(F.sum("n").alias("total_validations")))
    series = filled_months(sums, ["line_code"], dt.date(base_year, 1, 1), dt.date(last_year, 12, 1))

    line = Window.partitionBy("line_code")
    year = F.year("month")

    def total(y: int):
        return F.sum(F.when(year == y, F.col("total_validations")).otherwise(0))

    series = series.withColumns({
        "base": total(base_year).over(line),
        "twelve_months": F.sum("total_validations").over(line.orderBy("month").rowsBetween(-11, 0))})
    reached = (F.col("month") >= F.lit(first_month)) & (F.col("twelve_months") >= F.col("base"))
    out = series.where(F.col("base") > 0).groupBy("line_code").agg(
        total(base_year).alias(f"total_{base_year}"), total(last_year).alias(f"total_{last_year}"),
        F.min(F.when(reached, F.col("month"))).alias("recovered_month"))
    ratio = F.col(f"total_{last_year}").cast("double") / F.col(f"total_{base_year}").cast("double")
    return out.select("line_code", f"total_{base_year}", f"total_{last_year}", ratio.alias("ratio"), "recovered_month")


LINE_RECOVERY_SQL = with_ctes(RECORDS_CTE) + """
, cur AS (
  SELECT CASE WHEN regexp_full_match(code_stif_ligne, '[0-9]+')
              THEN CASE WHEN length(ltrim(code_stif_ligne, '0')) >= 6 THEN ltrim(code_stif_ligne, '0')
                        ELSE lpad(ltrim(code_stif_ligne, '0'), 6, '0') END
              ELSE code_stif_ligne END AS line_code, day, n
  FROM (SELECT *, row_number() OVER (
          PARTITION BY jour, code_stif_trns, code_stif_res, code_stif_ligne, libelle_ligne, categorie_titre
          ORDER BY published_at DESC, nb_vald DESC NULLS LAST) AS rn FROM rec) r
  WHERE rn = 1 AND day IS NOT NULL AND code_stif_ligne IS NOT NULL
), years AS (
  SELECT line_code, CAST(sum(CASE WHEN year(day) = 2019 THEN n ELSE 0 END) AS BIGINT) AS total_2019,
         CAST(sum(CASE WHEN year(day) = 2024 THEN n ELSE 0 END) AS BIGINT) AS total_2024
  FROM cur GROUP BY 1
), ends AS (
  SELECT CAST(m AS DATE) AS m FROM range(DATE '2021-02-01', DATE '2025-01-01', INTERVAL 1 MONTH) r(m)
), reached AS (
  SELECT y.line_code, e.m
  FROM years y CROSS JOIN ends e
  LEFT JOIN cur c ON c.line_code = y.line_code AND c.day >= e.m - INTERVAL 11 MONTH AND c.day < e.m + INTERVAL 1 MONTH
  GROUP BY y.line_code, e.m, y.total_2019 HAVING coalesce(sum(c.n), 0) >= y.total_2019
)
SELECT line_code, total_2019, total_2024, CAST(total_2024 AS DOUBLE) / total_2019 AS ratio,
       (SELECT min(m) FROM reached r WHERE r.line_code = y.line_code) AS recovered_month
FROM years y WHERE total_2019 > 0
"""
