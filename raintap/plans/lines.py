"""Reports per line: activity, renames, gaps, rankings, growth and mixes.

A line is the pair (code, label) exactly as published, NULL being a value;
``line_gaps`` and ``line_renames`` key on the code alone. Rankings use a rank
window behind a ``rank <= k`` filter, which Catalyst turns into a partial
per-task limit before the shuffle, so no task ever holds all lines of a year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from raintap.operators.aggregates import (
    STUDY_YEARS,
    group_sum,
    row_total,
    top_k_ranked,
    with_share,
)
from raintap.functions.cleaning import normalized_label
from raintap.operators.graph import bipartite_components
from raintap.operators.joins import join_on_day, weather_by_day
from raintap.plans.rain_study import line_year_sums
from raintap.plans.records import cleaned_records, dated_records
from raintap.plans.sql import DAILY_CTE, RECORDS_CTE, WEATHER_CTE, with_ctes

LINE = ("code_stif_ligne", "libelle_ligne")

# Shortest run of missing days reported as a gap in a line's activity.
MIN_GAP_DAYS = 7


def _dated(records: DataFrame) -> DataFrame:
    return dated_records(records).where(F.col("date_parsed").isNotNull())


def line_activity_periods(records: DataFrame) -> DataFrame:
    """First and last service day, active days and total validations of every line."""
    per_day = group_sum(dated_records(records), [*LINE, "date_parsed"])
    return per_day.groupBy(*LINE).agg(
        F.min("date_parsed").alias("first_day"),
        F.max("date_parsed").alias("last_day"),
        F.count("date_parsed").alias("active_days"),
        F.sum("total_validations").alias("total_validations"))


def line_gaps(records: DataFrame, min_days: int = MIN_GAP_DAYS) -> DataFrame:
    """Runs of at least ``min_days`` calendar days without records inside each code's active period.

    Days are first made distinct per code, so a window partition holds at most
    one row per calendar day of the code, however many records the code has.
    """
    days = _dated(records).select("code_stif_ligne", "date_parsed").distinct()
    w = Window.partitionBy("code_stif_ligne").orderBy("date_parsed")
    prev = F.lag("date_parsed").over(w)
    gaps = days.withColumn("prev_day", prev).withColumn(
        "gap_days", (F.datediff("date_parsed", "prev_day") - 1).cast("int"))
    return (gaps.where(F.col("gap_days") >= min_days)
            .select("code_stif_ligne", F.date_add("prev_day", 1).alias("gap_start"),
                    F.date_sub("date_parsed", 1).alias("gap_end"), "gap_days")
            .orderBy(F.desc("gap_days"), "code_stif_ligne", "gap_start"))


def line_renames(records: DataFrame) -> DataFrame:
    """Labels of codes published under two or more labels, with each label's period."""
    facts = dated_records(records).where(F.col("code_stif_ligne").isNotNull())
    pairs = facts.groupBy(*LINE).agg(
        F.min("date_parsed").alias("first_day"),
        F.max("date_parsed").alias("last_day"),
        F.count(F.lit(1)).alias("n_records"))
    pairs = pairs.withColumn("n_labels", F.count(F.lit(1)).over(Window.partitionBy("code_stif_ligne")))
    return pairs.where(F.col("n_labels") >= 2)


def top_lines_per_category(records: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` busiest lines (competition rank) of each canonical ticket category."""
    sums = group_sum(cleaned_records(records), ["categorie_clean", *LINE])
    return top_k_ranked(sums, ["categorie_clean"], "total_validations", k)


def line_category_mix(records: DataFrame) -> DataFrame:
    """Each line's validations per canonical category and that category's share of the line."""
    sums = group_sum(cleaned_records(records), [*LINE, "categorie_clean"])
    return with_share(sums, list(LINE))


def line_year_pivot(records: DataFrame) -> DataFrame:
    """Validations of every line per year 2016-2024 (0 when none) and over all nine years."""
    wide = line_year_sums(records, None, STUDY_YEARS)
    return wide.withColumn("total_all_years", row_total([str(y) for y in STUDY_YEARS]))


def line_year_growth(records: DataFrame) -> DataFrame:
    """Validations of every line per year, the previous calendar year's total and the growth."""
    sums = group_sum(_dated(records).withColumn("year", F.year("date_parsed")), [*LINE, "year"])
    w = Window.partitionBy(*LINE).orderBy("year")
    prev_year = F.lag("year").over(w)
    prev_total = F.when(prev_year == F.col("year") - 1, F.lag("total_validations").over(w))
    out = sums.withColumn("prev_total", prev_total)
    growth = F.when(F.col("prev_total") != 0,
                    F.col("total_validations") / F.col("prev_total") - F.lit(1.0))
    return out.withColumn("growth", growth)


def top_lines_per_year(records: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest lines of each year (competition rank, ties share a rank)."""
    sums = group_sum(_dated(records).withColumn("year", F.year("date_parsed")), ["year", *LINE])
    return top_k_ranked(sums, ["year"], "total_validations", k)


def rain_impact_by_line(records: DataFrame, weather: DataFrame, wet_mm: float = 1.0) -> DataFrame:
    """Per line: mean line-day validations on dry and on wet days, their counts and ratio."""
    line_days = group_sum(_dated(records), [*LINE, "date_parsed"])
    wx = weather_by_day(weather).select("weather_day", "mm")
    joined = join_on_day(line_days, wx)
    wet = F.coalesce(F.col("mm"), F.lit(0.0)) >= wet_mm
    total = F.col("total_validations").cast("double")
    out = joined.groupBy(*LINE).agg(
        F.avg(F.when(~wet, total)).alias("dry_avg"),
        F.avg(F.when(wet, total)).alias("wet_avg"),
        F.count(F.when(~wet, F.lit(1))).alias("dry_days"),
        F.count(F.when(wet, F.lit(1))).alias("wet_days"))
    ratio = F.when(F.col("dry_avg") != 0, F.col("wet_avg") / F.col("dry_avg"))
    return out.withColumn("wet_ratio", ratio).select(
        *LINE, "dry_avg", "wet_avg", "dry_days", "wet_days", "wet_ratio")


_HEAD = with_ctes(RECORDS_CTE, WEATHER_CTE, DAILY_CTE)

LINE_ACTIVITY_PERIODS_SQL = _HEAD + """
SELECT code_stif_ligne, libelle_ligne, min(day) AS first_day, max(day) AS last_day,
       count(DISTINCT day) AS active_days, CAST(sum(n) AS BIGINT) AS total_validations
FROM recd GROUP BY 1, 2
"""

LINE_GAPS_SQL = _HEAD + """
SELECT code_stif_ligne, prev + 1 AS gap_start, day - 1 AS gap_end, CAST(day - prev - 1 AS INTEGER) AS gap_days
FROM (SELECT code_stif_ligne, day, lag(day) OVER (PARTITION BY code_stif_ligne ORDER BY day) AS prev
      FROM (SELECT DISTINCT code_stif_ligne, day FROM recd WHERE day IS NOT NULL) d) t
WHERE day - prev - 1 >= 7
"""

LINE_RENAMES_SQL = _HEAD + """
SELECT * FROM (
  SELECT code_stif_ligne, libelle_ligne, min(day) AS first_day, max(day) AS last_day, count(*) AS n_records,
         count(*) OVER (PARTITION BY code_stif_ligne) AS n_labels
  FROM recd WHERE code_stif_ligne IS NOT NULL GROUP BY 1, 2) t
WHERE n_labels >= 2
"""

TOP_LINES_PER_CATEGORY_SQL = _HEAD + """
SELECT * FROM (
  SELECT category AS categorie_clean, code_stif_ligne, libelle_ligne, CAST(sum(n) AS BIGINT) AS total_validations,
         CAST(rank() OVER (PARTITION BY category ORDER BY sum(n) DESC) AS INTEGER) AS rank
  FROM recd GROUP BY 1, 2, 3) t
WHERE rank <= 5
"""

LINE_CATEGORY_MIX_SQL = _HEAD + """
SELECT code_stif_ligne, libelle_ligne, category AS categorie_clean, CAST(sum(n) AS BIGINT) AS total_validations,
       CASE WHEN sum(sum(n)) OVER (PARTITION BY code_stif_ligne, libelle_ligne) <> 0
            THEN CAST(sum(n) AS DOUBLE) / sum(sum(n)) OVER (PARTITION BY code_stif_ligne, libelle_ligne) END AS share
FROM recd GROUP BY 1, 2, 3
"""

LINE_YEAR_PIVOT_SQL = _HEAD + """
SELECT code_stif_ligne, libelle_ligne,
""" + ",\n".join(
    f'  CAST(coalesce(sum(CASE WHEN yr = {y} THEN n END), 0) AS BIGINT) AS "{y}"' for y in STUDY_YEARS
) + """,
  CAST(coalesce(sum(CASE WHEN yr BETWEEN 2016 AND 2024 THEN n END), 0) AS BIGINT) AS total_all_years
FROM recd GROUP BY 1, 2
"""

LINE_YEAR_GROWTH_SQL = _HEAD + """
, s AS (SELECT code_stif_ligne, libelle_ligne, yr AS year, CAST(sum(n) AS BIGINT) AS total_validations
        FROM recd WHERE day IS NOT NULL GROUP BY 1, 2, 3)
SELECT a.*, b.total_validations AS prev_total,
       CASE WHEN b.total_validations <> 0 THEN a.total_validations / b.total_validations - 1 END AS growth
FROM s a LEFT JOIN s b
  ON a.code_stif_ligne IS NOT DISTINCT FROM b.code_stif_ligne
 AND a.libelle_ligne IS NOT DISTINCT FROM b.libelle_ligne AND b.year = a.year - 1
"""

TOP_LINES_PER_YEAR_SQL = _HEAD + """
SELECT * FROM (
  SELECT yr AS year, code_stif_ligne, libelle_ligne, CAST(sum(n) AS BIGINT) AS total_validations,
         CAST(rank() OVER (PARTITION BY yr ORDER BY sum(n) DESC) AS INTEGER) AS rank
  FROM recd WHERE day IS NOT NULL GROUP BY 1, 2, 3) t
WHERE rank <= 10
"""

RAIN_IMPACT_BY_LINE_SQL = _HEAD + """
, ld AS (SELECT code_stif_ligne, libelle_ligne, day, sum(n) AS total FROM recd WHERE day IS NOT NULL GROUP BY 1, 2, 3)
SELECT code_stif_ligne, libelle_ligne,
       avg(CASE WHEN coalesce(mm, 0) < 1 THEN CAST(total AS DOUBLE) END) AS dry_avg,
       avg(CASE WHEN coalesce(mm, 0) >= 1 THEN CAST(total AS DOUBLE) END) AS wet_avg,
       count(CASE WHEN coalesce(mm, 0) < 1 THEN 1 END) AS dry_days,
       count(CASE WHEN coalesce(mm, 0) >= 1 THEN 1 END) AS wet_days,
       CASE WHEN avg(CASE WHEN coalesce(mm, 0) < 1 THEN CAST(total AS DOUBLE) END) <> 0
            THEN avg(CASE WHEN coalesce(mm, 0) >= 1 THEN CAST(total AS DOUBLE) END)
               / avg(CASE WHEN coalesce(mm, 0) < 1 THEN CAST(total AS DOUBLE) END) END AS wet_ratio
FROM ld LEFT JOIN wday ON ld.day = wday.wday
GROUP BY 1, 2
"""


def line_identity_groups(records: DataFrame) -> DataFrame:
    """Line codes grouped into one line when they share a label (trimmed, spaces collapsed, lower-cased).

    Codes and labels are the two sides of a graph whose edges are the records
    having both; groups are its connected components, named by their
    smallest code. Codes that never carry a label form groups of their own.
    """
    codes = records.where(F.col("code_stif_ligne").isNotNull()).select("code_stif_ligne").distinct()
    spellings = records.select("code_stif_ligne", "libelle_ligne").distinct()
    edges = spellings.select("code_stif_ligne", normalized_label("libelle_ligne").alias("label"))
    code_comp, label_comp = bipartite_components(edges, "code_stif_ligne", "label")
    n_codes = code_comp.groupBy("component").agg(F.count(F.lit(1)).alias("n_codes"))
    n_labels = label_comp.groupBy("component").agg(F.count(F.lit(1)).alias("n_labels"))
    groups = (code_comp.join(n_codes, "component").join(n_labels, "component")
              .select("code_stif_ligne", F.col("component").alias("group_id"), "n_codes", "n_labels"))
    alone = codes.join(groups, "code_stif_ligne", "left_anti").select(
        "code_stif_ligne", F.col("code_stif_ligne").alias("group_id"),
        F.lit(1).cast("bigint").alias("n_codes"), F.lit(0).cast("bigint").alias("n_labels"))
    return groups.unionByName(alone)
