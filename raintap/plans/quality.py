"""Data-quality reports on the raw fact and weather tables.

They describe the dirt the cleaning rules absorb (masked counts, malformed
days, repeated rows and keys, drifting labels and codes) so it can be traced
back to the published file it came from. All are single aggregations; the
array-valued columns collect distinct file names or label spellings, which are
bounded by the number of published files and spellings, not by row counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from raintap.functions.cleaning import (
    MASKED_COUNT,
    decimal_comma,
    is_blank,
    is_readable_count,
    normalized_label,
    service_day,
    validation_count,
    weather_day,
)
from raintap.operators.codes import with_codes
from raintap.plans.records import with_day
from raintap.sources.tables import RECORD_COLUMNS, RECORD_KEY, SHARED_TEXTS
from raintap.plans.sql import RECORDS_CTE, with_ctes

# Width of a line code once its lost leading zeros are restored.
CODE_WIDTH = 6


def _distinct_with_null(c: str):
    """Distinct values of ``c`` with NULL counted as one more value."""
    return F.countDistinct(c) + F.max(F.col(c).isNull().cast("int"))


def file_totals(records: DataFrame) -> DataFrame:
    """Rows, validations, day range, unreadable days and lines of each published file version."""
    facts = with_day(records).withColumnRenamed("date_parsed", "day") \
        .withColumn("n", validation_count("nb_vald"))
    return facts.groupBy("file_name", "published_at").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.col("n").cast("bigint")).alias("total_validations"),
        F.min("day").alias("min_day"),
        F.max("day").alias("max_day"),
        F.count(F.when(F.col("day").isNull(), F.lit(1))).alias("n_bad_days"),
        F.countDistinct("code_stif_ligne").alias("n_lines"))


def bad_records(records: DataFrame) -> DataFrame:
    """Fact rows whose day (``bad_day``) or, failing that, count (``bad_count``) is unreadable."""
    reason = (F.when(F.col("date_parsed").isNull(), F.lit("bad_day"))
              .when(~is_readable_count("nb_vald"), F.lit("bad_count")))
    dated = with_day(records)
    return (dated.select(*RECORD_COLUMNS, reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def repeated_weather_dates(weather: DataFrame) -> DataFrame:
    """Weather dates present more than once, with their distinct readings and files."""
    out = weather.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        _distinct_with_null("rr").alias("n_rr_values"),
        F.array_sort(F.collect_set("file_name")).alias("files"))
    return out.where(F.col("n_rows") >= 2)


def repeated_record_keys(records: DataFrame) -> DataFrame:
    """Record keys present more than once, with their publication versions and distinct counts."""
    coded = with_codes(records.select(*RECORD_KEY, "published_at", "nb_vald"), SHARED_TEXTS)
    key = coded.names(RECORD_KEY)
    # Sets count what differs within a key; distinct counts side by side would copy every row for each of them.
    counts, versions = F.collect_set("nb_vald"), F.collect_set("published_at")
    out = coded.rows.repartition(*key).groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.size(versions).cast("bigint").alias("n_versions"),
        (F.size(counts) + F.max(F.col("nb_vald").isNull().cast("int"))).cast("bigint").alias("n_counts"))
    return coded.decoded(out.where(F.col("n_rows") >= 2), [*RECORD_KEY, "n_rows", "n_versions", "n_counts"])


def exact_duplicate_rows(records: DataFrame) -> DataFrame:
    """Distinct fact rows occurring more than once (all nine columns equal), with their copies."""
    coded = with_codes(records, (*SHARED_TEXTS, ("file_name",)))
    out = coded.rows.groupBy(*coded.names(RECORD_COLUMNS)).agg(F.count(F.lit(1)).alias("copies"))
    return coded.decoded(out.where(F.col("copies") > 1), [*RECORD_COLUMNS, "copies"])


def null_profile(records: DataFrame) -> DataFrame:
    """Per column: NULL values, blank strings and rows."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in records.columns:
        aggs.append(F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(f"{c}__null"))
        is_text = dict(records.dtypes)[c] == "string"
        blank = F.count(F.when(is_blank(c), F.lit(1))) if is_text else F.lit(0).cast("bigint")
        aggs.append(blank.alias(f"{c}__blank"))
    one = records.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__null").alias("n_null"),
                 F.col(f"{c}__blank").alias("n_blank"), F.col("n_rows").alias("n_rows"))
        for c in records.columns])
    return one.select(F.inline(rows))


def unreadable_counts_by_file(records: DataFrame) -> DataFrame:
    """Per file: masked, NULL, blank and otherwise unreadable counts."""
    v = F.col("nb_vald")
    masked = v == F.lit(MASKED_COUNT)
    blank = is_blank(v)
    other = v.isNotNull() & ~blank & ~masked & ~is_readable_count(v)
    return records.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(masked, F.lit(1))).alias("n_masked"),
        F.count(F.when(v.isNull(), F.lit(1))).alias("n_null"),
        F.count(F.when(blank, F.lit(1))).alias("n_blank"),
        F.count(F.when(other, F.lit(1))).alias("n_other"))


def malformed_days(records: DataFrame) -> DataFrame:
    """Day texts that are not valid ``dd/MM/yyyy`` dates, per file."""
    per_text = records.groupBy("file_name", "jour").agg(F.count(F.lit(1)).alias("n_rows"))
    return per_text.where(service_day("jour").isNull())


def label_variants(records: DataFrame) -> DataFrame:
    """Labels of one code that differ only by case or white space."""
    facts = records.where(F.col("code_stif_ligne").isNotNull() & F.col("libelle_ligne").isNotNull())
    out = facts.groupBy("code_stif_ligne", normalized_label("libelle_ligne").alias("label_norm")).agg(
        F.array_sort(F.collect_set("libelle_ligne")).alias("variants"),
        F.count(F.lit(1)).alias("n_records"))
    return out.where(F.size("variants") >= 2)


def code_format_drift(records: DataFrame, width: int = CODE_WIDTH) -> DataFrame:
    """All-digit line codes whose integer value is also published under another spelling."""
    codes = records.where(F.col("code_stif_ligne").rlike(r"^[0-9]+$"))
    per_code = codes.groupBy("code_stif_ligne").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.array_sort(F.collect_set("file_name")).alias("files"))
    stripped = F.regexp_replace("code_stif_ligne", r"^0+(?=[0-9])", "")
    per_code = per_code.withColumn("value", stripped)
    per_code = per_code.withColumn("spellings", F.count(F.lit(1)).over(Window.partitionBy("value")))
    canonical = F.when(F.length("value") < width, F.lpad("value", width, "0")).otherwise(F.col("value"))
    return (per_code.where(F.col("spellings") >= 2)
            .select("code_stif_ligne", canonical.alias("canonical"), "n_records", "files"))


def weather_coverage_by_year(weather: DataFrame, first_year: int = 2016, last_year: int = 2024) -> DataFrame:
    """Per study year: days with weather rows, days without, days repeated, rows lacking rainfall."""
    spark = weather.sparkSession
    rows = weather.select(weather_day("date").alias("d"),
                          decimal_comma("rr", "float").isNull().alias("rr_missing"))
    rows = rows.where(F.col("d").isNotNull())
    per_day = rows.groupBy("d").agg(F.count(F.lit(1)).alias("k"),
                                    F.count(F.when(F.col("rr_missing"), F.lit(1))).alias("m"))
    per_year = per_day.groupBy(F.year("d").alias("year")).agg(
        F.count(F.lit(1)).alias("days_covered"),
        F.count(F.when(F.col("k") >= 2, F.lit(1))).alias("days_repeated"),
        F.sum("m").alias("rr_missing"))
    years = spark.range(first_year, last_year + 1).select(F.col("id").cast("int").alias("year"))
    out = years.join(per_year, "year", "left")
    days_in_year = F.datediff(F.make_date(F.col("year") + 1, F.lit(1), F.lit(1)),
                              F.make_date("year", F.lit(1), F.lit(1)))
    covered = F.coalesce(F.col("days_covered"), F.lit(0))
    return out.select(
        "year", covered.cast("int").alias("days_covered"),
        (days_in_year - covered).cast("int").alias("days_missing"),
        F.coalesce(F.col("days_repeated"), F.lit(0)).cast("int").alias("days_repeated"),
        F.coalesce(F.col("rr_missing"), F.lit(0)).cast("bigint").alias("rr_missing"))


_HEAD = with_ctes(RECORDS_CTE)

FILE_TOTALS_SQL = _HEAD + """
SELECT file_name, published_at, count(*) AS n_rows, CAST(sum(n) AS BIGINT) AS total_validations,
       min(day) AS min_day, max(day) AS max_day, count(*) FILTER (WHERE day IS NULL) AS n_bad_days,
       count(DISTINCT code_stif_ligne) AS n_lines
FROM recd GROUP BY 1, 2
"""

QUARANTINE_BAD_RECORDS_SQL = _HEAD + """
SELECT jour, code_stif_trns, code_stif_res, code_stif_ligne, libelle_ligne, categorie_titre, nb_vald,
       file_name, published_at,
       CASE WHEN day IS NULL THEN 'bad_day' ELSE 'bad_count' END AS reason
FROM recd
WHERE day IS NULL
   OR NOT coalesce(regexp_full_match(trim(nb_vald), '[+-]?[0-9]+') AND TRY_CAST(trim(nb_vald) AS INTEGER) IS NOT NULL, false)
"""

REPEATED_WEATHER_DATES_SQL = """
SELECT date, count(*) AS n_rows, count(DISTINCT rr) + max(CASE WHEN rr IS NULL THEN 1 ELSE 0 END) AS n_rr_values,
       list_sort(list_distinct(list(file_name))) AS files
FROM weather_obs GROUP BY date HAVING count(*) >= 2
"""

REPEATED_RECORD_KEYS_SQL = """
SELECT jour, code_stif_trns, code_stif_res, code_stif_ligne, libelle_ligne, categorie_titre,
       count(*) AS n_rows, count(DISTINCT published_at) AS n_versions,
       count(DISTINCT nb_vald) + max(CASE WHEN nb_vald IS NULL THEN 1 ELSE 0 END) AS n_counts
FROM validation_records GROUP BY 1, 2, 3, 4, 5, 6 HAVING count(*) >= 2
"""

EXACT_DUPLICATE_ROWS_SQL = """
SELECT jour, code_stif_trns, code_stif_res, code_stif_ligne, libelle_ligne, categorie_titre, nb_vald,
       file_name, published_at, count(*) AS copies
FROM validation_records GROUP BY ALL HAVING count(*) > 1
"""

UNREADABLE_COUNTS_BY_FILE_SQL = """
SELECT file_name, count(*) AS n_rows,
       count(*) FILTER (WHERE nb_vald = 'Moins de 5') AS n_masked,
       count(*) FILTER (WHERE nb_vald IS NULL) AS n_null,
       count(*) FILTER (WHERE regexp_full_match(nb_vald, '\\s*')) AS n_blank,
       count(*) FILTER (WHERE nb_vald IS NOT NULL AND NOT regexp_full_match(nb_vald, '\\s*')
                          AND nb_vald <> 'Moins de 5'
                          AND NOT (regexp_full_match(trim(nb_vald), '[+-]?[0-9]+')
                                   AND TRY_CAST(trim(nb_vald) AS INTEGER) IS NOT NULL)) AS n_other
FROM validation_records GROUP BY 1
"""

MALFORMED_DAYS_SQL = _HEAD + """
SELECT file_name, jour, count(*) AS n_rows FROM recd WHERE day IS NULL GROUP BY 1, 2
"""

LABEL_VARIANTS_SQL = """
SELECT * FROM (
  SELECT code_stif_ligne, lower(trim(regexp_replace(libelle_ligne, '\\s+', ' ', 'g'))) AS label_norm,
         list_sort(list_distinct(list(libelle_ligne))) AS variants, count(*) AS n_records
  FROM validation_records WHERE code_stif_ligne IS NOT NULL AND libelle_ligne IS NOT NULL
  GROUP BY 1, 2) t
WHERE len(variants) >= 2
"""

CODE_FORMAT_DRIFT_SQL = """
SELECT code_stif_ligne,
       CASE WHEN length(v) < 6 THEN lpad(v, 6, '0') ELSE v END AS canonical, n_records, files
FROM (
  SELECT *, count(*) OVER (PARTITION BY v) AS spellings FROM (
    SELECT code_stif_ligne, regexp_replace(code_stif_ligne, '^0+([0-9])', '\\1') AS v,
           count(*) AS n_records, list_sort(list_distinct(list(file_name))) AS files
    FROM validation_records WHERE regexp_full_match(code_stif_ligne, '[0-9]+') GROUP BY 1) a) b
WHERE spellings >= 2
"""

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
    + (f"count(*) FILTER (WHERE regexp_full_match({c}, '\\s*'))" if c != "published_at" else "CAST(0 AS BIGINT)")
    + " AS n_blank, count(*) AS n_rows FROM validation_records"
    for c in RECORD_COLUMNS
)
