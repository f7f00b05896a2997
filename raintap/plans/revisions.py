"""What republished quarterly files changed, and how the totals stood after each publication.

A version is the rows that share a file name and a publication time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from raintap.functions.cleaning import service_day, validation_count
from raintap.operators.codes import with_codes
from raintap.operators.merge import BUCKET, TableWriter
from raintap.plans.maintenance import BATCH_KEY, REVISION_ORDER, service_month
from raintap.plans.sql import RECORDS_CTE, with_ctes
from raintap.sources.tables import RECORD_KEY, SHARED_TEXTS


def revision_impact(records: DataFrame) -> DataFrame:
    """Per republished file version: its record keys, the new and the altered ones, and their validations.

    A key is compared with the latest earlier version of the file that holds it, which need not be the
    one just before. ``validations_before`` and ``validations_after`` cover the keys that have such a
    version. Where a version repeats a key, its greatest count stands for it.
    """
    n = validation_count("nb_vald").cast("bigint")
    coded = with_codes(records.select(*BATCH_KEY, *RECORD_KEY, n.alias("n")), SHARED_TEXTS)
    key = ["file_name", *coded.names(RECORD_KEY)]
    # Dealt out by file and key, so that neither the grouping nor the window moves the rows again.
    counts = coded.rows.repartition(*key).groupBy("published_at", *key).agg(F.max("n").alias("n"))
    # One row per version of the file, however often a version repeats the key.
    versions_of_key = Window.partitionBy(*key).orderBy("published_at")
    counts = counts.withColumn("previous", F.lag("n").over(versions_of_key))
    held = F.col("previous").isNotNull()
    per_version = counts.groupBy(*BATCH_KEY).agg(
        F.count(F.lit(1)).alias("n_keys"),
        F.count_if(~held).alias("n_new"),
        F.count_if(F.col("n") != F.col("previous")).alias("n_changed"),
        F.coalesce(F.sum("previous"), F.lit(0)).alias("validations_before"),
        F.coalesce(F.sum(F.when(held, F.col("n"))), F.lit(0)).alias("validations_after"))
    order = F.row_number().over(Window.partitionBy("file_name").orderBy("published_at"))
    return per_version.withColumn("_version", order).where(F.col("_version") > 1).drop("_version")


def publication_history(records: DataFrame, table_path: str) -> DataFrame:
    """Records and validations of every year after each publication, replayed into the table at ``table_path``.

    Publications are merged in the order of their times; those of the same moment count as one. A merge
    touches few service months, so only these are summed again. ``change`` is the difference to the
    year's total after the publication before. The table ends up holding current rows only: what the
    merges replaced is removed once the last sums, its only readers, are known.
    """
    spark = records.sparkSession
    table = TableWriter(spark, table_path)
    times = sorted(r[0] for r in records.select(F.unix_micros("published_at")).distinct().collect())
    months: dict[int, tuple[int, int, int]] = {}
    before: dict[int, int] = {}
    history = []
    for at in times:
        batch = records.where(F.col("published_at") == F.timestamp_micros(F.lit(at)))
        touched = table.merge(batch, RECORD_KEY, REVISION_ORDER, service_month())
        sums = (table.read(touched).groupBy(BUCKET, "jour").agg(
            F.count(F.lit(1)).alias("k"), F.sum(validation_count("nb_vald").cast("bigint")).alias("n"))
            .withColumn("year", F.year(service_day("jour"))).where("year IS NOT NULL")
            .groupBy(BUCKET, "year").agg(F.sum("k"), F.sum("n")))
        months.update({month: (year, k, n) for month, year, k, n in sums.collect()})
        totals: dict[int, list[int]] = {}
        for year, k, n in months.values():
            total = totals.setdefault(year, [0, 0])
            total[0] += k
            total[1] += n
        history += [(at, year, k, n, n - before.get(year, 0)) for year, (k, n) in totals.items()]
        before = {year: n for year, (_, n) in totals.items()}
    table.clear(grace_seconds=0)
    out = spark.createDataFrame(history, "at long, year int, n_records long, total_validations long, change long")
    return out.select(F.timestamp_micros("at").alias("published_at"), "year", "n_records", "total_validations", "change")


_KEY = ", ".join(RECORD_KEY)

REVISION_IMPACT_SQL = with_ctes(RECORDS_CTE) + f"""
, counts AS (
  SELECT file_name, published_at, {_KEY}, max(n) AS n FROM rec GROUP BY ALL
), compared AS (
  SELECT *, lag(n) OVER (PARTITION BY file_name, {_KEY} ORDER BY published_at) AS previous FROM counts
), first AS (SELECT file_name, min(published_at) AS at FROM rec GROUP BY 1)
SELECT file_name, published_at, count(*) AS n_keys, count(*) FILTER (previous IS NULL) AS n_new,
       count(*) FILTER (n <> previous) AS n_changed, CAST(coalesce(sum(previous), 0) AS BIGINT) AS validations_before,
       CAST(coalesce(sum(n) FILTER (previous IS NOT NULL), 0) AS BIGINT) AS validations_after
FROM compared JOIN first USING (file_name) WHERE published_at > first.at
GROUP BY file_name, published_at
"""

PUBLICATION_HISTORY_SQL = with_ctes(RECORDS_CTE) + f"""
, times AS (SELECT DISTINCT published_at AS t FROM rec
), states AS (
  SELECT t, day, n, row_number() OVER (PARTITION BY t, {_KEY} ORDER BY published_at DESC, nb_vald DESC NULLS LAST) AS rn
  FROM times JOIN (SELECT DISTINCT {_KEY}, published_at, nb_vald, day, n FROM rec) r ON published_at <= t
), years AS (
  SELECT t, CAST(year(day) AS INTEGER) AS year, count(*) AS n_records, CAST(sum(n) AS BIGINT) AS total
  FROM states WHERE rn = 1 AND day IS NOT NULL GROUP BY 1, 2
)
SELECT t AS published_at, year, n_records, total AS total_validations,
       CAST(total - coalesce(lag(total) OVER (PARTITION BY year ORDER BY t), 0) AS BIGINT) AS change
FROM years
"""
