"""Building and storing the study's tables: the joined table, its development
sample, row-count audits, the year-partitioned copy, the cleaned records and
the quarantine of unreadable rows.

Stored tables are written once and read back; later steps (the sample, the
audit) read the stored copy rather than recomputing the join from the raw
tables, which also keeps their lineage short.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raintap.functions.cleaning import service_day
from raintap.operators.storage import store_and_reload, write_parquet
from raintap.plans.quality import bad_records
from raintap.plans.records import dated_records, joined_records, with_join_weight
from raintap.plans.sql import RECORDS_CTE, WEATHER_CTE, JOINED_CTE, with_ctes

# Row bound of the development sample written beside the joined table.
SAMPLE_ROWS = 500_000

def row_count_audit(records: DataFrame, weather: DataFrame) -> DataFrame:
    """Rows of the records, of the weather and of their row-level join, as ``(stage, row_count)``.

    The joined count is the sum of each record's join weight, so the join
    itself is never built; it exceeds the records count exactly when a weather
    date repeats.
    """
    per_text = records.groupBy("jour").agg(F.count(F.lit(1)).alias("k"))
    per_day = per_text.groupBy(service_day("jour").alias("date_parsed")).agg(F.sum("k").alias("k"))
    weighted = with_join_weight(per_day, weather)
    recs = per_day.agg(F.sum("k").alias("row_count")).select(F.lit("records").alias("stage"), "row_count")
    wx = weather.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("weather").alias("stage"), "row_count")
    jn = weighted.agg(F.sum(F.col("k") * F.col("weight")).alias("row_count")).select(
        F.lit("joined").alias("stage"), "row_count")
    out = recs.unionByName(wx).unionByName(jn)
    return out.select("stage", F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"))


def sample_rows(df: DataFrame, n: int = SAMPLE_ROWS, total: int | None = None, seed: int = 17) -> DataFrame:
    """At most ``n`` rows of ``df``, each drawn at most as often as it occurs; exactly ``min(n, total)``.

    A Bernoulli sample sized a dozen standard deviations above ``n`` first
    thins every task in place. The sampled rows are then counted per input
    partition (one small collect: a count per task), each partition gets a
    quota so the quotas add up to ``n``, and rows are kept by their position
    within their partition - so no single task gathers the sample, as a global
    ``limit`` would. The sample and row positions are deterministic for a given
    input, so the counting pass and the final pass agree.
    """
    if total is None:
        total = df.count()
    if total <= n:
        return df
    fraction = min(1.0, (n + 12.0 * math.sqrt(n) + 100.0) / total)
    sampled = df.sample(withReplacement=False, fraction=fraction, seed=seed).withColumns({
        "_part": F.spark_partition_id(), "_row_id": F.monotonically_increasing_id()})
    counts = sorted((r[0], r[1]) for r in sampled.groupBy("_part").count().collect())
    quotas, left = [], n
    for part, count in counts:
        quotas.append((part, min(count, left)))
        left -= quotas[-1][1]
    quota = df.sparkSession.createDataFrame(quotas, "_part int, _quota long")
    # Row position within its partition: the low 33 bits of the monotonically increasing id.
    position = F.col("_row_id") - F.shiftleft(F.col("_part").cast("long"), 33)
    kept = sampled.join(F.broadcast(quota), "_part").where(position < F.col("_quota"))
    return kept.select(*df.columns)


@dataclass
class JoinedTable:
    """Result of :func:`ingest_joined_table`: the stored tables and the audit counts."""

    joined: DataFrame
    sample: DataFrame
    audit: DataFrame
    path: str
    sample_path: str


def ingest_joined_table(records: DataFrame, weather: DataFrame, path: str,
                        sample_size: int = SAMPLE_ROWS) -> JoinedTable:
    """Join records to weather rows and store the result at ``path``, replacing any
    earlier version; store a sample of at most ``sample_size`` rows at ``path-sample``
    and the row-count audit at ``path-audit``."""
    joined = store_and_reload(joined_records(records, weather), path)
    # Row counts of Parquet tables come from file footers, without reading the rows.
    counts = [("records", records.count()), ("weather", weather.count()), ("joined", joined.count())]
    audit = store_and_reload(records.sparkSession.createDataFrame(counts, "stage string, row_count bigint"),
                             f"{path}-audit")
    sample = store_and_reload(sample_rows(joined, sample_size, counts[2][1]), f"{path}-sample")
    return JoinedTable(joined, sample, audit, path, f"{path}-sample")


def partitioned_joined_table(records: DataFrame, weather: DataFrame, path: str) -> DataFrame:
    """Store the joined table partitioned by service year and return rows per year.

    Readers filtering on ``year`` then list and read only that year's folder.
    The counts are read back from the stored table, one small aggregate per
    partition column value.
    """
    joined = joined_records(records, weather).withColumn("year", F.year("date_parsed")).hint("rebalance", "year")
    write_parquet(joined, path, partition_by=["year"])
    stored = records.sparkSession.read.parquet(path)
    return stored.groupBy("year").agg(F.count(F.lit(1)).alias("row_count"))


def canonical_records(records: DataFrame) -> DataFrame:
    """Typed, cleaned records beside the raw line identity, one per fact row."""
    c = dated_records(records)
    return c.select(
        "date_parsed", F.col("n").alias("nb_validation_clean"), "categorie_clean",
        F.year("date_parsed").alias("annee"), F.dayofweek("date_parsed").alias("day_of_week"),
        "code_stif_ligne", "libelle_ligne", "file_name")


def quarantine_bad_records(records: DataFrame) -> DataFrame:
    """Fact rows that cannot be read, with ``reason`` ``bad_day`` or ``bad_count``."""
    return bad_records(records)


_HEAD = with_ctes(RECORDS_CTE, WEATHER_CTE, JOINED_CTE)

ROW_COUNT_AUDIT_SQL = _HEAD + """
SELECT 'records' AS stage, count(*) AS row_count FROM validation_records
UNION ALL SELECT 'weather', count(*) FROM weather_obs
UNION ALL SELECT 'joined', count(*) FROM joined
"""

JOINED_TABLE_SQL = _HEAD + """
SELECT day AS date_parsed, jour, code_stif_trns, code_stif_res, code_stif_ligne, libelle_ligne,
       categorie_titre, nb_vald, file_name, published_at, date, rr
FROM joined
"""

PARTITIONED_JOINED_TABLE_SQL = _HEAD + """
SELECT yr AS year, count(*) AS row_count FROM joined GROUP BY 1
"""

CANONICAL_RECORDS_SQL = _HEAD + """
SELECT day AS date_parsed, n AS nb_validation_clean, category AS categorie_clean, yr AS annee,
       dow AS day_of_week, code_stif_ligne, libelle_ligne, file_name
FROM recd
"""
