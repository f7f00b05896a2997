"""Cheap estimates for audits at scale: sketches and samples instead of exact
distinct counts and full scans.

Distinct counts use Spark's HyperLogLog sketches (``hll_sketch_agg``): each
task builds a sketch of ``2**lg_k`` registers, held as one binary buffer, and
the sketches merge across tasks, so memory per group is fixed by the requested
precision, not by the data. The relative standard error is about
``1.04 / sqrt(2**lg_k)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raintap.operators.aggregates import group_sum
from raintap.plans.records import cleaned_records, dated_records
from raintap.plans.sql import RECORDS_CTE, with_ctes
from raintap.sources.tables import RECORD_KEY

# Sketch sizes (log2 of registers): about 0.8% error for lines, 0.4% for record keys.
LINES_LG_K = 14
KEYS_LG_K = 16

# Probability with which each record enters the yearly estimate.
SAMPLE_FRACTION = 0.01


def approx_distinct(col, lg_k: int):
    """Estimated number of distinct non-NULL values of ``col``."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def approx_distinct_lines_per_year(records: DataFrame, lg_k: int = LINES_LG_K) -> DataFrame:
    """Estimated distinct non-NULL line codes with records, per year of readable days."""
    facts = dated_records(records).where(F.col("date_parsed").isNotNull())
    return facts.groupBy(F.year("date_parsed").alias("year")).agg(
        approx_distinct(F.col("code_stif_ligne"), lg_k).alias("distinct_lines"))


def record_key_hash(*cols: str):
    """64-bit hash of a record key in which a NULL differs from every string.

    Each value is hashed together with its NULL flag, so ``(NULL, 'a')`` and
    ``('a', NULL)`` do not collide.
    """
    parts = []
    for c in cols:
        parts += [F.col(c), F.col(c).isNull()]
    return F.xxhash64(*parts)


def approx_distinct_record_keys(records: DataFrame, lg_k: int = KEYS_LG_K) -> DataFrame:
    """Exact row count and estimated number of distinct record keys."""
    return records.agg(
        F.count(F.lit(1)).alias("n_rows"),
        approx_distinct(record_key_hash(*RECORD_KEY), lg_k).alias("distinct_keys"))


def approx_top_lines(records: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest lines (code, label) over all rows.

    Totals are summed with map-side partial aggregation, whose hash tables
    spill to disk, and the top ``k`` are kept per task before one merge, so
    memory stays bounded per task; the totals returned are exact.
    """
    sums = group_sum(cleaned_records(records), ["code_stif_ligne", "libelle_ligne"])
    order = [F.col("total_validations").desc(), F.col("code_stif_ligne").asc_nulls_first(),
             F.col("libelle_ligne").asc_nulls_first()]
    return sums.orderBy(*order).limit(k)


def sampled_yearly_totals(records: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = 7) -> DataFrame:
    """Yearly validation totals estimated from a Bernoulli sample of records.

    The sample is drawn in place within every task before any shuffle, so
    only about ``fraction`` of the rows are parsed and aggregated.
    """
    kept = records.sample(withReplacement=False, fraction=fraction, seed=seed)
    facts = cleaned_records(kept).where(F.col("date_parsed").isNotNull())
    return facts.groupBy(F.year("date_parsed").alias("year")).agg(
        (F.sum(F.col("n").cast("double")) / F.lit(fraction)).alias("est_total"))


APPROX_TOP_LINES_SQL = with_ctes(RECORDS_CTE) + """
SELECT code_stif_ligne, libelle_ligne, CAST(sum(n) AS BIGINT) AS total_validations
FROM recd GROUP BY 1, 2
ORDER BY total_validations DESC, code_stif_ligne ASC NULLS FIRST, libelle_ligne ASC NULLS FIRST
LIMIT 20
"""
