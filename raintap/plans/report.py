"""The whole study in one run: from landed archives to the four answers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from raintap.operators.aggregates import STUDY_YEARS
from raintap.operators.joins import bounded_broadcast
from raintap.plans import rain_study
from raintap.plans.ingest import SAMPLE_ROWS, JoinedTable, ingest_joined_table
from raintap.plans.landed import ingest_landed_archives

REPORT_COLUMNS = {
    "analysis": "string", "position": "int", "day_of_week": "int", "rain_bucket_id": "double",
    "categorie_clean": "string", "code_stif_ligne": "string", "libelle_ligne": "string", "avg_validations": "double",
    "num_days": "bigint", "total_validations": "bigint", "by_year": "array<bigint>",
}


def joined_table_from_archives(landed: DataFrame, weather: DataFrame, path: str,
                               sample_size: int = SAMPLE_ROWS) -> JoinedTable:
    """Ingest the archives and store their rows joined to the weather at ``path``, with sample and audit.

    A row's ``file_name`` is its archive member and ``published_at`` the time of the archive. The
    canonical rows lie at ``path-records``, lines that don't fit their header at ``path-records-quarantine``.
    """
    rows = ingest_landed_archives(landed, f"{path}-records").records
    files = bounded_broadcast(landed.select("path", F.col("modification_time").alias("published_at")))
    records = rows.join(files, "path").drop("path", "line_no").withColumnRenamed("member", "file_name")
    return ingest_joined_table(records, weather, path, sample_size)


def study_answers(joined: DataFrame) -> DataFrame:
    """The four headline analyses of a stored joined table, one row per result row.

    ``position`` counts the rows of an analysis in its own order; columns that it lacks are NULL.
    """
    lines = rain_study.top_lines_by_year(joined)
    lines = lines.select("code_stif_ligne", "libelle_ligne", F.col("total_all_years").alias("total_validations"),
                         F.array(*[str(y) for y in STUDY_YEARS]).alias("by_year"))
    text_order = [F.asc_nulls_first("code_stif_ligne"), F.asc_nulls_first("libelle_ligne")]
    answers = {
        "weekday_profile": (rain_study.weekday_profile(joined), ["day_of_week"]),
        "rain_impact": (rain_study.rain_impact(joined), ["rain_bucket_id"]),
        "rain_impact_by_category": (rain_study.rain_impact_by_category(joined), ["categorie_clean", "rain_bucket_id"]),
        "top_lines_by_year": (lines, [F.desc("total_validations"), *text_order]),
    }
    parts = []
    for name, (df, order) in answers.items():
        # A few dozen rows: each analysis is one small window.
        df = df.withColumn("analysis", F.lit(name))
        df = df.withColumn("position", F.row_number().over(Window.partitionBy("analysis").orderBy(*order)))
        parts.append(df.select(*[(F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c)
                                 for c, t in REPORT_COLUMNS.items()]))
    return reduce(DataFrame.unionByName, parts)


def rain_study_report(landed: DataFrame, weather: DataFrame, path: str) -> DataFrame:
    """Store the joined table of the archives at ``path`` and answer the study from it alone."""
    return study_answers(joined_table_from_archives(landed, weather, path).joined)
