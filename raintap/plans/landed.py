"""From landed ZIP archives to canonical validation records, and reports on them.

``ingest_landed_archives`` turns every quarterly fact file in the archives,
whatever its layout, into the seven canonical text fields with provenance
(archive path, member, line number), and sets aside lines whose field count
does not match their header. The reports describe the landed files and
compare their content with the stored records table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raintap.functions.cleaning import service_day, validation_count
from raintap.operators.storage import store_and_reload
from raintap.sources.archives import (
    archive_first_lines,
    archive_lines,
    archive_members,
    spread_lines,
)
from raintap.sources.delimited import (
    FACT_SUFFIX,
    bind_by_header,
    canonical_fact_rows,
    is_fact_member,
    member_headers,
    misshapen_lines,
)
from raintap.sources.text_lines import numbered_lines


def scan_zip_members(landed: DataFrame) -> DataFrame:
    """Every text line of every archive member, with archive path, member name and line number."""
    return archive_lines(landed)


def _fact_lines(landed: DataFrame) -> DataFrame:
    """Lines of the archives' fact members; other members are never expanded."""
    return spread_lines(archive_lines(landed, FACT_SUFFIX))


def _headers(landed: DataFrame) -> DataFrame:
    """Header table of the fact members, from first lines only."""
    return member_headers(archive_first_lines(landed, FACT_SUFFIX))


def fact_file_headers(landed: DataFrame) -> DataFrame:
    """Delimiter and header column names of every fact file in the archives."""
    h = _headers(landed)
    return h.select("path", "member", "delimiter", "columns", F.size("columns").alias("n_columns"))


def landed_layout_report(landed: DataFrame) -> DataFrame:
    """Every landed file and archive member: fact file or not, size, delimiter, header width, lines."""
    members = archive_members(landed)
    stats = _fact_lines(landed).groupBy("path", "member").agg(F.max("line_no").alias("n_lines"))
    heads = _headers(landed)
    fact = is_fact_member("member")
    out = (members.join(stats, ["path", "member"], "left")
           .join(heads, ["path", "member"], "left"))
    return out.select(
        "path", "member", fact.alias("is_fact"), "bytes",
        F.when(fact, F.col("delimiter")).alias("delimiter"),
        F.when(fact, F.size("columns")).cast("int").alias("header_fields"),
        F.when(fact, F.coalesce(F.col("n_lines"), F.lit(0))).cast("bigint").alias("n_lines"))


@dataclass
class LandedIngest:
    """Canonical records from landed archives and the lines set aside."""

    records: DataFrame
    quarantine: DataFrame


def landed_bound_lines(landed: DataFrame) -> DataFrame:
    """Data lines of every fact member bound to its header (see ``bind_by_header``)."""
    return bind_by_header(_fact_lines(landed), _headers(landed))


def landed_records(landed: DataFrame) -> LandedIngest:
    """Canonical fact rows of every fact file in the archives, plus misshapen lines (lazy).

    Each of the two DataFrames expands the archives when it runs; callers that
    need both should store ``landed_bound_lines`` first, as
    :func:`ingest_landed_archives` does.
    """
    bound = landed_bound_lines(landed)
    return LandedIngest(canonical_fact_rows(bound), misshapen_lines(bound))


def ingest_landed_archives(landed: DataFrame, path: str) -> LandedIngest:
    """Store the canonical rows at ``path`` and the misshapen lines at ``path-quarantine``.

    The archives are expanded once: the bound lines are stored at
    ``path-bound`` and both outputs are read from that stored copy.
    """
    bound = store_and_reload(landed_bound_lines(landed), f"{path}-bound")
    records = store_and_reload(canonical_fact_rows(bound), path)
    quarantine = store_and_reload(misshapen_lines(bound), f"{path}-quarantine")
    return LandedIngest(records, quarantine)


def reconcile_landed_with_records(landed_rows: DataFrame, records: DataFrame) -> DataFrame:
    """Validations per (line code, year, quarter) from the archives against the records table.

    Both sides are tagged and unioned, then grouped once, so a key present on
    one side only keeps NULL for the other and NULL codes match each other.
    """
    def quarterly(df: DataFrame, side: str) -> DataFrame:
        day = service_day("jour")
        return (df.select("code_stif_ligne", day.alias("day"), validation_count("nb_vald").alias("n"))
                .where(F.col("day").isNotNull())
                .select("code_stif_ligne", F.year("day").alias("year"), F.quarter("day").alias("quarter"),
                        F.lit(side).alias("side"), "n"))

    both = quarterly(landed_rows, "landed").unionByName(quarterly(records, "records"))
    out = both.groupBy("code_stif_ligne", "year", "quarter").agg(
        F.sum(F.when(F.col("side") == "landed", F.col("n").cast("bigint"))).alias("landed_total"),
        F.sum(F.when(F.col("side") == "records", F.col("n").cast("bigint"))).alias("records_total"))
    return out.withColumn("difference", F.col("landed_total") - F.col("records_total"))


def fact_text_files(spark: SparkSession, folder: str, glob: str = f"*{FACT_SUFFIX}") -> LandedIngest:
    """Canonical fact rows of extracted quarterly files, plus misshapen lines.

    Loose files beside the year folders are read like the others, and hourly-profile files are never
    opened. Large files are read by several tasks.
    """
    text = numbered_lines(spark, folder, glob)
    bound = bind_by_header(text.lines, member_headers(text.first_lines))
    return LandedIngest(canonical_fact_rows(bound), misshapen_lines(bound))
