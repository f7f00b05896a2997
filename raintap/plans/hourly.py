"""Each line's daily validations spread over the hours, by the hourly profiles of the same archives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raintap.functions.cleaning import decimal_comma, service_day, validation_count
from raintap.operators.storage import store_and_reload
from raintap.sources.archives import archive_first_lines, archive_lines, spread_lines
from raintap.sources.delimited import FACT_HEADER, bind_by_header, canonical_fact_rows, is_fact_member, member_headers

# Fact and profile members both end like this.
SURFACE_SUFFIX = "SURFACE.txt"
PROFILE_SUFFIX = "PROFIL_SURFACE.txt"

# Header names of an hourly profile beside the day and the line: the hour slot and its percentage.
PROFILE_HEADER = ("TRNC_HORR_60", "POURC_VALIDATIONS")


def hourly_line_validations(landed: DataFrame, path: str) -> DataFrame:
    """Per profile line: its hour slot, its share of the day, and that share of the line's validations.

    The validations are those of the same archive, service day and line code, all fact rows counted.
    ``share`` is NULL where the percentage cannot be read; the estimate is NULL then, and where the
    archive has no fact rows for the line on that day. Shares are not scaled to add up to 1. Archives
    are expanded once, into the bound lines stored at ``path``.
    """
    headers = member_headers(archive_first_lines(landed, SURFACE_SUFFIX), SURFACE_SUFFIX)
    lines = spread_lines(archive_lines(landed, SURFACE_SUFFIX))
    names = (*FACT_HEADER, *PROFILE_HEADER)
    bound = store_and_reload(bind_by_header(lines, headers, names, SURFACE_SUFFIX), path)
    rows = canonical_fact_rows(bound, names).withColumn("date_parsed", service_day("jour"))

    line_day = ["path", "date_parsed", "code_stif_ligne"]
    totals = rows.where(is_fact_member("member")).groupBy(*line_day).agg(
        F.sum(validation_count("nb_vald").cast("bigint")).alias("total_validations"))
    percent = F.nanvl(decimal_comma("pourc_validations", "double"), F.lit(None).cast("double"))
    profiles = rows.where(F.col("member").endswith(PROFILE_SUFFIX)).select(
        "path", "member", "line_no", "date_parsed", "code_stif_ligne", F.col("trnc_horr_60").alias("hour_slot"),
        (percent / 100).alias("share"))
    return profiles.join(totals, line_day, "left").select(
        "path", "member", "line_no", "date_parsed", "code_stif_ligne", "hour_slot", "share",
        (F.col("share") * F.col("total_validations")).alias("est_validations"))
