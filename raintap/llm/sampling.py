"""Bounded samples of whole rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sampled_rows(rows: DataFrame, key: str, n: int) -> DataFrame:
    """The rows of ``n`` ids: those whose hash is lowest, so the choice is the same on every run.

    The ids are chosen from the key column alone and then sent out, at most ``n`` of them.
    """
    chosen = rows.select(key).where(F.col(key).isNotNull()).distinct().orderBy(F.xxhash64(key), key).limit(n)
    return rows.join(F.broadcast(chosen), key, "left_semi")
