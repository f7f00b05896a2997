"""Monthly series per key without gaps."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filled_months(sums: DataFrame, keys: Sequence[str], first: dt.date, last: dt.date,
                  month: str = "month", value: str = "total_validations") -> DataFrame:
    """Sum of ``value`` per ``keys`` for every month from ``first`` to ``last``, 0 where a key has no row.

    ``month`` holds first days of months. Each key gets the same number of rows, so windows over one
    key stay small. Months outside the range are dropped, yet their keys stay.
    """
    span = F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month"))
    grid = sums.select(*keys).distinct().select(*keys, F.explode(span).alias(month),
                                                F.lit(0).cast("bigint").alias(value))
    return (sums.where(F.col(month).between(F.lit(first), F.lit(last))).select(*keys, month, value)
            .unionByName(grid).groupBy(*keys, month).agg(F.sum(value).alias(value)))
