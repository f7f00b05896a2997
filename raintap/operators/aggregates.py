"""Grouping operators shared by the ridership reports.

All of them are plain ``groupBy``/``agg`` plans. Sums and counts aggregate
partially on the map side before the shuffle, so a hot key (one operator, one
day, one line carrying a third of the rows) is folded to one row per task
before it moves; only a few rows per key and task cross the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Calendar years covered by the published files.
STUDY_YEARS = tuple(range(2016, 2025))


def group_sum(df: DataFrame, keys: Sequence[str | Column], value: str = "n",
              name: str = "total_validations", count_name: str | None = None) -> DataFrame:
    """Sum of ``value`` (as bigint) per group, optionally with the row count."""
    aggs = [F.sum(F.col(value).cast("bigint")).alias(name)]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    return df.groupBy(*keys).agg(*aggs)


def mean_of_totals(totals: DataFrame, keys: Sequence[str | Column], total: str = "total_validations",
                   mean_name: str = "avg_validations", count_name: str = "num_days") -> DataFrame:
    """Mean and number of group totals per ``keys``.

    This is the second level of "mean daily validations": the mean is taken
    over per-day totals, not over raw rows, and days absent from the data are
    not counted as zero.
    """
    return totals.groupBy(*keys).agg(
        F.avg(F.col(total).cast("double")).alias(mean_name),
        F.count(F.lit(1)).alias(count_name),
    )


def year_columns(value: Column, year: Column, years: Sequence[int] = STUDY_YEARS,
                 zero_filled: Sequence[int] | None = None) -> list[Column]:
    """One conditional-sum aggregate per year, named by the year.

    This is a pivot with its values given up front: one aggregation and one
    shuffle, and a schema that does not depend on the data. Years in
    ``zero_filled`` (all by default) give 0 when a group has no row in them;
    the others give NULL.
    """
    filled = set(years if zero_filled is None else zero_filled)
    cols = []
    for y in years:
        s = F.sum(F.when(year == F.lit(y), value))
        if y in filled:
            s = F.coalesce(s, F.lit(0).cast("bigint"))
        cols.append(s.cast("bigint").alias(str(y)))
    return cols


def row_total(names: Sequence[str], name: str = "total_all_years") -> Column:
    """Sum of several columns within each row, NULL cells counted as 0."""
    expr = F.lit(0).cast("bigint")
    for n in names:
        expr = expr + F.coalesce(F.col(n), F.lit(0).cast("bigint"))
    return expr.alias(name)


def top_k_ranked(df: DataFrame, partition: Sequence[str], value: str, k: int,
                 rank_name: str = "rank") -> DataFrame:
    """Rows whose competition rank by ``value`` (descending) within ``partition`` is at most ``k``.

    Ties share a rank (1 + the number of strictly greater values). The filter
    on a rank window lets Catalyst insert a partial group limit before the
    shuffle, so each map task ships at most ``k`` rows (plus ties) per
    partition key and no task has to hold a whole partition.
    """
    w = Window.partitionBy(*partition).orderBy(F.col(value).desc())
    return df.withColumn(rank_name, F.rank().over(w)).where(F.col(rank_name) <= k)


def with_share(df: DataFrame, partition: Sequence[str], value: str = "total_validations",
               name: str = "share") -> DataFrame:
    """Add ``value / sum(value)`` over ``partition``; NULL where that sum is 0.

    ``df`` is an aggregate with one row per (partition, member) - categories of
    a line, categories or operators of a year - so a window partition holds a
    few dozen rows whatever the size of the fact table, and the share needs no
    second pass over the input. NULL partition keys form their own partition.
    """
    total = F.sum(value).over(Window.partitionBy(*partition))
    share = F.when(total != 0, F.col(value).cast("double") / total.cast("double"))
    return df.select(*df.columns, share.alias(name))
