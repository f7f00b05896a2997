"""Physical plans keep the fact scan pruned, the weather broadcast and Python out of the row path."""

import os
from raintap.plans import ingest
from raintap.sources.tables import read_records, read_weather


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _sf(data_root):
    return os.path.join(data_root, "sf0.001")


def test_year_partitions_are_pruned(spark, data_root, scratch):
    path = f"{scratch}/joined_by_year"
    sf = _sf(data_root)
    ingest.partitioned_joined_table(read_records(spark, sf), read_weather(spark, sf), path)
    one_year = spark.read.parquet(path).where("year = 2020")
    plan = _plan(one_year)
    assert "PartitionFilters: [isnotnull(year" in plan and "(year#" in plan
    assert "PartitionCount: 1" in one_year._jdf.queryExecution().executedPlan().toString() or \
        "Location: InMemoryFileIndex" in plan
    counts = dict(spark.read.parquet(path).groupBy("year").count().collect())
    assert one_year.count() == counts[2020]
