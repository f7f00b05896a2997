"""Merging revised records and appending published batches exactly once."""

import datetime as dt

from pyspark.sql import functions as F
from tests.conftest import rows
from tests.helpers import record, records_df

T1 = dt.datetime(2023, 5, 1)
T2 = dt.datetime(2024, 5, 1)

REVISED = [
    record("01/01/2023", "001", "Bus 1", "NAVIGO", "10", published=T1, file="q1"),
    record("01/01/2023", "001", "Bus 1", "NAVIGO", "12", published=T2, file="q1"),
    record("01/01/2023", "001", "Bus 1", "NAVIGO", "12", published=T2, file="q1"),  # exact repeat
    record("01/01/2023", "002", "Tram 2", "NAVIGO", "9", published=T2, file="q1"),
    record("01/01/2023", "002", "Tram 2", "NAVIGO", None, published=T2, file="q1"),  # tie: NULL loses
    record("01/01/2023", None, None, None, "3", published=T1, file="q1"),  # NULL key parts are values
    record("02/01/2023", "001", "Bus 1", "NAVIGO", None, published=T2, file="q1"),
    record("02/01/2023", "001", "Bus 1", "NAVIGO", "40", published=T1, file="q1"),  # older loses
]


def test_new_files_are_seen_in_the_same_session(spark, scratch):
    from raintap.plans import shares

    folder = f"{scratch}/records.parquet"
    records_df(spark, [record("02/01/2020", "1", "A", "X", "10")]).write.parquet(folder)
    assert [r[0] for r in shares.yearly_network_totals(spark.read.parquet(folder)).collect()] == [2020]
    records_df(spark, [record("02/01/2021", "1", "A", "X", "10")]).write.mode("append").parquet(folder)
    assert sorted(r[0] for r in shares.yearly_network_totals(spark.read.parquet(folder)).collect()) == [2020, 2021]


def test_quotes_count_only_where_they_open_a_field(spark):
    from raintap.sources.delimited import split_fields

    lines = {'a\tBus 5" est\tb': ["a", 'Bus 5" est', "b"], '"x\ty"\t"q ""z"""\t': ["x\ty", 'q "z"', ""],
             '\t"open\tz': ["", '"open', "z"]}
    df = spark.createDataFrame([(k,) for k in lines], "line string")
    got = {r[0]: r[1] for r in df.select("line", split_fields("line", F.lit("tab"))).collect()}
    assert got == lines
