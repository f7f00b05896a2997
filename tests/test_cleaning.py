"""Column rules: days, counts, rainfall, rain levels and ticket categories."""

import math

import pytest
from pyspark.ml.feature import Bucketizer
from pyspark.sql import functions as F

from raintap.functions import (
    canonical_category,
    decimal_comma,
    is_readable_count,
    normalized_label,
    rain_bucket,
    rainfall_mm,
    service_day,
    validation_count,
    weather_day,
    widen_two_digit_year,
)


def _map(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_service_day_is_strict(spark):
    values = ["04/03/2016", "29/02/2024", "31/02/2024", "4/3/2019", "2019-03-04", "01/10/24", "00/00/0000",
              "", None, " 04/03/2016", "04/03/20160"]
    got = _map(spark, values, service_day)
    assert [str(d) if d else None for d in got] == ["2016-03-04", "2024-02-29"] + [None] * 9


def test_weather_day(spark):
    got = _map(spark, ["20240229", "20230229", "2024022", None], weather_day)
    assert [str(d) if d else None for d in got] == ["2024-02-29", None, None, None]


def test_validation_count(spark):
    values = ["12", " 12 ", "-3", "+5", "12.7", "1 234", "1e3", "0x10", "Moins de 5", "", None, "n/a",
              "2147483647", "2147483648", "-2147483648"]
    got = _map(spark, values, validation_count)
    assert got == [12, 12, -3, 5, 0, 0, 0, 0, 0, 0, 0, 0, 2147483647, 0, -2147483648]
    readable = _map(spark, values, is_readable_count)
    assert readable == [True, True, True, True] + [False] * 8 + [True, False, True]


def test_rainfall(spark):
    values = ["0,0", "1,0", "15,0", "0,99999999", "NaN", "", None, "abc", "-0,1", "2,5"]
    got = _map(spark, values, rainfall_mm)
    assert got[:3] == [0.0, 1.0, 15.0]
    assert got[3] == 1.0  # 32-bit float rounds up
    assert got[4:8] == [0.0, 0.0, 0.0, 0.0]
    assert got[8] == pytest.approx(-0.1) and got[9] == 2.5
    assert _map(spark, ["21,5", "x"], lambda c: decimal_comma(c, "double")) == [21.5, None]


def test_rain_bucket_matches_spark_ml(spark):
    values = [0.0, 0.5, 0.999, 1.0, 14.9, 15.0, 80.0, float("inf")]
    df = spark.createDataFrame([(v,) for v in values], "mm double")
    ours = [r[0] for r in df.select(rain_bucket("mm")).collect()]
    ml = Bucketizer(splits=[0, 1, 15, math.inf], inputCol="mm", outputCol="b").transform(df)
    assert ours == [r[0] for r in ml.select("b").collect()]
    # Negative readings are dry here, where the ML transformer would fail.
    assert _map(spark, [-0.1], rain_bucket, "double") == [0.0]


def test_canonical_category(spark):
    values = ["Contrat Solidarité", "Réduction solidarité", "AUTRE TITRE", "Autres titres", "NAVIGO",
              "Navigo", " Imagine R ", None, "Autre solidarite"]
    assert _map(spark, values, canonical_category) == [
        "contrat solidarite", "contrat solidarite", "autre titre", "autre titre", "navigo", "navigo",
        " imagine r ", None, "contrat solidarite"]


def test_labels_and_years(spark):
    assert _map(spark, ["  BUS   12 ", "Bus\t12", None], normalized_label) == ["bus 12", "bus 12", None]
    assert _map(spark, ["01/10/24", "01/10/2024", "1/10/24", "01/10/24 x"], widen_two_digit_year) == [
        "01/10/2024", "01/10/2024", "1/10/24", "01/10/24 x"]
