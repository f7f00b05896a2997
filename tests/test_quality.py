"""Data-quality reports on small made-up rows with the dirt they are meant to catch."""

from raintap.plans import quality
from tests.conftest import rows
from tests.helpers import record, records_df, weather_df, weather_row


def test_unreadable_counts_by_file(spark):
    counts = ["12", "Moins de 5", None, "", "   ", "1 234", "12.7", "n/a", " 7 ", "2147483648"]
    recs = records_df(spark, [record("01/01/2020", "001", "Bus 1", "NAVIGO", c, file="f1") for c in counts])
    assert rows(quality.unreadable_counts_by_file(recs)) == [("f1", 10, 1, 1, 2, 4)]


def test_code_format_drift_and_label_variants(spark):
    recs = records_df(spark, [
        record("01/01/2020", "000012", "Bus 12", "NAVIGO", "1", file="a"),
        record("01/01/2020", "12", "BUS 12 ", "NAVIGO", "1", file="b"),
        record("02/01/2020", "12", "bus  12", "NAVIGO", "1", file="c"),
        record("01/01/2020", "1234567", "Long", "NAVIGO", "1", file="a"),
        record("01/01/2020", "L12", "Bus 12", "NAVIGO", "1", file="a"),
        record("01/01/2020", None, "Bus 12", "NAVIGO", "1", file="a"),
    ])
    drift = rows(quality.code_format_drift(recs))
    assert [(r[0], r[1], r[2], list(r[3])) for r in drift] == [
        ("000012", "000012", 1, ["a"]), ("12", "000012", 2, ["b", "c"])]
    variants = rows(quality.label_variants(recs))
    assert [(r[0], r[1], list(r[2]), r[3]) for r in variants] == [("12", "bus 12", ["BUS 12 ", "bus  12"], 2)]


def test_null_profile_counts_blanks_only_in_text(spark):
    recs = records_df(spark, [record("", "001", None, "NAVIGO", " ", published=None),
                              record("01/01/2020", "001", "Bus", "NAVIGO", "3")])
    got = {r[0]: r[1:] for r in quality.null_profile(recs).collect()}
    assert got["jour"] == (0, 1, 2) and got["libelle_ligne"] == (1, 0, 2)
    assert got["published_at"] == (1, 0, 2) and got["nb_vald"] == (0, 1, 2)


def test_malformed_days_and_quarantine(spark):
    recs = records_df(spark, [
        record("31/02/2024", "001", "Bus", "NAVIGO", "3"),
        record("01/10/24", "001", "Bus", "NAVIGO", "3"),
        record(None, "001", "Bus", "NAVIGO", "3"),
        record("01/01/2024", "001", "Bus", "NAVIGO", "Moins de 5"),
        record("01/01/2024", "001", "Bus", "NAVIGO", "4"),
    ])
    assert [r[1:] for r in rows(quality.malformed_days(recs))] == [
        ("01/10/24", 1), ("31/02/2024", 1), (None, 1)]
    reasons = rows(quality.bad_records(recs).select("jour", "reason"))
    assert reasons == [("01/01/2024", "bad_count"), ("01/10/24", "bad_day"), ("31/02/2024", "bad_day"),
                       (None, "bad_day")]


def test_repeated_weather_dates_and_coverage(spark):
    wx = weather_df(spark, [weather_row("20160101", "0,0", file="meteo-2015"),
                            weather_row("20160101", "0,0", file="meteo-2016"),
                            weather_row("20160102", None), weather_row("20160102", "1,0"),
                            weather_row("2016010", "1,0")])
    rep = {r[0]: (r[1], r[2], list(r[3])) for r in quality.repeated_weather_dates(wx).collect()}
    assert rep == {"20160101": (2, 1, ["meteo-2015", "meteo-2016"]), "20160102": (2, 2, ["meteo"])}
    cov = {r[0]: r[1:] for r in quality.weather_coverage_by_year(wx).collect()}
    assert cov[2016] == (2, 364, 2, 1) and cov[2017] == (0, 365, 0, 0) and len(cov) == 9
