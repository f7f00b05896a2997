"""Hand-computed cases for the headline reports, including the kept quirks and their switches."""

import pytest

from raintap.plans import ingest, rain_study
from tests.conftest import rows
from tests.helpers import record, records_df, weather_df, weather_row

FACTS = [
    record("30/12/2023", "001", "Bus 1", "NAVIGO", "100"),
    record("30/12/2023", "002", "Tram 2", "Contrat Solidarité", "20"),
    record("30/12/2023", "003", "Bus 3", None, "6"),
    record("31/12/2023", "001", "Bus 1", "NAVIGO", "40"),
    record("31/12/2023", "002", "Tram 2", "AUTRE TITRE", "Moins de 5"),
    record("01/01/2024", "002", "Tram 2", "Autre solidarite", "300"),
    record("02/01/2024", "001", "Bus 1", "Navigo", "60"),
    record("02/01/2024", "002", "Tram 2", "NAVIGO", "12.7"),
    record("08/01/2024", "001", "Bus 1 bis", "NAVIGO", "10"),
    record("09/01/2024", "002", "Tram 2", "NAVIGO", "50"),
]
WEATHER = [
    weather_row("20231230", "0,9"),
    weather_row("20231231", "1,0"),
    weather_row("20240101", "15,0"),
    weather_row("20240102", None),
    weather_row("20240103", "4,2"),
]


@pytest.fixture(scope="module")
def tables(spark):
    return records_df(spark, FACTS), weather_df(spark, WEATHER)


def test_weekday_profile(tables):
    out = rows(rain_study.weekday_profile(*tables))
    assert out == [(1, 40.0), (2, 155.0), (3, 55.0), (7, 126.0)]


def test_rain_impact_merges_days_without_weather(tables):
    out = rows(rain_study.rain_impact(*tables))
    assert out == [(0.0, 82.0, 3), (1.0, 40.0, 1), (2.0, 300.0, 1)]


def test_rain_impact_by_service_day_counts_each_day(tables):
    out = rows(rain_study.rain_impact_by_service_day(*tables))
    assert out == [(0.0, 61.5, 4), (1.0, 40.0, 1), (2.0, 300.0, 1)]


def test_rain_impact_by_category(tables):
    out = rows(rain_study.rain_impact_by_category(*tables))
    expected = [
        (0.0, None, 6.0, 1),
        (1.0, "autre titre", 0.0, 1),
        (0.0, "contrat solidarite", 20.0, 1),
        (2.0, "contrat solidarite", 300.0, 1),
        (0.0, "navigo", 220.0 / 3, 3),
        (1.0, "navigo", 40.0, 1),
    ]
    got = {(r[0], r[1]): (r[2], r[3]) for r in out}
    want = {(r[0], r[1]): (r[2], r[3]) for r in expected}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == pytest.approx(want[k][0]) and got[k][1] == want[k][1]


def test_top_lines_by_year_totals_2016_to_2023(tables):
    out = rain_study.top_lines_by_year(*tables).collect()
    got = [(r["code_stif_ligne"], r["libelle_ligne"], r["2023"], r["2024"], r["total_all_years"]) for r in out]
    assert got == [("001", "Bus 1", 140, 60, 140), ("002", "Tram 2", 20, 350, 20),
                   ("003", "Bus 3", 6, None, 6), ("001", "Bus 1 bis", 0, 10, 0)]
    assert all(r["2016"] == 0 and r["2022"] == 0 for r in out)


def test_top_lines_all_years_counts_2024(tables):
    out = rain_study.top_lines_all_years(*tables).collect()
    got = [(r["code_stif_ligne"], r["libelle_ligne"], r["2024"], r["total_all_years"]) for r in out]
    assert got == [("002", "Tram 2", 350, 370), ("001", "Bus 1", 60, 200),
                   ("001", "Bus 1 bis", 10, 10), ("003", "Bus 3", 0, 6)]


def test_top_lines_ties_break_on_code_then_label(spark):
    facts = records_df(spark, [
        record("01/02/2020", "002", "B", "NAVIGO", "5"),
        record("01/02/2020", "001", "B", "NAVIGO", "5"),
        record("01/02/2020", "001", "A", "NAVIGO", "5"),
        record("01/02/2020", None, "A", "NAVIGO", "5"),
    ])
    out = rain_study.top_lines_by_year(facts, weather_df(spark, []), k=3).collect()
    assert [(r[0], r[1]) for r in out] == [(None, "A"), ("001", "A"), ("001", "B")]


def test_repeated_weather_day_doubles_its_records(spark, tables):
    facts, _ = tables
    wx = weather_df(spark, WEATHER + [weather_row("20231231", "2,0")])
    audit = dict(rows(ingest.row_count_audit(facts, wx)))
    assert audit == {"records": 10, "weather": 6, "joined": 12}
    # Sunday 31/12 now counts twice in the weekday profile: 2 x 40.
    assert dict(rows(rain_study.weekday_profile(facts, wx)))[1] == 80.0
    joined = ingest.joined_records(facts, wx)
    assert joined.count() == 12
    assert joined.columns == ["date_parsed", "jour", "code_stif_trns", "code_stif_res", "code_stif_ligne",
                              "libelle_ligne", "categorie_titre", "nb_vald", "file_name", "published_at",
                              "date", "rr"]


def test_unreadable_days_form_one_null_day(spark):
    facts = records_df(spark, [
        record("2019-03-04", "001", "Bus 1", "NAVIGO", "7"),
        record("31/02/2024", "001", "Bus 1", "NAVIGO", "3"),
        record(None, "001", "Bus 1", "NAVIGO", "1"),
        record("04/03/2019", "001", "Bus 1", "NAVIGO", "10"),
    ])
    wx = weather_df(spark, [weather_row("20190304", "0,0")])
    assert dict(rows(rain_study.weekday_profile(facts, wx))) == {None: 11.0, 2: 10.0}
    # The null day has no weather: it joins the unmatched group of dry days.
    assert rows(rain_study.rain_impact(facts, wx)) == [(0.0, 10.5, 2)]


def test_sample_rows_exact_size_and_multiset_subset(spark):
    df = spark.range(0, 5000, numPartitions=7).selectExpr("id % 50 AS k")  # many repeated rows
    total = df.count()
    sample = ingest.sample_rows(df, 300, total)
    assert sample.count() == 300 and sample.exceptAll(df).count() == 0
    assert ingest.sample_rows(df, 6000, total).count() == total


def test_study_on_the_stored_joined_table(spark, scratch):
    # A repeated weather day counts its records twice in both.
    raw = records_df(spark, FACTS), weather_df(spark, [*WEATHER, weather_row("20231230", "3,0")])
    stored = ingest.ingest_joined_table(*raw, f"{scratch}/joined").joined
    for study in (rain_study.weekday_profile, rain_study.rain_impact, rain_study.rain_impact_by_service_day,
                  rain_study.rain_impact_by_category, rain_study.top_lines_by_year, rain_study.top_lines_all_years):
        want = rows(study(*raw), sort=False)
        assert want and rows(study(stored), sort=False) == want


def test_yearly_totals(tables):
    from raintap.plans import shares

    got = {r[0]: tuple(r[1:]) for r in shares.yearly_network_totals(tables[0]).collect()}
    assert got == {2023: (166, 2, 3, 5), 2024: (420, 4, 2, 5)}


def test_operator_shares(spark):
    from raintap.plans import shares

    facts = [record("01/01/2023", "001", "A", "NAVIGO", "30", trns="100"), record("02/01/2023", "002", "B", "NAVIGO", "30"),
             record("02/01/2023", "003", "C", "NAVIGO", "20", trns="200"), record(None, "004", "D", "NAVIGO", "9")]
    got = [r.asDict() for r in shares.operator_share_by_year(records_df(spark, facts)).orderBy("code_stif_trns").collect()]
    assert [(r["code_stif_trns"], r["total_validations"], r["n_lines"], r["share"]) for r in got] == [
        ("100", 60, 2, 0.75), ("200", 20, 1, 0.25)]
