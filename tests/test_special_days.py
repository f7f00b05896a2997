"""Holidays, and deviations from the usual level, on days computed by hand."""

import datetime as dt

import pytest

from raintap.plans.special_days import easter_sunday, holiday_impact, holidays, rain_aftermath
from tests.conftest import rows
from tests.helpers import PUBLISHED, record, records_df, weather_df, weather_row


def test_holidays_and_bridges():
    assert [easter_sunday(y) for y in (1954, 2016, 2024, 2038, 2049)] == [
        dt.date(1954, 4, 18), dt.date(2016, 3, 27), dt.date(2024, 3, 31), dt.date(2038, 4, 25), dt.date(2049, 4, 18)]
    named = holidays([2018, 2019])
    # In 2018, 8 May was a Tuesday and Ascension the Thursday after it; New Year's Day 2019 was a Tuesday.
    bridges = [day for day, name in named if name == "bridge"]
    assert [d for d in bridges if d.month == 5] == [dt.date(2018, 5, 7), dt.date(2018, 5, 11), dt.date(2019, 5, 31)]
    assert dt.date(2018, 12, 31) in bridges
    assert {n for d, n in holidays([2008]) if d == dt.date(2008, 5, 1)} == {"labour_day", "ascension"}


def _days(totals, first):
    return [record(f"{first + dt.timedelta(days=i):%d/%m/%Y}", "1", "A", "N", str(n)) for i, n in totals.items()]


def test_holiday_against_ordinary_weeks_around_it(spark):
    # 14 July 2021 with two of its four neighbours; a revision and an unreadable day change nothing else.
    facts = _days({0: 30, 7: 100, -14: 50, 1: 999}, dt.date(2021, 7, 14))
    facts += [record("14/07/2021", "1", "A", "N", "15", published=PUBLISHED + dt.timedelta(days=1)), record("?", "1", "A", "N", "9")]
    assert rows(holiday_impact(records_df(spark, facts))) == [("national_day", 1, 15.0, pytest.approx(15 / 75 - 1))]


def test_days_around_rain(spark):
    # Rain on day 14; day 15 is dry, day 16 rainy and so no day after the rain, though an event itself.
    totals = {i: 100 for i in range(0, 31)} | {14: 50, 15: 130, 16: 80}
    first = dt.date(2021, 3, 1)
    wet = {14: "20,0", 16: "2,0"}
    weather = weather_df(spark, [weather_row(f"{first + dt.timedelta(days=i):%Y%m%d}", mm) for i, mm in wet.items()])
    got = {r[:2]: r[2:] for r in rows(rain_aftermath(records_df(spark, _days(totals, first)), weather))}
    assert got[2.0, 0] == (1, -0.5, None) and got[2.0, 1] == (1, pytest.approx(0.3), None) and (2.0, 2) not in got
    assert got[1.0, 0] == (1, pytest.approx(-0.2), None) and got[1.0, -1] == (1, pytest.approx(0.3), None)
