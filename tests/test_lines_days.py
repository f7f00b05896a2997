"""Edge cases of the line and day reports on small made-up rows."""

import datetime as dt

from raintap.plans import lines, network_days
from tests.conftest import rows
from tests.helpers import record, records_df


def test_top_lines_per_year_ties_share_a_rank(spark):
    recs = [record("01/01/2020", code, "L" + code, "NAVIGO", str(v))
            for code, v in (("001", 10), ("002", 10), ("003", 7), ("004", 5))]
    got = rows(lines.top_lines_per_year(records_df(spark, recs), k=2))
    assert [(r[1], r[4]) for r in got] == [("001", 1), ("002", 1)]
    got = rows(lines.top_lines_per_year(records_df(spark, recs), k=3))
    assert [(r[1], r[4]) for r in got] == [("001", 1), ("002", 1), ("003", 3)]


def test_line_year_growth_needs_the_previous_calendar_year(spark):
    recs = [record("01/01/2019", "001", "Bus", "NAVIGO", "100"),
            record("01/01/2020", "001", "Bus", "NAVIGO", "150"),
            record("01/01/2022", "001", "Bus", "NAVIGO", "30"),
            record("01/01/2023", "001", "Bus", "NAVIGO", "0"),
            record("01/01/2024", "001", "Bus", "NAVIGO", "9")]
    got = {r["year"]: (r["prev_total"], r["growth"]) for r in lines.line_year_growth(records_df(spark, recs)).collect()}
    assert got == {2019: (None, None), 2020: (100, 0.5), 2022: (None, None), 2023: (30, -1.0), 2024: (0, None)}


def test_line_gaps_are_maximal_runs_of_missing_days(spark):
    days = ["01/03/2021", "02/03/2021", "10/03/2021", "17/03/2021", "18/03/2021"]
    recs = [record(d, "001", "Bus", "NAVIGO", "1") for d in days] + [record("bad", "001", "Bus", "NAVIGO", "1")]
    got = rows(lines.line_gaps(records_df(spark, recs)))
    assert got == [("001", dt.date(2021, 3, 3), dt.date(2021, 3, 9), 7)]


def test_rolling_totals_count_missing_days_as_zero(spark):
    recs = [record(d, "001", "Bus", "NAVIGO", v) for d, v in
            (("01/03/2021", "1"), ("02/03/2021", "2"), ("07/03/2021", "4"), ("08/03/2021", "8"), ("20/03/2021", "16"))]
    got = rows(network_days.rolling_7day_totals(records_df(spark, recs)))
    assert got == [(dt.date(2021, 3, 1), 1, 1, 1), (dt.date(2021, 3, 2), 2, 3, 2), (dt.date(2021, 3, 7), 4, 7, 3),
                   (dt.date(2021, 3, 8), 8, 14, 3), (dt.date(2021, 3, 20), 16, 16, 1)]


def test_line_renames_and_activity(spark):
    recs = [record("01/01/2020", "001", "Bus 1", "NAVIGO", "5"),
            record("02/01/2021", "001", "Bus 1 bis", "NAVIGO", "5"),
            record("bad", "001", None, "NAVIGO", "5"),
            record("01/01/2020", None, "X", "NAVIGO", "5"),
            record("01/01/2020", "002", "Tram", "NAVIGO", "5")]
    df = records_df(spark, recs)
    renames = rows(lines.line_renames(df))
    assert [(r[0], r[1], r[4], r[5]) for r in renames] == [("001", "Bus 1", 1, 3), ("001", "Bus 1 bis", 1, 3),
                                                          ("001", None, 1, 3)]
    assert [r[2:4] for r in renames if r[1] is None] == [(None, None)]
    activity = {(r[0], r[1]): r[2:] for r in lines.line_activity_periods(df).collect()}
    assert activity[("001", None)] == (None, None, 0, 5)
