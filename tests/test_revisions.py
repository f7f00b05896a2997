"""What revisions changed, the history of totals, and the recovery of lines, on tables computed by hand."""

import datetime as dt

from raintap.operators.series import filled_months
from raintap.plans.recovery import line_recovery
from raintap.plans.revisions import publication_history, revision_impact
from tests.conftest import rows
from tests.helpers import record, records_df

T = [dt.datetime(2023, 5, 1) + dt.timedelta(days=90 * i) for i in range(4)]


def _row(day, label, count, version, file="q1"):
    return record(day, "001", label, "NAVIGO", count, published=T[version], file=file)


VERSIONS = [
    _row("01/01/2023", "A", "10", 0), _row("01/01/2023", "B", "Moins de 5", 0), _row(None, "A", "3", 0),
    # The second version leaves A out, holds B twice and adds C.
    _row("01/01/2023", "B", "6", 1), _row("01/01/2023", "B", "7", 1), _row("01/01/2023", "C", "1", 1),
    # The third compares A with the first version, B and C with the second.
    _row("01/01/2023", "A", "12", 2), _row("01/01/2023", "B", "7", 2), _row("01/01/2023", "C", "2", 2),
    _row("01/01/2023", "C", "2", 2), _row(None, "A", "3", 2),
    _row("01/01/2024", "A", "50", 1, file="q2"),
]


def test_revision_impact_compares_with_the_latest_version_that_holds_the_key(spark):
    assert rows(revision_impact(records_df(spark, VERSIONS))) == [
        ("q1", T[1], 2, 1, 1, 0, 7), ("q1", T[2], 4, 0, 2, 10 + 7 + 1 + 3, 12 + 7 + 2 + 3)]
    assert revision_impact(records_df(spark, [])).count() == 0


def test_publication_history_keeps_only_current_rows(spark, scratch):
    got = publication_history(records_df(spark, VERSIONS[::-1]), f"{scratch}/t")
    assert rows(got) == [
        (T[0], 2023, 2, 10, 10), (T[1], 2023, 3, 10 + 7 + 1, 8), (T[1], 2024, 1, 50, 50),
        (T[2], 2023, 3, 12 + 7 + 2, 3), (T[2], 2024, 1, 50, 0)]
    # A, B, C, the record without a day and the one of 2024.
    assert spark.read.parquet(f"{scratch}/t/rows").count() == 5


def test_filled_months_fill_gaps_per_key(spark):
    df = spark.createDataFrame([("a", dt.date(2020, 1, 1), 5), ("a", dt.date(2020, 1, 1), 1), ("a", dt.date(2020, 3, 1), 2),
                                (None, dt.date(2019, 12, 1), 9)], "k string, month date, total_validations long")
    got = filled_months(df, ["k"], dt.date(2020, 1, 1), dt.date(2020, 3, 1))
    jan, feb, mar = (dt.date(2020, m, 1) for m in (1, 2, 3))
    assert rows(got) == [("a", jan, 6), ("a", feb, 0), ("a", mar, 2), (None, jan, 0), (None, feb, 0), (None, mar, 0)]


def test_line_recovery_counts_missing_months_as_zero(spark):
    def on(day, code, count, label="L", published=T[0]):
        return record(day, code, label, "NAVIGO", count, published=published)

    got = line_recovery(records_df(spark, [
        # Reaches 100 within twelve months of March 2022: 60 in April 2021 and 40 now.
        on("05/03/2019", "000007", "70"), on("06/03/2019", "7", "30"), on("01/04/2021", "7", "60", label="renamed"),
        on("31/03/2022", "007", "40"), on("01/01/2024", "7", "5"),
        # A month too late for its first count, so never back; a revision took its second one away.
        on("05/03/2019", "X", "10"), on("01/04/2021", "X", "6"), on("01/04/2022", "X", "4"),
        on("02/04/2022", "X", "10"), on("02/04/2022", "X", "0", published=T[1]),
        # February 2021 still sees March 2020.
        on("05/03/2019", "Y", "1"), on("31/03/2020", "Y", "1"),
        # No validations in 2019, no code, no day.
        on("05/03/2020", "Z", "10"), on("05/03/2019", None, "10"), on("2019-03-05", "W", "10"),
    ]))
    assert got.columns == ["line_code", "total_2019", "total_2024", "ratio", "recovered_month"]
    assert rows(got) == [("000007", 100, 5, 0.05, dt.date(2022, 3, 1)), ("X", 10, 0, 0.0, None),
                         ("Y", 1, 0, 0.0, dt.date(2021, 2, 1))]
