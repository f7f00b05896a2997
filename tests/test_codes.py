"""Codes in place of repeated texts change no result, and keep the texts out of shuffles."""

import datetime as dt

import pytest
from raintap.plans import quality, recovery, revisions
from tests.conftest import rows
from tests.helpers import record, records_df

LATER = dt.datetime(2024, 12, 1)
RECORDS = [
    record("01/01/2023", "001", "Bus 1", "NAVIGO", "10"), record("01/01/2023", "001", "Bus 1", "NAVIGO", None, published=LATER),
    record("01/01/2023", "001", None, "NAVIGO", "3"), record("01/01/2023", None, "001", "NAVIGO", "3"),
    record(None, None, None, None, "3"), record(None, None, None, None, "3"),
]


def test_repeated_keys_count_without_copying_rows(spark):
    out = quality.repeated_record_keys(records_df(spark, RECORDS))
    assert rows(out) == [("01/01/2023", "100", "1000", "001", "Bus 1", "NAVIGO", 2, 2, 2), (None, "100", "1000", None, None, None, 2, 1, 1)]
    assert "Expand" not in out._jdf.queryExecution().optimizedPlan().toString()


def _grouped_by_label(df):
    plan = df._jdf.queryExecution().analyzed().toString()
    grouped = [line for line in plan.splitlines() if "Aggregate [" in line]
    assert grouped
    return any("libelle_ligne" in line for line in grouped)


@pytest.mark.parametrize("report", [quality.exact_duplicate_rows, recovery.line_recovery, revisions.revision_impact])
def test_rows_are_grouped_without_labels(spark, report):
    assert not _grouped_by_label(report(records_df(spark, RECORDS)))
