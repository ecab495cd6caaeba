"""Histograms, word counts and typed catalogs against brute force on made-up columns."""

import datetime as dt
import math

import pytest
import regex
from tablescope.plans import typed_jobs
from tablescope.plans.analysis import TableProfile

CELLS = "upload_id long, row_index long, ordinal int, column_name string, text string, number double"


def test_durations_are_dates_and_texts_compare_exactly(spark):
    start = dt.datetime(2026, 1, 1)
    rows = [(i, i % 2, start + dt.timedelta(minutes=i * i), ["7", "007", "7.0", None][i % 4]) for i in range(12)]
    log = spark.createDataFrame(rows + rows[:1], "action_id long, session_id long, acted_at timestamp_ntz, note string")
    waits = typed_jobs.with_waits(log)
    assert waits.count() == 12
    found = {r["column_name"]: r for r in typed_jobs.profile_typed({"log": waits, "empty": log.limit(0)}).where("table_name = 'log'").collect()}
    assert found["wait"]["semantic_type"] == "date" and found["wait"]["n_non_null"] == 10 and found["wait"]["ordinal"] == 4
    assert found["wait"]["unique_ratio"] == 1.0  # minutes 4, 8, 12, ... in one session and 8, 16, ... apart in the other
    assert found["note"]["unique_ratio"] == pytest.approx(3 / 9) and found["note"]["kind"] == "numerical" and found["note"]["median"] == 7.0
    assert found["note"]["charts"] == ["pie", "bar"] and found["wait"]["charts"] == []


@pytest.fixture(scope="module")
def stations(spark):
    """Made-up readings: dates of several forms, two categories, outliers, blanks and texts among numbers."""
    days = ["2026-03-01 10:00", "2026/3/1", "03/04/2026", "2026-02-30", "2026-03-011", None, "2026-12-9x"]
    rows = []
    for i in range(140):
        temp = {5: "", 6: "oops", 7: "1000", 8: "-500", 9: None, 10: "NaN"}.get(i, str(i % 11))
        value = float(temp) if temp not in ("", "oops", None, "NaN") else None
        own = [("taken", days[i % 7], None), ("temp", temp, value), ("site", None if i % 10 == 0 else f"s{i % 4}", None), ("group", f"g{i % 4 // 2}", None), ("same", "x", None), ("code", f"c{i}", None)]
        rows += [(1, i, o, *c) for o, c in enumerate(own)]
    rows += [(2, 0, 0, "a_code", "x", None), (2, 0, 1, "b_code", None, None), (2, 1, 0, "a_code", None, None), (2, 1, 1, "b_code", "x", None)]
    return rows, TableProfile(spark.createDataFrame(rows, CELLS))
