"""Typed tables: text forms, labels and profile."""

import datetime
import decimal
from tablescope.plans import typed_jobs
from tablescope.plans.typed_jobs import TypedTable

SCHEMA = (
    "id long, when_at timestamp_ntz, price double, total decimal(12,2), ok boolean, tags array<string>, "
    "contact struct<email:string,phone:string>, note string"
)


def _table(spark):
    t = datetime.datetime(2026, 1, 2, 3, 4, 5)
    rows = [
        (1, t, 1e7, decimal.Decimal("5.00"), True, ["a", "b"], ("e@x.invalid", None), " 12 "),
        (2, t.replace(microsecond=120), float("nan"), None, False, [], None, "n/a"),
        (3, None, 0.1, decimal.Decimal("1234.50"), None, None, (None, None), None),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_labels_use_stored_types(spark):
    wl = {r["column_name"]: r["semantic_type"] for r in TypedTable(_table(spark), "id", "t").weak_labels.collect()}
    assert wl["id"] == "categorical"
    assert wl["when_at"] == "date"
    assert wl["price"] == "numerical"
    assert wl["ok"] == "text"
    assert wl["note"] == "text"


def test_analyze_any_dataframe(spark):
    from tablescope.plans.analysis import analyze_dataframe

    # Made-up order lines for the test.
    rows = [(i, f"2024-01-{1 + i % 28:02d}", float(i % 7), float((i % 7) * 2 + 1), "abc"[i % 3]) for i in range(40)]
    df = spark.createDataFrame(rows, "k long, order_date string, qty double, total double, grp string")
    rep = {r["column_name"]: r.asDict() for r in analyze_dataframe(df, "k").report.collect()}
    assert set(rep) == {"order_date", "qty", "total", "grp"}
    assert rep["order_date"]["semantic_type"] == "date"
    assert rep["qty"]["suggestions"] == ["line"]
    corr = {c["column_b"]: c["r"] for c in rep["qty"]["correlations"]}
    assert abs(corr["total"] - 1.0) < 1e-12


def test_features_of_typed_tables_are_computed_once(spark, monkeypatch):
    stored, materialize = [], typed_jobs.materialize
    monkeypatch.setattr(typed_jobs, "materialize", lambda df: stored.append(set(df.columns)) or materialize(df))
    assert typed_jobs.profile_typed({"t": _table(spark)}).count() == 8
    assert any({"unique_ratio", "n_distinct"} <= columns for columns in stored)
