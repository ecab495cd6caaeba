"""Pairwise-complete Pearson matrix against a NumPy brute force."""

import math

import numpy as np

from tablescope.plans.analysis import TableProfile

CELLS = "upload_id long, row_index long, ordinal int, column_name string, text string, number double"


def _cells(spark, columns, uid=1):
    rows = []
    for ordinal, (name, vals) in enumerate(columns.items()):
        for i, v in enumerate(vals):
            rows.append((uid, i, ordinal, name, None if v is None else str(v), None if v is None else float(v)))
    return rows


def _brute(a, b):
    pairs = [(x, y) for x, y in zip(a, b) if x is not None and y is not None]
    if len(pairs) < 2:
        return 0.0
    x = np.array([p[0] for p in pairs], float)
    y = np.array([p[1] for p in pairs], float)
    if x.std() == 0 or y.std() == 0:
        return 0.0
    return float(np.corrcoef(x, y)[0, 1])


def _matrix(spark, rows):
    types = spark.createDataFrame(
        [(r[0], r[3], "numerical") for r in rows], "upload_id long, column_name string, semantic_type string"
    ).distinct()
    p = TableProfile(spark.createDataFrame(rows, CELLS), types=types)
    return {(r["upload_id"], r["column_a"], r["column_b"]): r["r"] for r in p.correlations.collect()}


def test_pairwise_complete_and_constant_columns(spark):
    rng = np.random.default_rng(7)
    a = [float(v) for v in rng.normal(size=60)]
    b = [None if i % 3 == 0 else a[i] * 2 + float(rng.normal()) for i in range(60)]
    c = [5.0] * 60
    d = [None if i % 2 else float(rng.normal() * 1e6 + 1e9) for i in range(60)]
    cols = {"a": a, "b": b, "c": c, "d": d}
    rows = _cells(spark, cols) + _cells(spark, {"x": [1, 2, 3, 100], "y": [2, 4, 6, None]}, uid=2)
    got = _matrix(spark, rows)
    for x in cols:
        for y in cols:
            assert math.isclose(got[(1, x, y)], _brute(cols[x], cols[y]), abs_tol=1e-9)
            assert got[(1, x, y)] == got[(1, y, x)]
    assert got[(1, "c", "c")] == 0.0
    assert got[(2, "x", "y")] == 1.0
    assert len(got) == 16 + 4


def test_single_usable_column_gives_nothing(spark):
    rows = _cells(spark, {"a": [1, 2, 3]})
    assert _matrix(spark, rows) == {}


def test_top_correlations_include_self(spark):
    cols = {"a": [1, 2, 3, 4], "b": [2, 4, 6, 9], "c": [4, 3, 2, 1]}
    rows = _cells(spark, cols)
    types = spark.createDataFrame([(1, n, "numerical") for n in cols], "upload_id long, column_name string, semantic_type string")
    p = TableProfile(spark.createDataFrame(rows, CELLS), types=types)
    top = [(r["rank"], r["column_b"]) for r in p.top_correlations.where("column_a = 'a'").orderBy("rank").collect()]
    assert top == [(1, "a"), (2, "c"), (3, "b")]
