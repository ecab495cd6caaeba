"""Column features and statistics on hand-built single columns."""

import math

import pytest

from tablescope.plans.analysis import TableProfile

CELLS = "upload_id long, row_index long, ordinal int, column_name string, text string, number double"


def _cells(spark, values):
    """values: list of (text, number) for one column named c of upload 1."""
    rows = [(1, i, 0, "c", t, n) for i, (t, n) in enumerate(values)]
    return spark.createDataFrame(rows, CELLS)


def _text(vals):
    out = []
    for v in vals:
        if v is None:
            out.append((None, None))
        else:
            t = v.strip()
            try:
                n = float(t) if t and t.lower() not in ("nan", "inf", "-inf", "infinity") else None
            except ValueError:
                n = None
            out.append((v, n))
    return out


CASES = [
    # values, (numeric_ratio, date_ratio, unique_ratio, mean), kind
    ([None, None], (0, 0, 0, 0), "empty"),
    (["7"], (1, 0, 1, 7), "numerical"),
    (["1", "2", "3", "4", None], (1, 0, 1, 2.5), "numerical"),
    (["a", "b", "b", "10"], (0.25, 0, 0.75, 10), "numerical"),
    (["1", "", "3", ""], (0.5, 0, 0.75, 2), "numerical"),
    (["2024-03-01 10:00", "99-99-99", "1/2/2024", "on 2024-03-01"], (0, 0.5, 1, 0), "categorical"),
    (["f", "f", "e", "d", "c", "b", "a"], (0, 0, 6 / 7, 0), "categorical"),
]


@pytest.mark.parametrize("values,features,kind", CASES)
def test_features_and_kind(spark, values, features, kind):
    p = TableProfile(_cells(spark, _text(values)))
    f = p.features.first()
    got = (f["numeric_ratio"], f["date_ratio"], f["unique_ratio"], f["mean_value"])
    assert all(math.isclose(a, b, abs_tol=1e-9) for a, b in zip(got, features))
    k = p.kinds.first()
    assert k["kind"] == kind
    assert (k["message"] == "Column is empty or all NA") == (kind == "empty")


def test_exponent_and_sign_texts_are_numbers_but_not_plain(spark):
    # As uploaded text: '1e3', '+5', '.5' parse as numbers, so they print plainly.
    p = TableProfile(_cells(spark, [("1e3", 1000.0), ("+5", 5.0), (".5", 0.5)]))
    f = p.features.first()
    assert f["numeric_ratio"] == 1.0
    s = p.numeric_summary.first()
    assert s["median"] == 5.0 and math.isclose(s["mean"], 335.1666666666667)


def test_large_doubles_print_with_exponent(spark):
    p = TableProfile(_cells(spark, [("1e7", 1e7), ("3e7", 3e7), ("1e16", 1e16), ("1e-5", 1e-5)]))
    assert p.features.first()["numeric_ratio"] == 0.5


def test_numeric_summary(spark):
    p = TableProfile(_cells(spark, _text(["1", "2", "3", "4", None])))
    s = p.numeric_summary.first()
    assert (s["n_values"], s["mean"], s["median"], s["min"], s["max"]) == (4, 2.5, 2.5, 1.0, 4.0)
    assert math.isclose(s["std"], 1.2909944487358056)
    one = TableProfile(_cells(spark, _text(["7"]))).numeric_summary.first()
    assert one["std"] is None


def test_equal_numbers_are_one_value(spark):
    p = TableProfile(_cells(spark, [("1", 1.0), ("1.0", 1.0), ("01", 1.0), ("x", None), ("x ", None)]))
    assert p.features.first()["n_distinct"] == 3


def test_top_values_ties_by_text(spark):
    p = TableProfile(_cells(spark, _text(["f", "f", "e", "d", "c", "b", "a"])))
    top = [(r["rank"], r["value"], r["count"]) for r in p.top_values.orderBy("rank").collect()]
    assert top == [(1, "f", 2), (2, "a", 1), (3, "b", 1), (4, "c", 1), (5, "d", 1)]
    assert p.categorical_summary.first()["unique_values"] == 6


def test_storage_types(spark):
    rows = [
        (1, 0, 0, "n", "1", 1.0), (1, 1, 0, "n", "2.5", 2.5),
        (1, 0, 1, "b", "True", 1.0), (1, 1, 1, "b", "False", 0.0),
        (1, 0, 2, "s", "1", 1.0), (1, 1, 2, "s", "", None),
        (1, 0, 3, "e", None, None), (1, 1, 3, "e", None, None),
    ]
    p = TableProfile(spark.createDataFrame(rows, CELLS))
    st = {r["column_name"]: r["storage_type"] for r in p.storage.collect()}
    assert st == {"n": "numeric", "b": "boolean", "s": "string", "e": "empty"}


def test_category_counts_merge_null_with_unknown(spark):
    from tablescope.operators.profile import category_counts

    cells = _cells(spark, [(None, None), ("Unknown", None), ("", None), ("a b", None)])
    cols = cells.select("upload_id", "column_name").distinct()
    got = sorted((r["category"], r["value"], r["first_seen"]) for r in category_counts(cells, cols).collect())
    assert got == [("", 1.0, 2), ("Unknown", 2.0, 0), ("a b", 1.0, 3)]


def test_format_summary(spark):
    rows = [(1, i, 0, "n", str(v), float(v)) for i, v in enumerate([1, 2, 3, 4])]
    rows += [(1, i, 1, "c", t, None) for i, t in enumerate(["x", "x", "y", "z", "w"])]
    rows += [(1, i, 2, "e", None, None) for i in range(4)]
    p = TableProfile(spark.createDataFrame(rows, CELLS))
    got = {r["column_name"]: r.asDict() for r in p.format_summary.collect()}
    assert set(got) == {"n", "c"}
    assert got["n"]["mean_text"] == "2.50" and got["n"]["std_text"] == "1.29" and got["n"]["top"] is None
    assert got["c"]["top"] == "x (2), w (1), y (1), ..." and got["c"]["mean_text"] is None


def test_exact_median_against_sorting(spark):
    import random

    from tablescope.operators.profile import frequencies, numeric_summary

    rnd = random.Random(3)
    rows = []
    truth = {}
    for col, n in (("a", 1), ("b", 2), ("c", 7), ("d", 1000), ("e", 2501)):
        vals = [float(rnd.randint(0, 400)) if col != "e" else rnd.random() for _ in range(n)]
        rows += [(1, i, 0, col, str(v), v) for i, v in enumerate(vals)]
        s = sorted(vals)
        truth[col] = (s[(n - 1) // 2] + s[n // 2]) / 2
    cells = spark.createDataFrame(rows, CELLS)
    got = {r["column_name"]: r["median"] for r in numeric_summary(frequencies(cells), buckets=10).collect()}
    assert got == truth
