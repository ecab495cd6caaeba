"""Weak label rules, in rule order."""

from tablescope.plans.analysis import TableProfile

CELLS = "upload_id long, row_index long, ordinal int, column_name string, text string, number double"


def _label(spark, name, values):
    rows = [(1, i, 0, name, t, n) for i, (t, n) in enumerate(values)]
    return TableProfile(spark.createDataFrame(rows, CELLS)).weak_labels.first()["semantic_type"]


def _nums(k, n):
    return [(str(i % k), float(i % k)) for i in range(n)]


def test_numeric_cardinality_rule(spark):
    assert _label(spark, "x", _nums(10, 10)) == "numerical"
    assert _label(spark, "x", _nums(11, 11)) == "categorical"
    assert _label(spark, "x", _nums(19, 20)) == "numerical"


def test_string_cardinality_rule(spark):
    assert _label(spark, "x", [("a", None), ("b", None), ("a", None), ("b", None)]) == "text"
    assert _label(spark, "x", [("a", None), ("b", None), ("a", None), ("b", None), ("a", None)]) == "categorical"


def test_name_rules_first_match_wins(spark):
    vals = [("a", None), ("b", None)]
    assert _label(spark, "candidate_id", vals) == "date"
    assert _label(spark, "valid_name", vals) == "categorical"
    assert _label(spark, "type_name", vals) == "text"
    assert _label(spark, "sepal_width", _nums(3, 30)) == "categorical"


def test_empty_and_boolean_columns(spark):
    assert _label(spark, "x", [(None, None), (None, None)]) == "unknown"
    assert _label(spark, "created_date", [(None, None)]) == "date"
    assert _label(spark, "flag", [("True", 1.0), ("False", 0.0)]) == "text"
