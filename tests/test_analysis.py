"""Chart data, types from several sources, corpus scan and the publishing gate on made-up tables."""

import pytest
from pyspark.sql import functions as F

from tablescope.operators import charts
from tablescope.plans import training as tr
from tablescope.plans.analysis import TableProfile
from upload_rows import lines_df, uploads_df

CELLS = "upload_id long, row_index long, ordinal int, column_name string, text string, number double"


def table(upload, columns):
    rows = []
    for o, (name, values) in enumerate(columns.items()):
        rows += [(upload, i, o, name, None if v is None else str(v), v if isinstance(v, float) else None) for i, v in enumerate(values)]
    return rows


@pytest.fixture(scope="module")
def profile(spark):
    rows = table(1, {"kind": ["a", "b", None], "score": [1.0, None, 3.0], "day": ["2026-01-01", "x", None], "notes": ["one", "two", "three"]})
    rows += table(2, {"kind": ["a", "a"], "score": [5.0, 5.0]}) + table(3, {"score": [1.0, 2.0]})
    types = {"kind": "categorical", "score": "numerical", "day": "date", "notes": "text"}
    cells = spark.createDataFrame(rows, CELLS)
    labels = [(u, c, types[c]) for u, c in {(r[0], r[3]) for r in rows}]
    return TableProfile(cells, types=spark.createDataFrame(labels, "upload_id long, column_name string, semantic_type string"))


def test_suggestions_and_axes_follow_the_table(profile):
    found = {(r["upload_id"], r["column_name"]): r["charts"] for r in charts.suggested_charts(profile.types).collect()}
    assert found == {
        (1, "kind"): ["pie", "bar"], (1, "score"): ["line"], (1, "day"): [], (1, "notes"): ["word_cloud"],
        (2, "kind"): ["pie", "bar"], (2, "score"): ["bar", "histogram"], (3, "score"): ["histogram"],
    }
    axes = {tuple(r) for r in profile.bindings.collect()}
    assert axes == {
        (1, "kind", "pie", "kind", None), (1, "score", "line", "day", "score"), (1, "notes", "word_cloud", "notes", None),
        (2, "kind", "pie", "kind", None), (2, "score", "bar", "kind", "score"),
    }


def test_series_have_a_point_for_every_row(profile):
    assert {tuple(r) for r in profile.series("line").collect()} == {(1, "score", 0, "2026-01-01", 1.0), (1, "score", 1, "x", 0.0), (1, "score", 2, None, 3.0)}
    assert {tuple(r) for r in profile.series("bar").collect()} == {(2, "score", 0, "a", 5.0), (2, "score", 1, "a", 5.0)}
    drawn = {(r["upload_id"], r["column_name"], r["chart"], r["label"]): r["value"] for r in profile.dashboard.where("chart = 'pie'").collect()}
    assert drawn == {(1, "kind", "pie", "a"): 1.0, (1, "kind", "pie", "b"): 1.0, (1, "kind", "pie", "Unknown"): 1.0, (2, "kind", "pie", "a"): 2.0}


def test_given_types_come_before_the_rules(profile):
    rules = profile.weak_labels
    found = {(r["upload_id"], r["column_name"]): (r["type_source"], r["semantic_type"], r["type_code"]) for r in tr.type_columns(profile.features, rules, None, {"notes": "categorical", "Score": "date"}).collect()}
    assert found[1, "notes"] == ("given", "categorical", 1)
    assert found[1, "day"][:2] == ("rules", "text") and found[2, "score"][0] == "rules"
    with pytest.raises(ValueError):
        tr.type_columns(profile.features, rules, None, {"notes": "prose"})


def test_corpus_takes_files_directly_in_its_folder(spark):
    uploads = uploads_df(spark, [(1, "a.csv", "corpus/"), (2, "b.CSV", "corpus/"), (3, "c.csv", "corpus/old/"), (4, "d.json", "corpus/"), (5, "e.csv", "corpus/"), (6, "f.csv", "inbox/")])
    files = {1: [b"name,height", b"x,1", b"NA,2"], 2: [b"caf\xe9,b", b"1,2"], 3: [b"a", b"1"], 5: [b"only,header"], 6: [b"a", b"1"]}
    lines = lines_df(spark, {k: list(enumerate(v)) for k, v in files.items()})
    sheets = spark.createDataFrame([], "upload_id long, sheet_no int, row_no int, col_no int, kind string, value string")
    corpus = tr.Corpus(uploads, lines, sheets)
    assert {(r["upload_id"], r["status"], r["n_columns"]) for r in corpus.scan.collect()} == {(1, "processed", 2), (2, "processed", 2), (4, "skipped", 0), (5, "empty", 0)}
    examples = {(r["upload_id"], r["column_name"]): r for r in corpus.training_set.collect()}
    assert set(examples) == {(1, "name"), (1, "height"), (2, "café"), (2, "b")}
    assert examples[1, "name"]["label"] == 3 and examples[1, "name"]["unique_ratio"] == 1.0  # NA is missing here
    assert examples[1, "height"]["label"] == 0 and examples[1, "height"]["mean_value"] == 1.5


class Run(tr.TrainingRun):
    """A training run whose examples and predictions are given."""

    def __init__(self, spark, path, evaluated, model):
        self.spark, self.model_path = spark, path
        self.evaluated, self.model = evaluated, model
        self.split = evaluated.withColumn("side", F.lit("test"))


def test_only_accurate_models_are_published(spark, tmp_path):
    features = [(i, f"c{i}", float(i % 2), 0.0, 0.5, float(i), i % 2) for i in range(12)]
    training = spark.createDataFrame(features, "upload_id long, column_name string, numeric_ratio double, date_ratio double, unique_ratio double, mean_value double, label int")
    model = tr.fit_type_model(training, max_iter=1)
    path = str(tmp_path / "model")

    def run(n_right):
        rows = [(i, "c", 1, 1 if i < n_right else 0) for i in range(4)]
        return Run(spark, path, spark.createDataFrame(rows, "upload_id long, column_name string, label int, prediction int"), model)

    poor = run(2)
    assert poor.accuracy.first()["accuracy"] == 0.5 and not poor.published and tr.load_published(spark, path) is None
    good = run(3)  # three of four is just enough
    assert good.published and tr.load_published(spark, path) is not None
    assert not run(2).published and tr.load_published(spark, path) is not None


def test_large_labels_split_by_the_hash_order(spark):
    import hashlib

    rows = [(i, f"c{i % 7}", int(i % 10 == 0)) for i in range(9000)]
    split = {(r["upload_id"], r["column_name"]): r["side"] for r in tr.stratified_split(spark.createDataFrame(rows, "upload_id long, column_name string, label int")).collect()}
    for label, quota in ((0, 2025), (1, 225)):
        own = sorted((hashlib.md5(f"42|{u}|{c}".encode()).hexdigest(), (u, c)) for u, c, k in rows if k == label)
        assert [split[key] for _, key in own] == ["test"] * quota + ["train"] * (len(own) - quota)
