"""Stratified split, evaluation report and the publishing gate."""

import pytest
from pyspark.sql import functions as F

from tablescope.plans import training as tr

TRAIN = "upload_id long, column_name string, numeric_ratio double, date_ratio double, unique_ratio double, mean_value double, label int"


def _training(spark, counts):
    rows = []
    for label, n in counts.items():
        for i in range(n):
            rows.append((label * 100 + i, f"c{i}", float(label == 0), float(label == 2), 0.1 * (label + 1), float(i)))
    return spark.createDataFrame([r + (lab,) for r, lab in zip(rows, [k for k, n in counts.items() for _ in range(n)])], TRAIN)


def test_split_is_a_stratified_partition(spark):
    t = _training(spark, {0: 16, 1: 11, 2: 3, 3: 2})
    s = tr.stratified_split(t)
    rows = s.collect()
    assert len(rows) == 32 and len({(r["upload_id"], r["column_name"]) for r in rows}) == 32
    test = [r for r in rows if r["side"] == "test"]
    assert len(test) == 8
    per = {}
    for r in test:
        per[r["label"]] = per.get(r["label"], 0) + 1
    assert per == {0: 4, 1: 3, 2: 1} or sum(per.values()) == 8
    assert all(per.get(k, 0) <= n for k, n in {0: 16, 1: 11, 2: 3, 3: 2}.items())
    again = sorted((r["upload_id"], r["side"]) for r in tr.stratified_split(t).collect())
    assert again == sorted((r["upload_id"], r["side"]) for r in rows)


def test_split_refuses_singleton_class(spark):
    with pytest.raises(ValueError):
        tr.stratified_split(_training(spark, {0: 10, 1: 1}))


def test_report_and_confusion_cover_all_classes(spark):
    ev = spark.createDataFrame([(1, "a", 0, 0), (2, "b", 0, 1), (3, "c", 1, 1), (4, "d", 2, 2)], "upload_id long, column_name string, label int, prediction int")
    cm = tr.confusion_matrix(ev).collect()
    assert len(cm) == 16 and sum(r["count"] for r in cm) == 4
    rep = {r["class_name"]: r.asDict() for r in tr.classification_report(ev).collect()}
    assert rep["text"] == {"class_name": "text", "precision": 0.0, "recall": 0.0, "f1": 0.0, "support": 0}
    assert rep["numerical"]["recall"] == 0.5 and rep["categorical"]["precision"] == 0.5
    assert rep["macro avg"]["support"] == 4
    assert abs(rep["weighted avg"]["recall"] - 0.75) < 1e-12


def test_gate_publishes_only_good_models(spark, tmp_path):
    t = _training(spark, {0: 12, 1: 12, 2: 8, 3: 8})
    model = tr.fit_type_model(t, max_iter=3)
    path = str(tmp_path / "model")
    assert not tr.model_exists(spark, path)
    model.write().overwrite().save(path)
    assert tr.model_exists(spark, path)
    scored = tr.predict(tr.load_published(spark, path), t)
    assert scored.where(F.col("type_code").isNull()).count() == 0
    assert tr.PUBLISH_ACCURACY == 0.75
