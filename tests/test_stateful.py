"""Incremental, restarted and streamed jobs end equal to one whole batch run;
exports read back as the rows they wrote."""

import datetime
import json
import os

import pytest
from pyspark.sql import functions as F

from tablescope.plans import catalog_jobs as cj
from tablescope.plans import ingest, model_jobs
from tablescope.sources.tables import replace_uploads, stored_rows
from upload_rows import LINES_SCHEMA, uploads_df


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def _rows(df, cols):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.select(*cols).collect())


def test_restarted_import_equals_whole_import(spark, folder, tmp_path):
    whole = ingest.ingest_csv_uploads(spark, folder, str(tmp_path / "whole"))
    inc = ingest.incremental_ingest_restart(spark, folder, str(tmp_path / "inc"), n_batches=3)
    cols = ["upload_id", "status", "rows_kept", "rows_dropped", "n_columns", "replayed_lines"]
    assert _rows(inc, cols) == _rows(whole, cols)
    cells_whole = stored_rows(spark, str(tmp_path / "whole/cells"))
    cells_inc = stored_rows(spark, str(tmp_path / "inc/import/cells"))
    cc = ["upload_id", "row_index", "ordinal", "column_name", "text", "number"]
    assert _rows(cells_inc, cc) == _rows(cells_whole, cc)


def test_late_invalid_byte_clears_an_upload(spark, tmp_path):
    """A file that becomes unreadable loses its rows, and a stopped batch is not read beside its successor."""
    uploads = uploads_df(spark, [(1, "a.csv"), (2, "b.csv"), (3, "no_lines.csv")])
    first, late = datetime.datetime(2026, 1, 2), datetime.datetime(2026, 1, 3)
    lines = spark.createDataFrame(
        [(1, 0, b"x,y", first), (1, 1, b"1,2", first), (1, 2, b"3", first), (1, 3, b"\xff,4", late), (2, 0, b"z", first), (2, 1, b"5", late)],
        LINES_SCHEMA,
    )
    state = str(tmp_path / "s")
    job = ingest.IncrementalCsvImport(spark, uploads, lines, state)
    job.run(first + datetime.timedelta(hours=1), stop_before_commit=True)
    job.run(first)
    assert {r["upload_id"] for r in stored_rows(spark, f"{state}/import/cells").collect()} == {1}
    job.run(late)
    status = {r["upload_id"]: (r["status"], r["replayed_lines"]) for r in job.status().collect()}
    assert status == {1: ("rejected", 0), 2: ("loaded", 0), 3: ("empty", 0)}
    assert {r["upload_id"] for r in stored_rows(spark, f"{state}/import/cells").collect()} == {2}
    assert stored_rows(spark, f"{state}/import/quarantine").count() == 0


def test_incremental_profile_equals_full_profile(spark, folder, tmp_path):
    inc = ingest.incremental_catalog_profile(spark, folder, str(tmp_path / "p"), n_batches=3)
    full = cj.column_features(spark, folder)
    cols = ingest.PROFILE_COLUMNS
    assert _rows(inc, cols) == _rows(full, cols)


def test_upsert_equals_full_computation(spark, folder, tmp_path):
    got = ingest.upsert_column_profiles(spark, folder, str(tmp_path / "u"))
    cols = ["upload_id", "column_name", "n_non_null", "unique_ratio"]
    assert _rows(got, cols) == _rows(cj.column_features(spark, folder), cols)


def test_files_number_with_runs_and_not_with_uploads(spark, tmp_path):
    path = str(tmp_path / "t")
    rows = spark.range(40).select(F.col("id").alias("upload_id"), F.lit("first").alias("v")).coalesce(1)
    replace_uploads(rows, rows, path)
    replace_uploads(rows.where("upload_id = 3").withColumn("v", F.lit("second")), rows.where("upload_id < 5"), path)
    assert len(list((tmp_path / "t").rglob("*.parquet"))) < 20
    stored = {r["upload_id"]: r["v"] for r in stored_rows(spark, path).collect()}
    assert stored == {3: "second"} | {i: "first" for i in range(5, 40)}


@pytest.fixture
def no_stored_cells(monkeypatch):
    """Fails a job that stores the cell table of a catalog."""

    def refuse(df):
        raise AssertionError("cells that are read once were stored")

    monkeypatch.setattr("tablescope.sources.catalog.materialize", refuse)


def test_incremental_profile_does_not_store_the_cells(spark, folder, tmp_path, no_stored_cells):
    assert ingest.incremental_catalog_profile(spark, folder, str(tmp_path / "p"), n_batches=1).count() > 0


def test_profile_upserts_do_not_store_the_cells(spark, folder, tmp_path, no_stored_cells):
    assert ingest.upsert_column_profiles(spark, folder, str(tmp_path / "u"), n_batches=1).count() > 0


def test_predictions_do_not_store_the_cells(spark, folder, monkeypatch, no_stored_cells):
    monkeypatch.setattr(model_jobs.tr, "load_published", lambda *_: "model")
    monkeypatch.setattr(model_jobs.tr, "predict", lambda _, f: f.withColumns({"type_code": F.lit(3), "semantic_type": F.lit("text")}))
    assert model_jobs.predict_types(spark, folder).count() > 0
