"""Import jobs: whole, incremental and restartable ingestion of CSV uploads, and
incremental maintenance of the column profile table.

Outputs are tables in a folder the caller names (shared storage on a cluster):

* ``cells``: the parsed cell table.  Each run writes a version with the uploads it
  touched, which takes the place of what older versions hold of them, so rerunning a
  batch is idempotent.
* ``quarantine``: dropped records (wrong field count) with their first line.
* ``status``: one row per upload, replaced per upload the same way.
* ``lines``: (incremental runs) every line received so far, appended per batch.
* ``progress``: the arrival cut-off of every committed batch.  A batch commits
  last, after its outputs are written; a run that stops earlier is simply redone
  from the previous cut-off, which replaces the same uploads.
"""

from __future__ import annotations

import datetime as _dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.functions.materialize import materialize
from tablescope.operators import profile
from tablescope.plans.analysis import TableProfile
from tablescope.sources.catalog import UploadCatalog
from tablescope.sources.csv_files import CsvUploads
from tablescope.sources.tables import read_or_empty, read_table, replace_uploads, stored_rows, uploads_with_reader

STATUS_COLUMNS = ["upload_id", "status", "rows_kept", "rows_dropped", "n_columns", "replayed_lines"]


def write_csv_import(parse: CsvUploads, touched: DataFrame, out: str) -> None:
    """Replace the cells, quarantine and status of the touched uploads under ``out``."""
    replace_uploads(parse.cells, touched, f"{out}/cells")
    replace_uploads(parse.dropped, touched, f"{out}/quarantine")
    replace_uploads(parse.status.select(*STATUS_COLUMNS), touched, f"{out}/status")


def ingest_csv_uploads(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Whole import of every CSV upload; returns the status rows read back from ``out``."""
    uploads = read_table(spark, folder, "uploads")
    parse = CsvUploads(uploads, read_table(spark, folder, "csv_lines"))
    write_csv_import(parse, uploads_with_reader(uploads, "csv"), out)
    return stored_rows(spark, f"{out}/status").select(*STATUS_COLUMNS)


def arrival_cutoffs(csv_lines: DataFrame, n_batches: int) -> list[_dt.datetime]:
    """Batch boundaries: n equal slices of the arrival period (two values collected)."""
    lo, hi = csv_lines.agg(F.min("arrived_at"), F.max("arrived_at")).first()
    if lo is None:
        return []
    step = (hi - lo) / n_batches
    return [lo + step * (i + 1) for i in range(n_batches - 1)] + [hi]


class IncrementalCsvImport:
    """Restartable import of CSV uploads in arrival order.

    Each ``run(until)`` takes the lines that arrived after the last committed
    cut-off and up to ``until``, appends them to the line store, re-parses every
    upload that received lines (its whole stored file, so late lines and the
    growing feed are included) and overwrites that upload's cells and status.
    """

    PROGRESS = "cutoff timestamp_ntz, batch string"
    STATUS = "upload_id long, status string, rows_kept long, rows_dropped long, n_columns int, replayed_lines long"
    LINES = "upload_id long, line_no long, raw binary, arrived_at timestamp_ntz, batch string"

    def __init__(self, spark: SparkSession, uploads: DataFrame, csv_lines: DataFrame, state: str):
        self.spark = spark
        self.uploads = uploads
        self.csv_lines = csv_lines
        self.state = state

    def committed_cutoff(self):
        prog = read_or_empty(self.spark, f"{self.state}/progress", self.PROGRESS)
        return prog.agg(F.max("cutoff")).first()[0]

    def run(self, until, *, stop_before_commit: bool = False) -> None:
        last = self.committed_cutoff()
        batch = self.csv_lines.where(F.col("arrived_at") <= F.lit(until))
        if last is not None:
            batch = batch.where(F.col("arrived_at") > F.lit(last))
        # The batch is named by its arrival range, so redoing it after a stop
        # overwrites the same folder instead of storing its lines twice.
        batch_id = hashlib.sha1(f"{last}|{until}".encode()).hexdigest()[:16]
        batch.select("upload_id", "line_no", "raw", "arrived_at").write.mode("overwrite").parquet(
            f"{self.state}/lines/batch={batch_id}"
        )
        # Lines of a batch that stopped before its commit arrive again in a later one.
        done = read_or_empty(self.spark, f"{self.state}/progress", self.PROGRESS).select("batch")
        done = done.union(self.spark.createDataFrame([(batch_id,)], "batch string")).distinct()
        stored = self.spark.read.schema(self.LINES).parquet(f"{self.state}/lines")
        touched = stored.where(F.col("batch") == batch_id).select("upload_id").distinct()
        # Every step reads these ids, so they are looked up in the batch once.
        ids = materialize(uploads_with_reader(self.uploads, "csv").join(touched, "upload_id", "left_semi"))
        parse = CsvUploads(self.uploads, stored.join(done, "batch", "left_semi").drop("batch"), upload_ids=ids)
        write_csv_import(parse, ids, f"{self.state}/import")
        if stop_before_commit:
            return
        self.spark.createDataFrame([(until, batch_id)], self.PROGRESS).write.mode("append").parquet(f"{self.state}/progress")

    def status(self) -> DataFrame:
        """Final status rows, with CSV uploads that never received a line as empty."""
        ids = uploads_with_reader(self.uploads, "csv")
        written = stored_rows(self.spark, f"{self.state}/import/status", self.STATUS)
        return ids.join(written, "upload_id", "left").select(
            "upload_id",
            F.coalesce("status", F.lit("empty")).alias("status"),
            F.coalesce("rows_kept", F.lit(0)).cast("long").alias("rows_kept"),
            F.coalesce("rows_dropped", F.lit(0)).cast("long").alias("rows_dropped"),
            F.coalesce("n_columns", F.lit(0)).cast("int").alias("n_columns"),
            F.coalesce("replayed_lines", F.lit(0)).cast("long").alias("replayed_lines"),
        )


def incremental_ingest_restart(spark: SparkSession, folder: str, state: str, n_batches: int = 4) -> DataFrame:
    """Import in arrival batches, stopping once mid-way (outputs written, batch not
    committed) and restarting; returns the final status rows."""
    uploads = read_table(spark, folder, "uploads")
    lines = read_table(spark, folder, "csv_lines")
    job = IncrementalCsvImport(spark, uploads, lines, state)
    cuts = arrival_cutoffs(lines, n_batches)
    for i, cut in enumerate(cuts):
        if i == len(cuts) // 2:
            job.run(cut, stop_before_commit=True)
            job = IncrementalCsvImport(spark, uploads, lines, state)
        job.run(cut)
    return job.status()


PROFILE_COLUMNS = ["upload_id", "column_name", "n_non_null", "numeric_ratio", "date_ratio", "unique_ratio", "mean_value"]


def incremental_catalog_profile(spark: SparkSession, folder: str, state: str, n_batches: int = 4) -> DataFrame:
    """Profile only the uploads touched since the last committed cut-off.

    A CSV upload is touched when lines of it arrive; JSON and workbook uploads
    when they are received.  Touched uploads are re-profiled from all their data
    so far and their rows of the profile table replaced; one run is
    stopped before committing and redone.  Returns the final profile table.
    """
    uploads = read_table(spark, folder, "uploads")
    lines = read_table(spark, folder, "csv_lines")
    bodies = read_table(spark, folder, "json_uploads")
    sheets = read_table(spark, folder, "sheet_cells")
    lo, hi = uploads.agg(F.min("received_at"), F.max("received_at")).first()
    lo2, hi2 = lines.agg(F.min("arrived_at"), F.max("arrived_at")).first()
    lo = min(x for x in (lo, lo2) if x is not None)
    hi = max(x for x in (hi, hi2) if x is not None)
    step = (hi - lo) / n_batches
    cuts = [lo + step * (i + 1) for i in range(n_batches - 1)] + [hi]
    progress_schema = "cutoff timestamp_ntz"

    def committed():
        return read_or_empty(spark, f"{state}/progress", progress_schema).agg(F.max("cutoff")).first()[0]

    def run(until, commit=True):
        last = committed()
        new_lines = lines.where(F.col("arrived_at") <= F.lit(until))
        new_files = uploads.where(F.col("received_at") <= F.lit(until))
        if last is not None:
            new_lines = new_lines.where(F.col("arrived_at") > F.lit(last))
            new_files = new_files.where(F.col("received_at") > F.lit(last))
        touched = materialize(new_lines.select("upload_id").unionByName(new_files.select("upload_id")).distinct())
        seen_lines = lines.where(F.col("arrived_at") <= F.lit(until)).join(touched, "upload_id", "left_semi")
        seen_uploads = uploads.where(F.col("received_at") <= F.lit(until)).join(touched, "upload_id", "left_semi")
        cat = UploadCatalog(seen_uploads, seen_lines, bodies, sheets)
        feats = profile.column_features(profile.frequencies(cat.passing_cells)).select(*PROFILE_COLUMNS)
        replace_uploads(feats, touched, f"{state}/profile")
        if commit:
            spark.createDataFrame([(until,)], progress_schema).write.mode("append").parquet(f"{state}/progress")

    for i, cut in enumerate(cuts):
        if i == len(cuts) // 2:
            run(cut, commit=False)
        run(cut)
    return stored_rows(spark, f"{state}/profile").select(*PROFILE_COLUMNS)


UPSERT_COLUMNS = ["upload_id", "column_name", "semantic_type", "kind", "n_non_null", "unique_ratio"]


def upsert_column_profiles(spark: SparkSession, folder: str, state: str, n_batches: int = 3) -> DataFrame:
    """Merge uploads into a persisted profile table in batches of received_at.

    A batch re-analyses its uploads and replaces every stored row of those
    uploads -- columns that no longer exist disappear -- leaving other uploads
    untouched.  The uploads of the first batch are imported once more at the end,
    which replaces their rows.  Returns the stored table.
    """
    cat_all = UploadCatalog.load(spark, folder)
    uploads = cat_all.uploads
    lo, hi = uploads.agg(F.min("received_at"), F.max("received_at")).first()
    step = (hi - lo) / n_batches
    cuts = [lo + step * (i + 1) for i in range(n_batches - 1)] + [hi]
    path = f"{state}/column_profiles"
    batches = [(prev_c, c) for prev_c, c in zip([None] + cuts[:-1], cuts)] + [(None, cuts[0])]
    for lo_c, hi_c in batches:
        sel = uploads.where(F.col("received_at") <= F.lit(hi_c))
        if lo_c is not None:
            sel = sel.where(F.col("received_at") > F.lit(lo_c))
        cat = UploadCatalog(sel, cat_all.csv_lines, cat_all.json_uploads, cat_all.sheet_cells)
        p = TableProfile(cat.passing_cells)
        # All that is kept follows from the features, so neither cells nor frequencies are stored.
        p.features = materialize(profile.column_features(profile.frequencies(p.cells)))
        rows = (
            p.weak_labels.select("upload_id", "column_name", "semantic_type")
            .join(p.kinds.select("upload_id", "column_name", "kind"), ["upload_id", "column_name"])
            .join(p.features.select("upload_id", "column_name", "n_non_null", "unique_ratio"), ["upload_id", "column_name"])
            .select(*UPSERT_COLUMNS)
        )
        replace_uploads(rows, sel, path)
    return stored_rows(spark, path).select(*UPSERT_COLUMNS)
