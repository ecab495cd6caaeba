"""The upload catalog: every uploaded file, its reader, its status and its cells.

``UploadCatalog`` ties the three readers together.  Its ``cells`` relation is the
union of the CSV, JSON and workbook cell tables and is the input of every
profile, type label, statistic and chart job.  It is materialised once per
catalog object because every downstream job reads it several times.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.functions.materialize import materialize
from tablescope.sources.csv_files import CELL_COLUMNS, CsvUploads
from tablescope.sources.json_files import JsonUploads
from tablescope.sources.tables import read_table, upload_readers
from tablescope.sources.workbooks import WorkbookUploads


class UploadCatalog:
    """Uploaded files from the four stored tables.

    Build it from DataFrames, or with ``UploadCatalog.load(spark, folder)`` from
    ``<folder>/{uploads,csv_lines,json_uploads,sheet_cells}.parquet``.
    """

    def __init__(self, uploads: DataFrame, csv_lines: DataFrame, json_uploads: DataFrame, sheet_cells: DataFrame):
        self.uploads = uploads
        self.csv_lines = csv_lines
        self.json_uploads = json_uploads
        self.sheet_cells = sheet_cells

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "UploadCatalog":
        return cls(
            read_table(spark, folder, "uploads"),
            read_table(spark, folder, "csv_lines"),
            read_table(spark, folder, "json_uploads"),
            read_table(spark, folder, "sheet_cells"),
        )

    @cached_property
    def csv(self) -> CsvUploads:
        return CsvUploads(self.uploads, self.csv_lines)

    @cached_property
    def json(self) -> JsonUploads:
        return JsonUploads(self.uploads, self.json_uploads)

    @cached_property
    def workbooks(self) -> WorkbookUploads:
        return WorkbookUploads(self.uploads, self.sheet_cells)

    @cached_property
    def cells(self) -> DataFrame:
        """upload_id, row_index, ordinal, column_name, text, number and nested (see
        ``JsonUploads.marked_cells``) over all readable uploads."""
        return materialize(self.passing_cells)

    @cached_property
    def passing_cells(self) -> DataFrame:
        """The same cells, not stored: for jobs that read them only once."""
        flat = self.csv.cells.select(*CELL_COLUMNS).unionByName(self.workbooks.cells.select(*CELL_COLUMNS))
        return flat.withColumn("nested", F.lit(False)).unionByName(self.json.marked_cells)

    @cached_property
    def readers(self) -> DataFrame:
        """upload_id, file_name, folder, received_at, ext, reader for every upload."""
        return upload_readers(self.uploads)

    @cached_property
    def status(self) -> DataFrame:
        """One row per upload: upload_id, ext, reader, status, n_rows, n_columns.

        status is 'unsupported' (no reader), 'rejected' (unreadable bytes or not a
        JSON array of objects), 'empty' (no data rows) or 'loaded'.
        """
        csv = self.csv.status.select(
            "upload_id", "status", F.col("rows_kept").alias("n_rows"), "n_columns"
        )
        parts = csv.unionByName(self.json.status).unionByName(self.workbooks.status)
        j = self.readers.join(parts, "upload_id", "left")
        loaded = F.col("status") == "loaded"
        status = F.when(F.col("reader").isNull(), F.lit("unsupported")).otherwise(F.coalesce("status", F.lit("empty")))
        return j.select(
            "upload_id",
            "ext",
            "reader",
            status.alias("status"),
            F.when(loaded & F.col("reader").isNotNull(), F.col("n_rows")).otherwise(F.lit(0)).cast("long").alias("n_rows"),
            F.when(loaded & F.col("reader").isNotNull(), F.col("n_columns")).otherwise(F.lit(0)).cast("int").alias("n_columns"),
        )
