"""Workbook uploads (xlsx, xls): the first sheet's stored cells into the long cell table.

``sheet_cells`` already holds one row per stored cell, so the reader is a plain
DataFrame job: the header is row 0 of sheet 0, data rows are 1 .. the sheet's
largest row number (a row without stored cells is a row of nulls), cells right of
the header are ignored, and each cell kind maps to (text, number).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.functions.text import parse_number, trim_ws
from tablescope.sources.csv_files import CELL_COLUMNS, header_layout
from tablescope.sources.tables import uploads_with_reader

# Day serials count from this date (the spreadsheet epoch).
SERIAL_EPOCH = "1899-12-30"


def serial_to_text(value):
    """A day serial (fraction = time of day) as yyyy-MM-ddTHH:mm:ss, rounded to the second."""
    secs = F.round(value.try_cast("double") * F.lit(86400.0)).cast("long")
    days = F.floor(secs / 86400).cast("int")
    sod = secs - days.cast("long") * 86400
    date = F.date_add(F.to_date(F.lit(SERIAL_EPOCH)), days)

    def two(c):
        return F.lpad(c.cast("string"), 2, "0")

    return F.concat(
        F.date_format(date, "yyyy-MM-dd"),
        F.lit("T"),
        two(F.floor(sod / 3600)),
        F.lit(":"),
        two(F.floor((sod % 3600) / 60)),
        F.lit(":"),
        two(sod % 60),
    )


def cell_text_number(kind, value):
    """(text, number) of a stored cell by its kind: s, n, b, d or e."""
    s_text = trim_ws(value)
    s_text = F.when(s_text != "", s_text)
    n_num = value.try_cast("double")
    n_num = F.when(~F.isnan(n_num) & (F.abs(n_num) != F.lit(float("inf"))), n_num)
    b_true = value.isin("1", "1.0", "true", "TRUE", "True")
    text = (
        F.when(kind == "s", s_text)
        .when(kind == "n", value)
        .when(kind == "b", F.when(b_true, F.lit("True")).otherwise(F.lit("False")))
        .when(kind == "d", serial_to_text(value))
        .otherwise(value)
    )
    number = (
        F.when(kind == "s", parse_number(s_text))
        .when(kind == "n", n_num)
        .when(kind == "b", F.when(b_true, F.lit(1.0)).otherwise(F.lit(0.0)))
    )
    return text, number


class WorkbookUploads:
    """The first sheet of every workbook upload (lazily built)."""

    def __init__(self, uploads: DataFrame, sheet_cells: DataFrame, *, upload_ids: DataFrame | None = None):
        ids = upload_ids if upload_ids is not None else uploads_with_reader(uploads, "workbook")
        first = sheet_cells.where(F.col("sheet_no") == 0).join(ids, "upload_id", "left_semi")
        text, number = cell_text_number(F.col("kind"), F.col("value"))
        self.stored = first.select("upload_id", "row_no", "col_no", text.alias("text"), number.alias("number"))

    @cached_property
    def shape(self) -> DataFrame:
        """upload_id, max_row, header_width for sheets with a header and at least one data row."""
        return (
            self.stored.groupBy("upload_id")
            .agg(
                F.max("row_no").alias("max_row"),
                F.max(F.when(F.col("row_no") == 0, F.col("col_no"))).alias("max_header_col"),
            )
            .where((F.col("max_row") >= 1) & F.col("max_header_col").isNotNull())
            .select("upload_id", "max_row", (F.col("max_header_col") + 1).alias("header_width"))
        )

    @cached_property
    def layout(self) -> DataFrame:
        header = self.stored.where(F.col("row_no") == 0).join(self.shape, "upload_id")
        names = header.groupBy("upload_id", "header_width").agg(
            F.map_from_entries(F.collect_list(F.struct("col_no", trim_ws(F.coalesce("text", F.lit("")))))).alias("m")
        )
        arr = F.transform(F.sequence(F.lit(0), F.col("header_width") - 1), lambda i: F.coalesce(F.try_element_at("m", i), F.lit("")))
        return header_layout(names.select("upload_id", arr.alias("names")))

    @cached_property
    def cells(self) -> DataFrame:
        """upload_id, row_index, ordinal, column_name, text, number (row_index = row_no - 1)."""
        cols = self.layout.select("upload_id", F.inline("columns"))
        # A sheet holds at most 1,048,576 rows, so one upload's row numbers are a bounded sequence.
        rows = self.shape.select("upload_id", F.explode(F.sequence(F.lit(1), F.col("max_row"))).alias("row_no"))
        grid = rows.join(cols, "upload_id")
        data = self.stored.where(F.col("row_no") >= 1).withColumnRenamed("col_no", "source_position")
        return grid.join(data, ["upload_id", "row_no", "source_position"], "left").select(
            "upload_id",
            (F.col("row_no") - 1).cast("long").alias("row_index"),
            "ordinal",
            "column_name",
            "text",
            "number",
        ).select(*CELL_COLUMNS)

    @cached_property
    def status(self) -> DataFrame:
        """upload_id, status ('empty' or 'loaded'), n_rows, n_columns for every workbook upload with cells."""
        shape = self.shape.join(self.layout.select("upload_id", "n_columns"), "upload_id")
        return shape.select(
            "upload_id", F.lit("loaded").alias("status"), F.col("max_row").cast("long").alias("n_rows"), "n_columns"
        )


def read_workbooks(uploads: DataFrame, sheet_cells: DataFrame) -> DataFrame:
    return WorkbookUploads(uploads, sheet_cells).cells
