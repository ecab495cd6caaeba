"""Workbook uploads from stored sheet cells."""

from upload_rows import uploads_df

from tablescope.sources.workbooks import WorkbookUploads

SCHEMA = "upload_id long, sheet_no int, row_no int, col_no int, kind string, value string"


def test_first_sheet_to_cells(spark):
    uploads = uploads_df(spark, [(1, "a.xlsx"), (2, "b.xls"), (3, "c.xlsx")])
    cells = spark.createDataFrame(
        [
            (1, 0, 0, 0, "s", " when "),
            (1, 0, 0, 1, "s", "n"),
            (1, 0, 0, 2, "s", "when"),
            (1, 0, 1, 0, "d", "45352.416666666664"),
            (1, 0, 1, 1, "n", "17.0"),
            (1, 0, 1, 2, "b", "1"),
            (1, 0, 1, 5, "s", "right of header"),
            (1, 0, 3, 1, "s", "  "),
            (1, 0, 3, 2, "e", "#N/A"),
            (1, 1, 0, 0, "s", "other sheet"),
            (2, 1, 0, 0, "s", "only second sheet"),
            (3, 0, 0, 0, "s", "header only"),
        ],
        SCHEMA,
    )
    wb = WorkbookUploads(uploads, cells)
    got = sorted(tuple(r) for r in wb.cells.collect())
    assert got == [
        (1, 0, 0, "when", "True", 1.0),
        (1, 0, 1, "n", "17.0", 17.0),
        (1, 1, 0, "when", None, None),
        (1, 1, 1, "n", None, None),
        (1, 2, 0, "when", "#N/A", None),
        (1, 2, 1, "n", None, None),
    ]
    layout = wb.layout.collect()
    assert [(c["ordinal"], c["column_name"], c["source_position"]) for c in layout[0]["columns"]] == [
        (0, "when", 2),
        (1, "n", 1),
    ]


def test_date_serials(spark):
    uploads = uploads_df(spark, [(1, "a.xlsx")])
    cells = spark.createDataFrame(
        [(1, 0, 0, 0, "s", "d"), (1, 0, 1, 0, "d", "45352.416666666664"), (1, 0, 2, 0, "d", "1")], SCHEMA
    )
    got = sorted((r["row_index"], r["text"]) for r in WorkbookUploads(uploads, cells).cells.collect())
    assert got == [(0, "2024-03-01T10:00:00"), (1, "1899-12-31T00:00:00")]
