"""Small upload tables that tests build."""

import datetime

UPLOAD_SCHEMA = "upload_id long, file_name string, folder string, received_at timestamp_ntz, n_bytes long, title string, uploader string"
LINES_SCHEMA = "upload_id long, line_no long, raw binary, arrived_at timestamp_ntz"


def uploads_df(spark, rows):
    """rows: (upload_id, file_name[, folder])."""
    t = datetime.datetime(2026, 1, 1)
    full = [(r[0], r[1], r[2] if len(r) > 2 else "inbox/", t, None, None, "u") for r in rows]
    return spark.createDataFrame(full, UPLOAD_SCHEMA)


def lines_df(spark, files):
    """files: {upload_id: [bytes line, ...]} in line order; repeated entries are replays."""
    t = datetime.datetime(2026, 1, 2)
    rows = []
    for uid, lines in files.items():
        for no, raw in lines:
            rows.append((uid, no, bytearray(raw), t))
    return spark.createDataFrame(rows, LINES_SCHEMA)
