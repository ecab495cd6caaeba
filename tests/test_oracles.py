"""Queries against SQL that states their result, run by DuckDB over the same tables."""

import math
import os

import duckdb

from tablescope.plans import typed_jobs


def test_coerced_amount_matches_sql(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW tickets AS SELECT * FROM read_parquet('{folder}/tickets.parquet')")
    want = {r[0]: r[1] for r in con.execute(typed_jobs.COERCED_AMOUNT_SQL).fetchall()}
    got = {r["ticket_id"]: r["amount"] for r in typed_jobs.coerce_numeric(spark, folder).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert (v is None and got[k] is None) or (got[k] is not None and math.isclose(v, got[k]))


def test_coerced_amount_cases(spark):
    rows = [(i, t) for i, t in enumerate(["1e3", "+5", ".5", "007", "", "NaN", "0x1F", "1,234.50", "12 kg", "∞", " 7 ", None])]
    df = spark.createDataFrame(rows, "ticket_id long, amount_text string")
    from pyspark.sql import functions as F

    from tablescope.functions.text import parse_number, trim_ws

    got = [r[0] for r in df.orderBy("ticket_id").select(parse_number(trim_ws(F.col("amount_text")))).collect()]
    assert got == [1000.0, 5.0, 0.5, 7.0, None, None, None, None, None, None, 7.0, None]
