"""JSON uploads: acceptance rules, key order and value forms."""

import datetime
import json

from pyspark.sql import functions as F
from upload_rows import uploads_df

from tablescope.sources.json_files import JsonUploads, cell_of, parse_body


def test_parse_body_rejects_whole_files():
    assert parse_body('{"z": 1}')[0] is False
    assert parse_body('[{"z": 1}, 2]')[0] is False
    assert parse_body('[{"z": 1}, null]')[0] is False
    assert parse_body("[{")[0] is False
    assert parse_body("")[0] is False
    assert parse_body("[NaN]")[0] is False
    assert parse_body("  [ ]  ") == (True, [])


def test_value_forms():
    ok, objs = parse_body('[{"n": 1.50, "s": "  12 ", "b": true, "f": false, "a": [1, {"x": null}], "z": null, "t": "x"}]')
    assert ok
    o = objs[0]
    assert cell_of(o["n"]) == ("1.50", 1.5)
    assert cell_of(o["s"]) == ("12", 12.0)
    assert cell_of(o["b"]) == ("True", 1.0)
    assert cell_of(o["f"]) == ("False", 0.0)
    assert cell_of(o["a"]) == ('[1,{"x":null}]', None)
    assert cell_of(o["z"]) == (None, None)
    assert cell_of(o["t"]) == ("x", None)


def test_cells_and_columns(spark):
    uploads = uploads_df(spark, [(1, "a.json"), (2, "b.JSON"), (3, "c.json"), (4, "d.txt")])
    bodies = spark.createDataFrame(
        [
            (1, '[{"b": 1, "a": "x"}, {"a": "y", "c ": null, "a": "last"}]'),
            (2, '{"lone": 1}'),
            (3, "[]"),
            (4, '[{"q": 1}]'),
        ],
        "upload_id long, body string",
    )
    j = JsonUploads(uploads, bodies)
    cols = sorted(tuple(r) for r in j.columns.collect())
    assert cols == [(1, 0, "b", 1, 2), (1, 1, "a", 2, 2), (1, 2, "c ", 1, 2)]
    cells = sorted(tuple(r) for r in j.cells.collect())
    assert cells == [
        (1, 0, 0, "b", "1", 1.0),
        (1, 0, 1, "a", "x", None),
        (1, 0, 2, "c ", None, None),
        (1, 1, 0, "b", None, None),
        (1, 1, 1, "a", "last", None),
        (1, 1, 2, "c ", None, None),
    ]
    st = {r["upload_id"]: r["status"] for r in j.status.collect()}
    assert st == {1: "loaded", 2: "rejected", 3: "empty"}
    assert datetime is not None


def test_deep_nesting_and_half_surrogates_stay_in_their_file(spark):
    """Deliberately broken bodies, made up for this test."""
    from tablescope.sources.json_files import JsonUploads

    bodies = [(1, '[{"a":' + "[" * 50_000 + "]" * 50_000 + "}]"), (2, '[{"a":"x\\ud800y"}]'), (3, '[{"a":1}]')]
    parse = JsonUploads(None, spark.createDataFrame(bodies, "upload_id long, body string"), upload_ids=spark.createDataFrame([(1,), (2,), (3,)], "upload_id long"))
    assert {r["upload_id"]: r["text"] for r in parse.cells.collect()} == {2: "x\ufffdy", 3: "1"}
    assert {r["upload_id"]: r["status"] for r in parse.status.collect()} == {1: "rejected", 2: "loaded", 3: "loaded"}


def test_python_gets_bodies_in_small_pieces(spark):
    """Batches are limited by rows alone, so a row holds a bounded piece; joined again, the pieces are the files."""
    bodies = [(i, json.dumps([{"a": "é\n😀" * 3000, "b": i}])) for i in range(5)] + [(5, ""), (6, None)]
    parse = JsonUploads(None, spark.createDataFrame(bodies, "upload_id long, body string"), upload_ids=spark.range(7).withColumnRenamed("id", "upload_id"))
    assert parse.pieces.agg(F.max(F.length("piece"))).first()[0] <= 1000
    assert {(r["upload_id"], r["column_name"]): r["text"] for r in parse.cells.collect()} == {(i, "a"): "é\n😀" * 3000 for i in range(5)} | {(i, "b"): str(i) for i in range(5)}
    assert {r["upload_id"]: r["status"] for r in parse.status.collect()} == {i: "loaded" for i in range(5)} | {5: "rejected", 6: "rejected"}
