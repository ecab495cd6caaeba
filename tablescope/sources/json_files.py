"""JSON uploads: a top-level array of uneven objects per file, into cells.

Each ``json_uploads`` row holds one whole file (bounded by the file's size).  The
file must be, ignoring outer white space, a JSON array whose every element is an
object; anything else rejects the whole file.  Columns are the union of keys in
first-seen order (objects in array order, keys in object order); a repeated key
inside one object keeps its last value.

Spark's JSON functions cannot keep these rules (maps reorder or fail on repeated
keys, string and boolean values become indistinguishable), so each body is parsed
on the executors by Python's standard ``json`` module inside ``mapInArrow``: pieces of
bodies in, flat rows out.  A task joins the pieces of one file at a time, so its memory
follows its largest file and not the number of files.  Everything downstream is ordinary
DataFrame work.
"""

from __future__ import annotations

import itertools
import json
import math
import re
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.functions.shipping import ship_by_value
from tablescope.functions.text import NUMBER_PATTERN, WHITESPACE
from tablescope.sources.tables import uploads_with_reader

ship_by_value(__name__)

PARSED_SCHEMA = (
    "upload_id long, kind string, row_index long, ordinal int, column_name string, "
    "text string, number double, n_present long, n_objects long, accepted boolean, n_keys int, nested boolean"
)

# Bodies reach Python in pieces of this many characters, as batches are limited by rows alone.
PIECE_PATTERN = r"(?s).{1,1000}"

_NUMBER_RE = re.compile(NUMBER_PATTERN.replace("$", r"\Z"))


class _Literal(str):
    """A JSON number kept as its literal text."""


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


def _finite(x: float) -> float | None:
    return x if math.isfinite(x) else None


def _compact(v) -> str:
    """Compact JSON text of a nested value, numbers written as they were given."""
    if isinstance(v, _Literal):
        return str(v)
    if isinstance(v, dict):
        return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + _compact(x) for k, x in v.items()) + "}"
    if isinstance(v, list):
        return "[" + ",".join(_compact(x) for x in v) + "]"
    return json.dumps(v, ensure_ascii=False)


def cell_of(v) -> tuple[str | None, float | None]:
    """(text, number) of one JSON value, as the cell table holds it."""
    if v is None:
        return None, None
    if isinstance(v, bool):
        return ("True", 1.0) if v else ("False", 0.0)
    if isinstance(v, _Literal):
        return str(v), _finite(float(v))
    if isinstance(v, str):
        t = v.strip(WHITESPACE)
        if _NUMBER_RE.match(t):
            return t, _finite(float(t))
        return t, None
    return _compact(v), None


def parse_body(body: str | None):
    """(accepted, objects) of one file; objects are dicts in array order."""
    if body is None:
        return False, []
    try:
        doc = json.loads(
            body.strip(WHITESPACE),
            parse_int=_Literal,
            parse_float=_Literal,
            parse_constant=_reject_constant,
            object_pairs_hook=dict,
        )
        _compact(doc)  # written again for nested cells, which takes more stack than reading
    except (ValueError, RecursionError):
        return False, []
    if not isinstance(doc, list) or not all(isinstance(o, dict) for o in doc):
        return False, []
    return True, doc


def _storable(text: str | None) -> str | None:
    """Text that can be encoded: half of an escaped surrogate pair becomes the replacement character."""
    if text is None or text.isascii():
        return text
    return text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _file_rows(uid, body):
    """Rows of one file, in the order of PARSED_SCHEMA; nesting too deep to read rejects the file."""
    ok, objs = parse_body(body)
    order: dict[str, int] = {}
    present: dict[str, int] = {}
    for o in objs:
        for k in o:
            order.setdefault(k, len(order))
            present[k] = present.get(k, 0) + 1
    yield uid, "file", None, None, None, None, None, None, len(objs), ok, len(order), None
    for k, i in order.items():
        yield uid, "key", None, i, _storable(k), None, None, present[k], len(objs), ok, None, None
    for r, o in enumerate(objs):
        for k, i in order.items():
            value = o.get(k)
            text, number = cell_of(value)
            yield uid, "cell", r, i, _storable(k), _storable(text), number, None, None, ok, None, isinstance(value, (dict, list))


def _bodies(batches):
    """(upload_id, body) of one file after the other from its pieces, which follow each other."""
    uid, parts = None, []
    for batch in batches:
        for own, at, piece in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if not at and parts:  # a file begins with piece 0, or has no pieces at all
                yield uid, "".join(parts)
                parts = []
            uid = own
            parts.append(piece or "")
    if parts:
        yield uid, "".join(parts)


def _parse_batches(batches, size: int = 20_000):
    """Parse files one by one and yield their rows in batches of at most size."""
    kinds = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(), "string": pa.string()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in map(str.split, PARSED_SCHEMA.split(", "))])
    rows = itertools.chain.from_iterable(itertools.starmap(_file_rows, _bodies(batches)))
    while piece := list(itertools.islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*piece), schema.types)], schema=schema)


class JsonUploads:
    """Parse of every JSON upload (lazily built, parsed once)."""

    def __init__(self, uploads: DataFrame, json_uploads: DataFrame, *, upload_ids: DataFrame | None = None):
        ids = upload_ids if upload_ids is not None else uploads_with_reader(uploads, "json")
        self.bodies = json_uploads.select("upload_id", "body").join(ids, "upload_id", "left_semi")

    @cached_property
    def pieces(self) -> DataFrame:
        """upload_id, at, piece: the bodies cut up, the pieces of a file in order in one task."""
        # Files are dealt out first: many lie in one row group of the stored table.
        dealt = self.bodies.repartition("upload_id")
        return dealt.select("upload_id", F.posexplode_outer(F.regexp_extract_all("body", F.lit(PIECE_PATTERN), F.lit(0))).alias("at", "piece"))

    @cached_property
    def parsed(self) -> DataFrame:
        """Flat rows of every parse: one 'file' row per body (with its key count),
        'key' rows (columns) and 'cell' rows.  Each consumer reads one kind, so the
        parse is not stored; re-running it per consumer is cheaper than writing it."""
        return self.pieces.mapInArrow(_parse_batches, PARSED_SCHEMA)

    @cached_property
    def cells(self) -> DataFrame:
        """upload_id, row_index, ordinal, column_name, text, number."""
        return self.marked_cells.drop("nested")

    @cached_property
    def marked_cells(self) -> DataFrame:
        """The cells with ``nested``: whether the value was an array or object, whose text is its JSON."""
        return self.parsed.where(F.col("kind") == "cell").select(
            "upload_id", "row_index", "ordinal", "column_name", "text", "number", "nested"
        )

    @cached_property
    def columns(self) -> DataFrame:
        """upload_id, ordinal, column_name, n_present, n_objects for accepted files."""
        return self.parsed.where(F.col("kind") == "key").select(
            "upload_id", "ordinal", "column_name", "n_present", "n_objects"
        )

    @cached_property
    def status(self) -> DataFrame:
        """upload_id, status ('rejected', 'empty' or 'loaded'), n_rows, n_columns."""
        j = self.parsed.where(F.col("kind") == "file")
        status = (
            F.when(~F.col("accepted"), F.lit("rejected"))
            .when((F.col("n_objects") == 0) | (F.col("n_keys") == 0), F.lit("empty"))
            .otherwise(F.lit("loaded"))
        )
        loaded = status == "loaded"
        return j.select(
            "upload_id",
            status.alias("status"),
            F.when(loaded, F.col("n_objects")).otherwise(F.lit(0)).cast("long").alias("n_rows"),
            F.when(loaded, F.coalesce("n_keys", F.lit(0))).otherwise(F.lit(0)).cast("int").alias("n_columns"),
        )


def read_json(uploads: DataFrame, json_uploads: DataFrame) -> DataFrame:
    """Cells of every accepted JSON upload."""
    return JsonUploads(uploads, json_uploads).cells
