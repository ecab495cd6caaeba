"""Which hashed values occur more than once in a whole corpus.

Texts are dealt into chunks of a few megabytes.  A chunk sends its distinct
values, as packed arrays with their counts, to the owners of value ranges; each
owner adds up what it gets and sends every chunk those of its values that recur.
A value costs about eight bytes on the way, a very frequent value is one entry
for each chunk, and no group is larger than a chunk or a value range.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ASKED = "chunk long, owner long, vals binary, counts binary"
ANSWERED = "chunk long, vals binary, totals binary"
_ASKED = pa.schema([("chunk", pa.int64()), ("owner", pa.int64()), ("vals", pa.binary()), ("counts", pa.binary())])
_ANSWERED = pa.schema([("chunk", pa.int64()), ("vals", pa.binary()), ("totals", pa.binary())])


@dataclass(frozen=True)
class Chunks:
    """Rows with a `chunk` number, and how many ranges own the values."""

    rows: DataFrame
    owners: int

    def ask(
        self,
        values: Callable[[pa.Table, np.ndarray], np.ndarray],
        known: DataFrame | None = None,
        recurring: Callable[[list[np.ndarray], list[np.ndarray]], list[np.ndarray]] | None = None,
    ) -> DataFrame:
        """Values that recur, for each chunk that holds them.

        values(rows of a chunk, recurring values of the step before) returns the
        chunk's values with repetitions.  recurring(values by chunk, counts by
        chunk) marks, in one value range, those that recur; by default it sorts
        them, which is exact.  Marks that are numbers are returned as totals (uint32).
        """
        mark = recurring or sorted_repeats
        owners = self.owners

        def send(rows: pa.Table, before: np.ndarray) -> pa.Table:
            if not rows.num_rows:
                return _ASKED.empty_table()
            found, counts = np.unique(values(rows, before), return_counts=True)
            counts = np.minimum(counts, 255).astype(np.uint8)
            owner = owner_of(found, owners)
            cuts = np.flatnonzero(np.diff(owner, prepend=-1))
            ends = np.append(cuts[1:], len(found))
            chunk = rows["chunk"][0].as_py()
            return pa.table(
                [
                    [chunk] * len(cuts),
                    owner[cuts],
                    [found[a:b].tobytes() for a, b in zip(cuts, ends, strict=True)],
                    [counts[a:b].tobytes() for a, b in zip(cuts, ends, strict=True)],
                ],
                schema=_ASKED,
            )

        def answer(asked: pa.Table) -> pa.Table:
            parts = [np.frombuffer(x, np.uint64) for x in asked["vals"].to_pylist()]
            marks = mark(parts, [np.frombuffer(x, np.uint8) for x in asked["counts"].to_pylist()])
            kept = [x[again > 0].tobytes() for x, again in zip(parts, marks, strict=True)]
            totals = [None if again.dtype == bool else again[again > 0].astype(np.uint32).tobytes() for again in marks]
            return pa.table([asked["chunk"], pa.array(kept, pa.binary()), pa.array(totals, pa.binary())], schema=_ANSWERED)

        return self.apply(send, ASKED, known).groupBy("owner").applyInArrow(answer, ANSWERED)

    def apply(self, function: Callable[[pa.Table, np.ndarray], pa.Table], schema: str | StructType, known: DataFrame | None = None) -> DataFrame:
        """function(rows of a chunk, its recurring values) for every chunk."""
        if known is None:
            return self.rows.groupBy("chunk").applyInArrow(lambda rows: function(rows, np.zeros(0, np.uint64)), schema)

        def joined(rows: pa.Table, answers: pa.Table) -> pa.Table:
            parts = [np.frombuffer(x, np.uint64) for x in answers["vals"].to_pylist()]
            return function(rows, np.sort(np.concatenate(parts)) if parts else np.zeros(0, np.uint64))

        return self.cogrouped(joined, schema, known)

    def cogrouped(self, function: Callable[[pa.Table, pa.Table], pa.Table], schema: str | StructType, other: DataFrame) -> DataFrame:
        """function(rows of a chunk, rows of other with that chunk number) for every chunk."""
        return self.rows.groupBy("chunk").cogroup(other.groupBy("chunk")).applyInArrow(function, schema)


def deal(docs: DataFrame, text: str = "text", chunk_mb: int = 4) -> Chunks:
    """Deal rows into chunks by a hash of the row, so that equal ids do not meet in one chunk."""
    size = docs.agg(F.sum(F.octet_length(text)), F.count(F.lit(1))).first()
    n = math.ceil(((size[0] or 0) + 64 * size[1]) / (chunk_mb << 20)) or 1
    return Chunks(docs.withColumn("chunk", F.pmod(F.xxhash64(*docs.columns), F.lit(n))), max(1, n // 3))


def owner_of(values: np.ndarray, owners: int) -> np.ndarray:
    """The range that owns each value; ranges are in the order of the values."""
    return (((values >> np.uint64(32)) * np.uint64(owners)) >> np.uint64(32)).astype(np.int64)


def has(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which values are in the sorted array known."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def sorted_repeats(parts: list[np.ndarray], counts: list[np.ndarray]) -> list[np.ndarray]:
    """Exactly those values that have a count over one or are in two chunks."""
    values = np.concatenate(parts)
    order = np.argsort(values)
    ordered = values[order]
    again = ordered[1:] == ordered[:-1]
    recurs = np.concatenate(counts) > 1
    recurs[order[1:][again]] = True
    recurs[order[:-1][again]] = True
    return np.split(recurs, np.cumsum([len(x) for x in parts])[:-1])


def sorted_totals(parts: list[np.ndarray], counts: list[np.ndarray]) -> list[np.ndarray]:
    """How often every value that recurs is there (up to 255 in each chunk), and 0 for the others."""
    values, place = np.unique(np.concatenate(parts), return_inverse=True)
    totals = np.bincount(place, weights=np.concatenate(counts), minlength=len(values)).astype(np.int64)
    totals[totals == 1] = 0
    return np.split(totals[place], np.cumsum([len(x) for x in parts])[:-1])
