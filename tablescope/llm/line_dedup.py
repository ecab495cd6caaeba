"""Removal of lines that many documents share.

Lines first pass two Bloom filters, one for hashes seen once and one for hashes
seen twice.  Each range of hashes has its own small pair of filters, so they grow
with the corpus in number and not in size, and none is sent to all tasks.  A
filter never misses a repeat.  Only lines that the second filter reports are
shuffled as rows, counted exactly by a 128-bit key, and given the one document
that keeps them.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tablescope.llm.recurrence import deal, has
from tablescope.llm.words import LOWER, line_bounds, mix, range_hashes, slices, stripped

BITS_PER_VALUE = 12
PROBES = 4


class BloomFilter:
    """A set of 64-bit hashes that may report too much and never too little."""

    def __init__(self, n_values: int):
        self.mask = np.uint64((1 << max(10, (n_values * BITS_PER_VALUE).bit_length())) - 1)
        self.bits = np.zeros((int(self.mask) + 1) // 8, np.uint8)

    def _places(self, values: np.ndarray):
        step = mix(values) | np.uint64(1)
        for k in range(PROBES):
            at = (values + np.uint64(k) * step) & self.mask
            yield at >> np.uint64(3), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8)

    def add(self, values: np.ndarray) -> None:
        for byte, bit in self._places(values):
            np.bitwise_or.at(self.bits, byte, bit)

    def holds(self, values: np.ndarray) -> np.ndarray:
        found = np.ones(len(values), bool)
        for byte, bit in self._places(values):
            found &= (self.bits[byte] & bit) > 0
        return found


def suspected_repeats(parts: list[np.ndarray], counts: list[np.ndarray]) -> list[np.ndarray]:
    """Values that a once-seen and a twice-seen filter take for repeats: all true ones and few others."""
    n_values = sum(map(len, parts))
    once, twice = BloomFilter(n_values), BloomFilter(n_values)
    for values, count in zip(parts, counts, strict=True):
        twice.add(values[once.holds(values) | (count > 1)])
        once.add(values)
    return [twice.holds(values) for values in parts]


def _keys(data: np.ndarray, offsets: np.ndarray, min_chars: int):
    """First and second hash of each line's key, lines before each text boundary, and which keys are long enough."""
    starts, ends, counts = line_bounds(data, offsets)
    data = LOWER[data]
    starts, ends = stripped(data, starts, ends)
    chars = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    return range_hashes(data, starts, ends), range_hashes(data, starts, ends, seed=1), counts, chars[ends] - chars[starts] >= min_chars


def remove_shared_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20, carry: Sequence[str] = ()) -> DataFrame:
    """Remove lines found in at least min_docs documents from all but the one with the largest doc_id.

    A line's key is the line without white space at its ends and with A-Z in
    lower case; keys under min_chars code points never count.  docs has doc_id
    and text; columns named in carry are returned as they are, others are
    ignored.  Returns doc_id, text, the carried columns, n_lines (before) and
    n_dropped.  A null or empty text is one empty line.  Each row is a document:
    of rows with an equal largest doc_id all keep the line, and null is the
    smallest doc_id.
    """
    carried = F.struct(*[F.col(c) for c in carry]) if carry else F.lit(None).cast("string")
    chunks = deal(docs.select("doc_id", "text", carried.alias("carried")))

    def long_keys(rows: pa.Table, _: np.ndarray) -> np.ndarray:
        found = [np.zeros(0, np.uint64)]
        for _, data, offsets in slices(rows["text"]):
            keys, _, counts, long = _keys(data, offsets, min_chars)
            doc = np.repeat(np.arange(len(offsets) - 1), np.diff(counts))[long]
            found.append(_distinct(doc, keys[long])[1])
        return np.concatenate(found)

    def suspects(rows: pa.Table, suspected: np.ndarray) -> pa.Table:
        """One row for each suspected key of a chunk: its documents here and the largest doc_id among them."""
        by_id = pc.sort_indices(rows["doc_id"], null_placement="at_start").to_numpy()
        rank = np.empty(len(by_id), np.int64)
        rank[by_id] = np.arange(len(by_id))
        found = [np.zeros((3, 0), np.uint64)]
        for row, data, offsets in slices(rows["text"]):
            keys, more, counts, long = _keys(data, offsets, min_chars)
            long &= has(suspected, keys)
            doc = rank[row + np.repeat(np.arange(len(offsets) - 1), np.diff(counts))[long]].astype(np.uint64)
            found.append(np.stack(_distinct(doc, keys[long], more[long])))
        doc, keys, more = np.concatenate(found, axis=1)
        order = np.lexsort((doc, more, keys))
        doc, keys, more = doc[order], keys[order], more[order]
        last = np.flatnonzero(np.append((keys[1:] != keys[:-1]) | (more[1:] != more[:-1]), True)[: len(keys)])
        return pa.table(
            [
                pa.array(np.full(len(last), rows["chunk"][0].as_py() if rows.num_rows else 0)),
                pa.array(keys[last].view(np.int64)),
                pa.array(more[last].view(np.int64)),
                pa.array(np.diff(last, prepend=-1)),
                rows["doc_id"].take(pa.array(by_id[doc[last].astype(np.int64)])),
            ],
            ["chunk", "first", "second", "n_docs", "keeper"],
        )

    id_type = docs.schema["doc_id"].dataType
    suspected = chunks.ask(long_keys, recurring=suspected_repeats)
    found = chunks.apply(suspects, f"chunk long, first long, second long, n_docs long, keeper {id_type.simpleString()}", suspected)
    key = Window.partitionBy("first", "second")
    shared = found.select("chunk", "first", "second", F.sum("n_docs").over(key).alias("n_docs"), F.max("keeper").over(key).alias("keeper")).where(F.col("n_docs") >= min_docs)

    def cut(rows: pa.Table, drop: pa.Table) -> pa.Table:
        first = drop["first"].to_numpy().view(np.uint64)
        order = np.argsort(first)
        first, second = first[order], drop["second"].to_numpy().view(np.uint64)[order]
        keeper, ids = drop["keeper"].take(pa.array(order)).to_pylist(), rows["doc_id"].to_pylist()
        texts, n_lines, n_dropped = [], [], []
        for row, data, offsets in slices(rows["text"]):
            keys, more, counts, long = _keys(data, offsets, min_chars)
            at = np.minimum(np.searchsorted(first, keys), max(0, len(first) - 1))
            gone = long & (first[at] == keys) & (second[at] == more) if len(first) else np.zeros(len(keys), bool)
            for k in range(len(offsets) - 1):
                text = data[offsets[k] : offsets[k + 1]].tobytes()
                drops = {i for i in np.flatnonzero(gone[counts[k] : counts[k + 1]]) if keeper[at[counts[k] + i]] != ids[row + k]}
                if drops:
                    text = b"\n".join(line for i, line in enumerate(text.split(b"\n")) if i not in drops)
                texts.append(text.decode())
                n_lines.append(int(counts[k + 1] - counts[k]))
                n_dropped.append(len(drops))
        return pa.table([rows["doc_id"], pa.array(texts, pa.string()), rows["carried"], pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())], ["doc_id", "text", "carried", "n_lines", "n_dropped"])

    schema = StructType([StructField("doc_id", id_type), StructField("text", StringType()), chunks.rows.schema["carried"], StructField("n_lines", LongType()), StructField("n_dropped", LongType())])
    kept = chunks.cogrouped(cut, schema, shared)
    return kept.select("doc_id", "text", *[F.col("carried")[c].alias(c) for c in carry], "n_lines", "n_dropped")


def _distinct(doc: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, ...]:
    """Every pair of document and key once."""
    order = np.lexsort((*keys[::-1], doc))
    columns = [x[order] for x in (doc, *keys)]
    new = np.ones(len(doc), bool)
    if len(doc):
        new[1:] = np.any([x[1:] != x[:-1] for x in columns], axis=0)
    return tuple(x[new] for x in columns)


def unshared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without lines that three or more documents share: counts and a digest of the kept text."""
    kept = remove_shared_lines(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
