"""Packing tokenized documents into training sequences of one length.

Sum-of-squares packing: each document goes into the partly filled window, or a new
one, for which the squares of the numbers of windows at each fill level then add up to
least.  That keeps every level in stock, so that later documents find an exact fit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.llm.byte_encoder import byte_encoder
from tablescope.llm.storage import tokenizer_file

#: Partly filled windows that a task holds; beyond them their documents are cut to fill whole windows.
OPEN = 4096


class Windows:
    """Fills windows of a given length with pieces (document, start, ids as bytes, tokens of the document)."""

    def __init__(self, length: int, first: int = 0):
        self.length = length
        self.next = first
        self.full: list[tuple] = []
        self._empty()

    def _empty(self) -> None:
        self.open: list[list] = [[] for _ in range(self.length)]
        self.n_open = 0
        # Windows at each level; the half at both ends makes new and full windows count as the sum of squares has it.
        self.levels = np.zeros(self.length + 1, np.float32)
        self.levels[0], self.levels[-1] = 0.5, -0.5

    def _finish(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc, start, ids, tokens in pieces:
            self.full.append((doc, start, ids, tokens, self.next, offset))
            offset += len(ids) // 4
        self.next += 1

    def _keep(self, pieces: list[tuple], level: int) -> None:
        self.open[level].append(pieces)
        self.levels[level] += 1
        self.n_open += 1

    def add(self, doc, ids: np.ndarray) -> None:
        """Place a document; one longer than a window fills windows of its own first."""
        tokens = len(ids)
        rest = tokens - tokens % self.length
        for start in range(0, rest, self.length):
            self._finish([(doc, start, ids[start : start + self.length].tobytes(), tokens)])
        size = tokens - rest
        if not size:
            return
        # Moving a window from level h to h + size changes the sum of squares by 2 * (levels[h + size] - levels[h] + 1).
        before = self.levels[:-size]
        change = np.where(before > 0, self.levels[size:] - before, np.inf)
        level = len(change) - 1 - int(np.argmin(change[::-1]))
        pieces = []
        if level:
            pieces = self.open[level].pop()
            self.levels[level] -= 1
            self.n_open -= 1
        pieces.append((doc, rest, ids[rest:].tobytes(), tokens))
        if level + size == self.length:
            self._finish(pieces)
        else:
            self._keep(pieces, level + size)
        if self.n_open > OPEN:
            self._refill(last=False)

    def _refill(self, last: bool) -> None:
        """Lay what partly filled windows hold end to end and cut it into full ones.

        What is left over stays open or, at the last call, goes into windows whose
        lengths are powers of two, which need no padding.
        """
        pieces = [x for windows in self.open for window in windows for x in window]
        left = sum(len(x[2]) // 4 for x in pieces)
        self._empty()
        window, fill, room = [], 0, 0
        for doc, start, ids, tokens in pieces:
            at = 0
            while at < len(ids):
                if not room:
                    room = self.length if left >= self.length or not last else 1 << (left.bit_length() - 1)
                part = ids[at : at + 4 * room]
                window.append((doc, start + at // 4, part, tokens))
                size = len(part) // 4
                at, fill, room, left = at + len(part), fill + size, room - size, left - size
                if not room:
                    self._finish(window)
                    window, fill = [], 0
        if window:
            self._keep(window, fill)

    def close(self) -> None:
        """Finish all windows."""
        self._refill(last=True)


def pack(docs: DataFrame, tokenizer: bytes, end_id: int, length: int = 2048) -> DataFrame:
    """Encode documents with a byte-level tokenizer and pack them into sequences of at most length tokens.

    docs has doc_id and text; other columns are ignored.  Every document ends with
    end_id, which is all that a null or empty text has.  Returns the pieces: doc_id,
    start (ids of the document before the piece), ids (binary, little-endian unsigned
    32-bit), doc_tokens, sequence_id and offset (place in the sequence).  Every id of
    every row lies in exactly one piece; rows with a null or repeated doc_id are packed
    like all others.  Each task packs its own rows.  Its sequences are full but for the
    last few, whose lengths are powers of two.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = Windows(length, TaskContext.get().partitionId() << 32)
        doc_type = pa.int64()

        def finished() -> pa.RecordBatch:
            columns = list(zip(*windows.full, strict=True)) or [()] * 6
            windows.full = []
            types = [doc_type, pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types, strict=True)], names)

        for part, ids in byte_encoder(tokenizer, end_id).batches(batches):
            doc_type = part["doc_id"].type
            flat, ends = ids.values.to_numpy(), ids.offsets.to_numpy().tolist()
            for doc, a, b in zip(part["doc_id"].to_pylist(), ends[:-1], ends[1:], strict=True):
                windows.add(doc, flat[a:b])
            yield finished()
        windows.close()
        if windows.full:
            yield finished()

    return docs.select("doc_id", "text").mapInArrow(place, f"doc_id {kind}, start long, ids binary, doc_tokens long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None, end_id: int = 1) -> DataFrame:
    """Where each piece of every stored document lies in the packed sequences, with the checksum of its ids."""
    pieces = pack(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file("byte_bpe_50k.json", tokenizers), end_id)
    length = (F.octet_length("ids") / 4).cast("long").alias("length")
    return pieces.select("doc_id", "start", length, F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
