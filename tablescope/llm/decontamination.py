"""Documents that hold benchmark texts, also when their passages are reordered.

Greedy string tiling: five-word seeds that a document shares with a benchmark item are
found by rolling hashes and grown to common passages; the longest passage is marked in
both texts, then the longest that is left without overlap, and so on.  A document
leaks an item when the marked passages cover enough of the item's words.  Benchmark
texts go to the documents in blocks of limited size, so documents are never shuffled.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tablescope.llm.recurrence import has
from tablescope.llm.words import LOWER, gram_hashes, range_hashes, slices, within, word_bounds

SEED = 5
#: Bytes of benchmark text that go to every task at a time; larger benchmarks take several passes.
BLOCK = 16 << 20


class Leak(NamedTuple):
    row: int
    item: int
    coverage: float
    passages: int


def tile(matches: list[tuple[int, int, int]], n_item: int) -> tuple[int, int]:
    """Words of the item covered by non-overlapping matches, longest first, and the number of matches used.

    matches has (start in the document, start in the item, length).
    """
    marked_doc: set[int] = set()
    marked_item = np.zeros(n_item, bool)
    agenda = [(-length, doc, item) for doc, item, length in matches]
    heapq.heapify(agenda)
    used = 0
    while agenda:
        length, doc, item = heapq.heappop(agenda)
        free = [not (marked_item[item + k] or doc + k in marked_doc) for k in range(-length)]
        if all(free):
            marked_item[item : item - length] = True
            marked_doc.update(range(doc, doc - length))
            used += 1
            continue
        start = None  # what is left of the match competes again
        for k, is_free in enumerate([*free, False]):
            if is_free and start is None:
                start = k
            elif not is_free and start is not None:
                if k - start >= SEED:
                    heapq.heappush(agenda, (start - k, doc + start, item + start))
                start = None
    return int(marked_item.sum()), used


class Benchmark:
    """Benchmark texts with an index of their five-word seeds; items with fewer words can't be recognised."""

    def __init__(self, texts: list[str | None]):
        self.sizes: list[int] = []
        found = []
        for row, data, offsets in slices(pa.array(texts, pa.string())):
            grams, inside, counts = _seeds(data, offsets)
            at = np.flatnonzero(inside)
            item = np.searchsorted(counts, at, "right") - 1
            found.append((grams[at], item + row, at - counts[item]))
            self.sizes += np.diff(counts).tolist()
        columns = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.zeros(0, np.uint64)] * 3
        order = np.argsort(columns[0], kind="stable")
        self.grams, self.items, self.places = (x[order] for x in columns)

    def leaks(self, texts: pa.Array, coverage: float) -> Iterator[Leak]:
        """Items whose words a text covers by at least the given share."""
        for row, data, offsets in slices(texts):
            grams, inside, counts = _seeds(data, offsets)
            hits = np.flatnonzero(inside & has(self.grams, grams)) if len(inside) else np.zeros(0, np.int64)
            doc = np.searchsorted(counts, hits, "right") - 1
            for k in np.unique(doc):
                for item, matches in self._matches(grams, hits[doc == k]).items():
                    covered, passages = tile(matches, self.sizes[item])
                    if covered >= coverage * self.sizes[item]:
                        yield Leak(row + int(k), item, covered / self.sizes[item], passages)

    def _matches(self, grams: np.ndarray, hits: np.ndarray) -> dict[int, list[tuple[int, int, int]]]:
        """Maximal common passages of a text and each item: runs of shared seeds at one distance."""
        first, last = np.searchsorted(self.grams, grams[hits]), np.searchsorted(self.grams, grams[hits], "right")
        doc = np.repeat(hits, last - first)
        at = np.arange(len(doc)) - np.repeat(np.cumsum(last - first) - last, last - first)
        item, place = self.items[at], self.places[at]
        order = np.lexsort((doc, doc - place, item))
        doc, item, place = doc[order], item[order], place[order]
        new = np.append(True, (item[1:] != item[:-1]) | (doc[1:] != doc[:-1] + 1) | (place[1:] != place[:-1] + 1))
        starts = np.flatnonzero(new)
        found = defaultdict(list)
        for i, length in zip(starts, np.diff(np.append(starts, len(doc))), strict=True):
            found[int(item[i])].append((int(doc[i]), int(place[i]), int(length) + SEED - 1))
        return found


def _seeds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all five-word seeds with A-Z in lower case, which lie in one text, and words before each text."""
    data = LOWER[data]
    starts, ends, counts = word_bounds(data, offsets)
    return gram_hashes(range_hashes(data, starts, ends), SEED), within(counts, SEED), counts


def blocks(benchmark: DataFrame, size: int = BLOCK) -> Iterator[tuple[list, Benchmark]]:
    """Ids and seeds of the benchmark's distinct texts, in blocks of about size bytes."""
    ids, texts, held = [], [], 0
    rows = benchmark.where(F.col("text").isNotNull()).groupBy("text").agg(F.min("item_id").alias("item_id"))
    for row in rows.orderBy("item_id", "text").toLocalIterator():
        ids.append(row["item_id"])
        texts.append(row["text"])
        held += len(row["text"])
        if held >= size:
            yield ids, Benchmark(texts)
            ids, texts, held = [], [], 0
    if ids:
        yield ids, Benchmark(texts)


def find_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.8) -> DataFrame:
    """One row for each document and benchmark item that it covers: doc_id, item_id, coverage, n_passages.

    docs has doc_id and text, benchmark has item_id and text; other columns are
    ignored.  Null and empty texts, and items under five words, never match.  Equal
    items are reported by their smallest id; repeated documents each have their rows.
    """
    item_type = to_arrow_type(benchmark.schema["item_id"].dataType)
    kinds = docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, coverage double, n_passages long"
    found = docs.sparkSession.createDataFrame([], schema)
    for ids, block in blocks(benchmark):

        def find(batches: Iterator[pa.RecordBatch], ids=ids, block=block) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaks = list(block.leaks(batch["text"], coverage))
                columns = [batch["doc_id"].take(pa.array([x.row for x in leaks], pa.int64())), pa.array([ids[x.item] for x in leaks], item_type), pa.array([x.coverage for x in leaks], pa.float64()), pa.array([x.passages for x in leaks], pa.int64())]
                if leaks:
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "coverage", "n_passages"])

        found = found.union(docs.select("doc_id", "text").mapInArrow(find, schema))
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.8) -> DataFrame:
    """The rows of docs, as they are, that cover no benchmark item."""
    for _, block in blocks(benchmark):

        def clean(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                keep[[x.row for x in block.leaks(batch["text"], coverage)]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold at least four fifths of a benchmark item."""
    return find_leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
