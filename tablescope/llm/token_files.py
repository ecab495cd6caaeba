"""Token ids of a corpus as ORC files.

Documents are ordered by id across and within files.  Ids are stored as integer
arrays, which ORC packs by run-length encoding; each stripe has a row index and a
Bloom filter on doc_id, so that a reader takes stripes in parallel and skips those
without the ids it looks for.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablescope.llm.byte_encoder import byte_encoder
from tablescope.llm.storage import fresh_folder, tokenizer_file


def write_tokens(docs: DataFrame, path: str, tokenizer: bytes, end_id: int) -> None:
    """Encode documents with a byte-level tokenizer and write them to path in order of doc_id.

    docs has doc_id and text; other columns are ignored.  The files hold doc_id,
    n_tokens, file_start (ids before the document in its file) and ids, which end
    with end_id.  A null or empty text has only the end id.  A null doc_id comes
    first; rows with equal doc_ids are stored side by side.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for part, ids in byte_encoder(tokenizer, end_id).batches(batches):
            ends = ids.offsets.to_numpy().astype(np.int64)
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(np.diff(ends)), pa.array(ends[:-1] + start), ids], ["doc_id", "n_tokens", "file_start", "ids"])
            start += int(ends[-1])

    kind = docs.schema["doc_id"].dataType.simpleString()
    (
        docs.select("doc_id", "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(encode, f"doc_id {kind}, n_tokens long, file_start long, ids array<int>")
        .write.options(**{"orc.bloom.filter.columns": "doc_id", "orc.create.index": "true", "orc.row.index.stride": "1000", "compression": "zstd", "maxRecordsPerFile": "0"})
        .orc(path)
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids of files from write_tokens."""
    file = F.regexp_extract(F.col("_metadata.file_name"), r"part-(\d+)", 1).cast("long").alias("file")
    stored = spark.read.schema(spark.read.orc(path).schema).orc(path)
    files = stored.select(file, "n_tokens").groupBy("file").agg(F.sum("n_tokens").alias("n"))
    # One row of two numbers for each file: 16 MB for a million files.
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return stored.select("*", file).join(F.broadcast(files), "file").select("doc_id", (F.col("before") + F.col("file_start")).alias("start"), "n_tokens", "ids")


def token_file_index(spark: SparkSession, folder: str, tokenizers: str | None = None, end_id: int = 2) -> DataFrame:
    """Write all documents as token files, read them back, and return each one's place and checksum."""
    path = fresh_folder(spark, "tokens")
    write_tokens(spark.read.parquet(f"{folder}/documents.parquet"), path, tokenizer_file("byte_bpe_50k.json", tokenizers), end_id)

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["ids"]
            flat, ends = ids.values.to_numpy().astype("<u4", copy=False), ids.offsets.to_numpy()
            sums = [zlib.crc32(flat[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["start"], batch["n_tokens"], pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    tokens = read_tokens(spark, path)
    return tokens.mapInArrow(checksums, f"doc_id {tokens.schema['doc_id'].dataType.simpleString()}, start long, n_tokens long, ids_crc32 long")
