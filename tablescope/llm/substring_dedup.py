"""Removal of long word sequences that a corpus holds more than once.

A window of `length` words is repeated only if every shorter window in it is.
The search starts at a quarter of the length and doubles it: at each level a
window of full length is represented by the smallest hash among the shorter
windows in it, which any copy of the window has as well, and only windows whose
representative recurs go on to the next level.  At the last level the whole
window is compared.  Each level sends a few per cent of the positions that are
left, and the last one those alone that survived all others.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.llm.recurrence import deal, has
from tablescope.llm.words import gram_hashes, range_hashes, slices, within, word_bounds


def levels(length: int) -> list[int]:
    """Window lengths of the search: halves of length, rounded up, from 5 words on."""
    found = [length]
    while found[0] > 12:
        found.insert(0, -(-found[0] // 2))
    return found


def _slide(values: np.ndarray, width: int, pick) -> np.ndarray:
    """pick (minimum or maximum) of every width consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def _representatives(words: np.ndarray, counts: np.ndarray, length: int, level: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all windows of level words, the smallest of each full window, and which full windows are real."""
    grams = gram_hashes(words, level)
    real = within(counts, length)
    return grams, _slide(grams, length - level + 1, np.minimum) if len(real) else grams[:0], real


def _chosen(grams: np.ndarray, smallest: np.ndarray, alive: np.ndarray, width: int) -> np.ndarray:
    """Short windows that represent a full window which is alive; equal ones all count."""
    padded = np.zeros(len(grams) + width - 1, np.uint64)
    padded[width - 1 : width - 1 + len(smallest)] = np.where(alive, smallest, np.uint64(0))
    return grams[(_slide(padded, width, np.maximum) == grams) & (grams > 0)]


def _word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, counts = word_bounds(data, offsets)
    return range_hashes(data, starts, ends), counts


def remove_repeated(docs: DataFrame, length: int = 35) -> DataFrame:
    """Remove every word covered by a window of length words that begins anywhere else too.

    docs has doc_id and text; other columns are ignored.  Returns doc_id, text
    (the kept words joined by one space), n_words and n_removed.  All copies of a
    window go, the first included; windows are judged on the input.  A null or
    empty text has no words and gives an empty text; rows with a null or equal
    doc_id are documents of their own.  Windows are compared by 64-bit hashes.
    """
    chunks = deal(docs.select("doc_id", "text"))
    steps = levels(length)

    def at(level: int, before: int | None):
        def values(rows: pa.Table, known: np.ndarray) -> np.ndarray:
            found = []
            for _, data, offsets in slices(rows["text"]):
                words, counts = _word_hashes(data, offsets)
                grams, smallest, alive = _representatives(words, counts, length, level)
                if before and len(alive):
                    alive = alive & has(known, _representatives(words, counts, length, before)[1])
                if alive.any():
                    found.append(_chosen(grams, smallest, alive, length - level + 1))
            return np.concatenate(found) if found else np.zeros(0, np.uint64)

        return values

    known = None
    for before, level in zip([None, *steps], steps, strict=False):
        known = chunks.ask(at(level, before), known)

    def cut(rows: pa.Table, repeated: np.ndarray) -> pa.Table:
        texts, n_words, n_removed = [], [], []
        for _, data, offsets in slices(rows["text"]):
            words, counts = _word_hashes(data, offsets)
            real = within(counts, length)
            starts = np.flatnonzero(real & has(repeated, gram_hashes(words, length))) if len(real) else np.zeros(0, np.int64)
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, starts, 1)
            np.add.at(change, starts + length, -1)
            kept = np.cumsum(change)[:-1] == 0
            for k in range(len(offsets) - 1):
                own = kept[counts[k] : counts[k + 1]]
                text = data[offsets[k] : offsets[k + 1]].tobytes().split()
                if not own.all():
                    text = [text[i] for i in np.flatnonzero(own)]
                texts.append(b" ".join(text).decode())
                n_words.append(len(own))
                n_removed.append(len(own) - len(text))
        return pa.table([rows["doc_id"], pa.array(texts, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())], ["doc_id", "text", "n_words", "n_removed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return chunks.apply(cut, f"doc_id {kind}, text string, n_words long, n_removed long", known)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without passages of 35 words that recur anywhere: counts and a digest of the kept words."""
    kept = remove_repeated(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
