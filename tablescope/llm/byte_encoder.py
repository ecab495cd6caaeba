"""Byte-level BPE encoding of many texts at once with the tokenizers library.

Tokens of a byte-level vocabulary hold a space only as their first character, so the
words behind single spaces can be encoded apart from each other.  Each distinct word
is therefore encoded once, and texts are put together from their words' ids.  Words
stay known in the Python worker from one task to the next.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text looked at together, and distinct words given to the library in one text.
SLICE = 8 << 20
WORDS = 20_000
#: Words remembered before the memory starts anew; a million take about 25 MB.
REMEMBERED = 1_000_000


def _lists(counts: np.ndarray, ids: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(ids, pa.int32()))


class ByteEncoder:
    """Encodes texts as the tokenizers library does, without its special tokens, and appends end_id to each."""

    def __init__(self, tokenizer: bytes, end_id: int):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(tokenizer.decode())
        self.end = end_id
        vocabulary = self.library.get_vocab()
        self.opens = np.zeros(max(vocabulary.values()) + 1, bool)  # tokens that begin with a space, written as Ġ
        self.words, self.ids = pa.array([], pa.string()), _lists(np.zeros(0, np.int64), np.zeros(0, np.int32))
        self.opens[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True

    def _whole(self, texts: list[str]) -> pa.ListArray:
        ids = [x.ids for x in self.library.encode_batch_fast(texts, add_special_tokens=False)]
        return _lists(np.array([len(x) for x in ids], np.int64), np.array([i for x in ids for i in x], np.int32))

    def _after_spaces(self, words: pa.Array) -> pa.ListArray:
        """Ids of each word with a space before it: all are encoded as one text, cut where tokens begin with a space."""
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words), " ")[0].as_py()
        ids = np.array(self.library.encode_batch_fast([" " + joined], add_special_tokens=False)[0].ids, np.int32)
        cuts = np.flatnonzero(self.opens[ids])
        if len(cuts) != len(words):
            return self._whole([" " + x for x in words.to_pylist()])
        return _lists(np.diff(np.append(cuts, len(ids))), ids)

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """Ids of distinct words, each with a space before it; only words not met before are encoded."""
        at = pc.index_in(words, value_set=self.words)
        new = words.filter(pc.is_null(at))
        learnt = [self._after_spaces(new[i : i + WORDS]) for i in range(0, len(new), WORDS)]
        place = at.to_numpy(zero_copy_only=False).astype(np.float64)
        place[np.isnan(place)] = len(self.words) + np.arange(len(new))
        known = pa.concat_arrays([self.ids, *learnt])
        ids = known.take(pa.array(place.astype(np.int64)))
        if len(known) > REMEMBERED:
            self.words, self.ids = words, ids
        else:
            self.words, self.ids = pa.concat_arrays([self.words, new]), known
        return ids

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Token ids of every text, null counting as empty."""
        texts = texts.cast(pa.string()).fill_null("")
        split = pc.split_pattern(texts, " ")
        bounds = split.offsets.to_numpy().astype(np.int64)
        coded = split.flatten().dictionary_encode()
        words, at = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
        firsts = bounds[:-1] - bounds[0]
        # White space beside a space forms a run that the library splits in its own way: such texts are encoded whole.
        odd_word = pc.not_equal(pc.utf8_trim_whitespace(words), words).to_numpy(zero_copy_only=False) | (pc.binary_length(words).to_numpy() == 0)
        odd = np.add.reduceat(odd_word[at], firsts) > 0
        odd &= np.diff(bounds) > 1
        first = words.take(pa.array(at[firsts]))
        starts = self._whole(pc.if_else(pa.array(odd), texts, first).to_pylist())
        entries = pa.concat_arrays([self._ids_of(words), starts, _lists(np.ones(1, np.int64), np.array([self.end]))])
        at[firsts] = len(words) + np.arange(len(texts))
        own = np.repeat(~odd, np.diff(bounds))
        own[firsts] = True
        counts = np.add.reduceat(own.astype(np.int64), firsts)
        at = np.insert(at[own], np.cumsum(counts), len(entries) - 1)
        sizes = pc.list_value_length(entries).to_numpy()[at]
        ends = np.cumsum(sizes)[np.cumsum(counts + 1) - 1]
        return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), entries.take(pa.array(at)).flatten())

    def batches(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, pa.ListArray]]:
        """Yield pieces of batches, each with the ids of its column text; memory is bounded by SLICE and the longest text."""
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
            row = 0
            while row < batch.num_rows:
                before = sizes[row - 1] if row else 0
                last = max(row + 1, int(np.searchsorted(sizes, before + SLICE, "right")))
                part = batch.slice(row, last - row)
                yield part, self.encode(part["text"])
                row = last


@lru_cache(maxsize=1)
def byte_encoder(tokenizer: bytes, end_id: int) -> ByteEncoder:
    """The Python worker's encoder for a tokenizer file."""
    return ByteEncoder(tokenizer, end_id)
