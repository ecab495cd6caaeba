"""Scoring texts with a two-word language model that is as large as its corpus.

The model is a trie of contexts and the words that follow them, cut into parts by
context.  A part has compact levels: sorted context keys, monotone pointers to their
successors in Elias-Fano form, the successors, and one-byte codes of smoothed
probabilities.  A pair is searched among the successors of its context alone.  No task or machine holds the whole model: chunks of
texts send their distinct word pairs to the parts that know them and get codes back.

A pair's probability is ``share * count(context, word) / count(context)
+ (1 - share) * P(word)``, or P(word) alone after a context that was never learned.
P(word) discounts each known word's count, and the mass
taken off is the probability of meeting a word that is not known.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.llm.recurrence import deal, owner_of
from tablescope.llm.words import LOWER, mix, range_hashes, slices, word_bounds

#: The token after the last word of a text, which is also the context of the next text's first word.
END = np.uint64(0xE5D0E5D0E5D0E5D1)
#: A context that occurs more often is split by its successors, so that no part grows with one frequent word.
SPLIT_CONTEXT = 500_000
#: One-byte codes cover logarithms from LOWEST to 0; code 0 is a pair that was not learned.
LOWEST = -10.0

PAIRS = "chunk long, owner long, contexts binary, seen binary, sizes binary, successors binary, counts binary"


class Pointers(NamedTuple):
    """A monotone sequence from 0 on in Elias-Fano form: low bits packed, high bits as gaps in unary.

    ranks has the number of ones before each 64-bit word of high, so that any value
    is read without unpacking the others.
    """

    low: np.ndarray
    high: np.ndarray
    ranks: np.ndarray
    low_bits: int

    @classmethod
    def pack(cls, values: np.ndarray) -> Pointers:
        low_bits = max(0, int(np.log2(max(1, values[-1] / len(values)))))
        low = (values[:, None] >> np.arange(low_bits)) & 1
        n_words = ((int(values[-1]) >> low_bits) + len(values) + 63) // 64
        high = np.zeros(64 * n_words, np.uint8)
        high[(values >> low_bits) + np.arange(len(values))] = 1
        ones = high.reshape(n_words, 64).sum(axis=1)
        return cls(np.packbits(low.astype(np.uint8)), np.packbits(high).reshape(n_words, 8), np.cumsum(ones) - ones, low_bits)

    def at(self, places: np.ndarray) -> np.ndarray:
        """The values at these places of the sequence."""
        word = np.searchsorted(self.ranks, places, side="right") - 1
        ones = np.cumsum(np.unpackbits(self.high[word], axis=1), axis=1, dtype=np.uint8)
        bit = np.argmax(ones == (places - self.ranks[word] + 1)[:, None], axis=1)
        low = places[:, None] * self.low_bits + np.arange(self.low_bits)
        set_ = (self.low[low >> 3] >> (7 - (low & 7)).astype(np.uint8)) & 1
        return ((64 * word + bit - places) << self.low_bits) + (set_.astype(np.int64) << np.arange(self.low_bits)).sum(axis=1)


class Part(NamedTuple):
    """Two levels of the trie: contexts, and the successors that the pointers give to each."""

    contexts: np.ndarray
    pointers: Pointers
    successors: np.ndarray
    codes: np.ndarray

    def find(self, contexts: np.ndarray, sizes: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Codes of pairs (0: not learned): so many wanted successors for each context, which the part must have.

        Each search runs between the two pointers of its context alone.
        """
        place = np.searchsorted(self.contexts, contexts)
        low, end = np.repeat(self.pointers.at(place), sizes), np.repeat(self.pointers.at(place + 1), sizes)
        high = end.copy()
        left = np.flatnonzero(low < high)
        while len(left):
            middle = (low[left] + high[left]) >> 1
            later = self.successors[middle] < wanted[left]
            low[left[later]] = middle[later] + 1
            high[left[~later]] = middle[~later]
            left = left[low[left] < high[left]]
        inside = np.flatnonzero(low < end)
        there = inside[self.successors[low[inside]] == wanted[inside]]
        codes = np.zeros(len(wanted), np.uint8)
        codes[there] = self.codes[low[there]]
        return codes


def _tokens(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens of a chunk, and the number of tokens of each text."""
    found, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for _, data, offsets in slices(rows["text"]):
        data = LOWER[data]
        starts, ends, counts = word_bounds(data, offsets)
        found.append(np.insert(range_hashes(data, starts, ends), counts[1:], END))
        sizes.append(np.diff(counts) + 1)
    return np.concatenate(found), np.concatenate(sizes)


def _spread(chunk: int, owner: np.ndarray, *columns: np.ndarray) -> list[list]:
    """Columns of one row for each owner; owner and the columns are in order of owner."""
    cuts = np.flatnonzero(np.diff(owner, prepend=-1))
    ends = np.append(cuts[1:], len(owner))
    return [[chunk] * len(cuts), owner[cuts], *[[x[a:b].tobytes() for a, b in zip(cuts, ends, strict=True)] for x in columns]]


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *[np.frombuffer(x, kind) for x in column.to_pylist()]])


def _chunk_pairs(rows: pa.Table, counts: np.ndarray):
    """Distinct pairs of a chunk in the order in which they are sent, and which pair each token ends.

    counts has how often each distinct token of the chunk was learned, in order of hash.
    """
    tokens, sizes = _tokens(rows)
    words, word = np.unique(tokens, return_inverse=True)
    context = np.append(np.searchsorted(words, END), word[:-1]) if len(word) else word
    pairs, pair = np.unique(context * len(words) + word, return_inverse=True)
    context, follows = np.divmod(pairs, max(1, len(words)))
    successor = (words[follows] >> np.uint64(32)).astype(np.uint32)
    part = successor.astype(np.uint64) % (counts[context] // SPLIT_CONTEXT + 1).astype(np.uint64)
    key = mix(words[context] + part * np.uint64(0xD6E8FEB86659FD93))
    order = np.lexsort((successor, key))
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return key[order], successor[order], counts[context[order]], place[pair], word, sizes


def _in_order(answers: pa.Table, column: str, kind: type) -> np.ndarray:
    """Answers of all owners in order of what was sent to them."""
    answers = answers.filter(pc.is_valid(answers[column])).sort_by("owner")
    return _joined(answers[column], kind)


def word_counts(texts: DataFrame, owners: int) -> DataFrame:
    """How often each distinct token of a chunk was learned in the whole corpus, in order of its hash.

    Every row also has the corpus's n_tokens, n_words (distinct), once and twice
    (words that were learned so often).
    """

    def send(rows: pa.Table) -> pa.Table:
        tokens, sizes = _tokens(rows)
        learned = np.repeat(~rows["held_out"].to_numpy(), sizes)
        words, word = np.unique(tokens, return_inverse=True)
        counts = np.bincount(word, weights=learned, minlength=len(words)).astype(np.int64)
        return pa.table(_spread(rows["chunk"][0].as_py(), owner_of(words, owners), words, counts), ["chunk", "owner", "words", "counts"])

    def total(rows: pa.Table) -> pa.Table:
        words, word = np.unique(_joined(rows["words"], np.uint64), return_inverse=True)
        totals = np.bincount(word, weights=_joined(rows["counts"], np.int64), minlength=len(words)).astype(np.int64)
        ends = np.cumsum([len(x) // 8 for x in rows["words"].to_pylist()])
        parts = [x.tobytes() for x in np.split(totals[word], ends[:-1])]
        known = [int(totals.sum()), *[int(np.sum(x)) for x in (totals > 0, totals == 1, totals == 2)]]
        n = len(parts)
        return pa.table(
            [[*rows["chunk"].to_pylist(), None], [rows["owner"][0].as_py()] * (n + 1), [*parts, None], *[[0] * n + [x] for x in known]],
            schema=pa.schema([("chunk", pa.int64()), ("owner", pa.int64()), ("counts", pa.binary()), *[(x, pa.int64()) for x in names]]),
        )

    names = ["n_tokens", "n_words", "once", "twice"]
    sent = texts.groupBy("chunk").applyInArrow(send, "chunk long, owner long, words binary, counts binary")
    totals = sent.groupBy("owner").applyInArrow(total, "chunk long, owner long, counts binary, " + ", ".join(f"{x} long" for x in names))
    corpus = totals.where("chunk is null").agg(*[F.sum(x).alias(x) for x in names])
    return totals.where("chunk is not null").drop(*names).join(F.broadcast(corpus))  # corpus is one row


def word_pairs(texts: DataFrame, counts: DataFrame, owners: int) -> DataFrame:
    """Distinct pairs of each chunk by owner, with how often the chunk's learned texts hold them."""

    def send(rows: pa.Table, answers: pa.Table) -> pa.Table:
        known = _in_order(answers, "counts", np.int64)
        key, successor, seen, pair, _, sizes = _chunk_pairs(rows, known)
        learned = np.repeat(~rows["held_out"].to_numpy(), sizes)
        held = np.bincount(pair, weights=learned, minlength=len(key)).astype(np.uint32)
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, np.int64)
        owner = owner_of(key, owners)
        rows_of = _spread(rows["chunk"][0].as_py(), owner[first], key[first], seen[first], np.diff(np.append(first, len(key))).astype(np.uint32))
        return pa.table([*rows_of, *_spread(0, owner, successor, held)[2:]], ["chunk", "owner", "contexts", "seen", "sizes", "successors", "counts"])

    return texts.groupBy("chunk").cogroup(counts.groupBy("chunk")).applyInArrow(send, PAIRS)


def build_part(rows: pa.Table, share: float) -> Part:
    """One part of the trie, from the pairs that all chunks sent to its owner."""
    contexts, sizes = _joined(rows["contexts"], np.uint64), _joined(rows["sizes"], np.uint32)
    seen, counts = _joined(rows["seen"], np.int64), _joined(rows["counts"], np.uint32)
    keys, context = np.unique(contexts, return_inverse=True)
    often = np.zeros(len(keys), np.int64)
    often[context] = seen
    pair = np.repeat(context, sizes).astype(np.uint64) << np.uint64(32) | _joined(rows["successors"], np.uint32)
    learned = counts > 0
    pairs, place = np.unique(pair[learned], return_inverse=True)
    total = np.bincount(place, weights=counts[learned], minlength=len(pairs))
    owner = (pairs >> np.uint64(32)).astype(np.int64)
    level = np.log10(share * total / np.maximum(1, often[owner]))
    codes = np.clip(np.rint(255 - level * 254 / LOWEST), 1, 255).astype(np.uint8)
    pointers = Pointers.pack(np.searchsorted(owner, np.arange(len(keys) + 1)))
    return Part(keys, pointers, pairs.astype(np.uint32), codes)


def look_up(pairs: DataFrame, share: float = 0.4) -> DataFrame:
    """The code of every pair that a chunk sent, in its order.

    Each part of the trie is built and asked in the task that its pairs are sent to,
    so the model itself is never shuffled.
    """

    def find(asked: pa.Table) -> pa.Table:
        part = build_part(asked, share)
        found = []
        for row in asked.select(["contexts", "sizes", "successors"]).to_pylist():
            contexts, sizes, successors = (np.frombuffer(row[x], kind) for x, kind in (("contexts", np.uint64), ("sizes", np.uint32), ("successors", np.uint32)))
            found.append(part.find(contexts, sizes, successors).tobytes())
        return pa.table([asked["chunk"], asked["owner"], pa.array(found, pa.binary())], ["chunk", "owner", "codes"])

    return pairs.groupBy("owner").applyInArrow(find, "chunk long, owner long, codes binary")


def score_texts(docs: DataFrame, held_out: Column, share: float = 0.4) -> DataFrame:
    """Log10 probability of every text under a model learned from those that are not held out.

    docs has doc_id and text; other columns are ignored.  Words are compared with A-Z
    in lower case, and every text ends with one more token; a null or empty text is
    that token alone.  Returns doc_id, held_out (null counts as false), n_tokens,
    n_known (tokens that were learned), train_tokens, base_score (single words with
    one added to each count, words not known being one more word) and score.  Every
    row is a text of its own, repeated ids included.
    """
    chunks = deal(docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out")))
    counts = word_counts(chunks.rows, chunks.owners)
    pairs = word_pairs(chunks.rows, counts, chunks.owners)
    codes = look_up(pairs, share)

    def score(rows: pa.Table, answers: pa.Table) -> pa.Table:
        corpus = answers.filter(pc.is_valid(answers["n_tokens"])).slice(0, 1).to_pylist()[0]
        known = _in_order(answers, "counts", np.int64)
        _, _, _, pair, word, sizes = _chunk_pairs(rows, known)
        codes = _in_order(answers, "codes", np.uint8).astype(np.float64)
        discount = (corpus["once"] + 1) / (corpus["once"] + 2 * corpus["twice"] + 2)
        n = max(1, corpus["n_tokens"])
        single = np.where(known > 0, known - discount, max(discount, discount * corpus["n_words"])) / n
        together = np.where(codes > 0, 10 ** ((255 - codes) * LOWEST / 254), 0)
        first = np.cumsum(sizes) - sizes
        often = known[word]
        context = np.roll(often, 1)  # a chunk's last token is END, which also comes before its first
        backed_off = np.where(context > 0, 1 - share, 1.0) * single[word]
        return pa.table(
            [
                rows["doc_id"],
                rows["held_out"],
                sizes,
                np.add.reduceat((often > 0).astype(np.int64), first),
                np.full(len(sizes), corpus["n_tokens"]),
                np.add.reduceat(np.log10(often + 1.0), first) - sizes * np.log10(corpus["n_tokens"] + corpus["n_words"] + 1),
                np.add.reduceat(np.log10(together[pair] + backed_off), first),
            ],
            ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
        )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return chunks.cogrouped(score, schema, counts.unionByName(codes, allowMissingColumns=True))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all documents; a seventh of them, chosen by id, is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(spark.read.parquet(f"{folder}/documents.parquet"), held_out)
