"""SentencePiece encoding and decoding with merge-type vocabularies.

Symbols start as characters.  An agenda holds the adjacent pairs that form a piece
of the vocabulary, best score first and leftmost among equals; the best pair is
merged until none is left.  Text between spaces never merges across a space, so
each distinct stretch is encoded once and remembered.  Short stretches run their
agendas side by side in arrays, long ones use a heap.  Every new stretch of an
Arrow batch is checked against the sentencepiece library.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.llm.storage import tokenizer_file

SPACE = "▁"
REMEMBERED = 400_000
LONG = 48


class PieceCodec:
    """Encodes and decodes text with the pieces and scores of a merge-type model."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.library.get_piece_size()
        pieces = [self.library.id_to_piece(i) for i in range(size)]
        special = {i for i in range(size) if self.library.is_byte(i) or self.library.is_control(i) or self.library.is_unknown(i)}
        self.symbols = {p: i for i, p in enumerate(pieces) if i not in special}
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.symbols):
            raise ValueError("pieces with a space after other characters can't be encoded stretch by stretch")
        scores = [self.library.get_score(i) for i in self.symbols.values()]
        self.rank = np.zeros(size, np.int64)
        self.rank[list(self.symbols.values())] = np.unique(np.negative(scores), return_inverse=True)[1]
        self.bytes = {int(pieces[i][3:5], 16): i for i in special if self.library.is_byte(i)}
        self.text = [p.replace(SPACE, " ").encode() for p in pieces]
        for byte, i in self.bytes.items():
            self.text[i] = bytes([byte])
        self.names = list(map(str, range(size)))
        for char in sorted({c for p in self.symbols for c in p} - self.symbols.keys()):
            self.symbols[char] = len(self.symbols) + len(special)  # a character without a piece that larger pieces hold
        self.size = size
        self.char = np.full(0x110000, -1, np.int64)
        merges = {}
        for piece, i in self.symbols.items():
            if len(piece) == 1:
                self.char[ord(piece)] = i
            for cut in range(1, len(piece)):
                pair = self.symbols.get(piece[:cut]), self.symbols.get(piece[cut:])
                if None not in pair:
                    merges[pair[0] << 32 | pair[1]] = i
        self.pairs = np.array(sorted(merges), np.int64)
        self.merged = np.array([merges[k] for k in self.pairs.tolist()], np.int64)
        self.ids: dict[str, str] = {}
        self.decoded: dict[str, str] = {}

    def _piece_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that two symbols form, or -1."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where((self.pairs[at] == keys) & (left >= 0) & (right >= 0), self.merged[at], -1)

    def _agendas(self, stretches: list[str]) -> list[list[int]]:
        """Encode many short stretches; each step merges the best pair of every stretch that has one."""
        chars = np.frombuffer("".join(stretches).encode("utf-32-le"), np.uint32).astype(np.int64)
        owner = np.repeat(np.arange(len(stretches)), [len(x) for x in stretches])
        symbol = np.where(self.char[chars] >= 0, self.char[chars], -1 - chars)
        pair = np.full(len(symbol), -1)
        pair[:-1] = np.where(owner[1:] == owner[:-1], self._piece_of(symbol[:-1], symbol[1:]), -1)
        ended = []
        never = np.int64(2**62)
        while len(symbol):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            order = np.where(pair >= 0, self.rank[pair] << 32 | np.arange(len(pair)), never)
            best = np.minimum.reduceat(order, starts)
            over = np.repeat(best == never, np.diff(np.append(starts, len(symbol))))
            ended.append((owner[over], symbol[over]))
            at = best[best != never] & 0xFFFFFFFF
            symbol[at] = pair[at]
            stay = ~over
            stay[at + 1] = False
            place = np.cumsum(stay) - 1
            symbol, owner, pair = symbol[stay], owner[stay], pair[stay]
            at = place[at]
            for i in (at, at[at > 0] - 1):
                after = np.minimum(i + 1, len(symbol) - 1)
                pair[i] = np.where((after > i) & (owner[after] == owner[i]), self._piece_of(symbol[i], symbol[after]), -1)
        owners, symbols = (np.concatenate(x) for x in zip(*ended, strict=True))
        order = np.argsort(owners, kind="stable")
        flat = symbols[order].tolist()
        ends = np.cumsum(np.bincount(owners, minlength=len(stretches))).tolist()
        encoded = [flat[a:b] for a, b in zip([0, *ends], ends, strict=False)]
        for i in np.unique(owners[(symbols < 0) | (symbols >= self.size)]).tolist():
            encoded[i] = self._spelled(encoded[i])
        return encoded

    def _heap(self, stretch: str) -> list[int]:
        """Encode one stretch of any length with a heap of pairs."""
        text = list(stretch)
        after = list(range(1, len(text) + 1))
        before = list(range(-1, len(text) - 1))
        agenda: list[tuple[int, int, str, str]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(text) and (piece := self.symbols.get(text[i] + text[after[i]], self.size)) < self.size:
                heapq.heappush(agenda, (int(self.rank[piece]), i, text[i], text[after[i]]))

        for i in range(len(text)):
            offer(i)
        while agenda:
            _, i, left, right = heapq.heappop(agenda)
            j = after[i]
            if text[i] != left or j >= len(text) or text[j] != right:
                continue
            text[i], text[j], after[i] = left + right, "", after[j]
            if after[i] < len(text):
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return self._spelled([self.symbols.get(x, -1 - ord(x[0])) for x in text if x])

    def _spelled(self, symbols: list[int]) -> list[int]:
        """Ids of symbols; characters without a piece become their UTF-8 bytes."""
        chars = {i: c for c, i in self.symbols.items() if i >= self.size} if max(symbols) >= self.size else {}
        return [i for x in symbols for i in ([x] if 0 <= x < self.size else [self.bytes[b] for b in (chars.get(x) or chr(-1 - x)).encode()])]

    def learn(self, stretches: Sequence[str]) -> None:
        """Encode and decode stretches not met before, each given without its first space, and check them."""
        new = [x for x in set(stretches) if x not in self.ids]
        short = [x for x in new if len(x) < LONG]
        found = dict(zip(short, self._agendas([SPACE + x.replace(" ", SPACE) for x in short]) if short else [], strict=True))
        found |= {x: self._heap(SPACE + x.replace(" ", SPACE)) for x in new if len(x) >= LONG}
        for x, ids in found.items():
            text = b"".join([self.text[i] for i in ids]).decode("utf-8", "replace")[1:]
            self.ids[x], self.decoded[x] = ",".join([self.names[i] for i in ids]), x if text == x else text
        checked = [x for x in new if x]  # the library gives an empty text no space of its own
        expected = self.library.encode(checked, num_threads=1) if checked else []
        for x, ids, text in zip(checked, expected, self.library.decode(expected, num_threads=1) if checked else [], strict=True):
            if found[x] != ids or self.decoded[x] != text:
                raise ValueError(f"the sentencepiece library encodes {x!r} otherwise")

    def run(self, text: str) -> tuple[str, str]:
        """Comma-joined ids of a text, and the text decoded from them."""
        stretches = split(text)
        return ",".join(map(self.ids.__getitem__, stretches)), " ".join(map(self.decoded.__getitem__, stretches))


@lru_cache(maxsize=1)
def piece_codec(model: bytes) -> PieceCodec:
    """The Python worker's codec for a model, which keeps the stretches it has learnt from one task to the next."""
    return PieceCodec(model)


def split(text: str) -> list[str]:
    """Stretches that begin at a space, without that space; further spaces stay with what follows them."""
    text = text.replace(SPACE, " ")
    if not text:
        return []
    if "  " in text or text[0] == " ":
        return [x[1:] for x in re.findall(" +[^ ]*", " " + text)]
    return text.split(" ")


def encode_and_decode(docs: DataFrame, model: bytes) -> DataFrame:
    """Token ids of every text and the text decoded from them.

    docs has doc_id and text; other columns are ignored.  Returns doc_id, ids
    (decimal ids joined by commas, without begin or end ids) and decoded.  A null
    or empty text has no ids and decodes to an empty text.  Every row gives one
    row, repeated ids included.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(model)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = [x or "" for x in part["text"].to_pylist()]
                if len(codec.ids) > REMEMBERED:
                    codec.ids, codec.decoded = {}, {}
                codec.learn([x for text in texts for x in split(text)])
                ids, decoded = zip(*map(codec.run, texts), strict=True)
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(ids, pa.string()), pa.array(decoded, pa.string())], ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids string, decoded string")


def piece_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's token count and digests of its ids and of the text decoded from them."""
    return digests(encode_and_decode(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file("piece_bpe_32k.model", tokenizers)))


def digests(encoded: DataFrame) -> DataFrame:
    """Token count, and SHA-256 of the ids and the decoded text, of encoded documents."""
    n_tokens = F.when(F.col("ids") == "", 0).otherwise(F.length("ids") - F.length(F.translate("ids", ",", "")) + 1)
    return encoded.select("doc_id", n_tokens.cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
