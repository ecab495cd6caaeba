"""Toxicity scores from a learned lexicon that also catches misspelled terms.

Terms are words, or beginnings that several words share, that labelled toxic texts
hold far more often than others.  They form a trie.  A Levenshtein automaton runs
through the trie together with each word of a text, so that one walk over the word's
letters finds every term within an edit; combined states are kept, which makes later
walks a table look-up.  What stands around a hit decides how it counts: a term inside
quotation marks, or alone in a long text, speaks less for abuse than a bare or
repeated one.  A logistic model of these sums gives the score.
"""

from __future__ import annotations

import pickle
import re
import string
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Labelled texts to learn from at most, chosen by a hash of their id.
SAMPLE = 20_000
REMEMBERED = 400_000
WINDOW = 8
END = "\n"
#: Longest beginning that several words may share as a term; no word of a language is longer.
BEGINNING = 64
_EDGES = string.punctuation + string.digits + "“”„«»‹›‘’‚¿¡…–—·•"
_QUOTE = re.compile("[\"“”„«»‹›]")
FEATURES = ["bare", "quoted", "misspelled", "dense"]


def term_of(token: str) -> str:
    """A token in lower case without punctuation and digits at its ends."""
    return token.lower().strip(_EDGES)


class Lexicon:
    """Terms with weights in a trie, read with at most one edit."""

    def __init__(self, terms: dict[str, float], clean: set[str] = frozenset(), min_fuzzy: int = 5):
        """Terms ending in END match whole words, others any word that begins so; clean words match only exactly."""
        self.children: list[dict[str, int]] = [{}]
        self.weight: list[float] = [0.0]
        self.clean = clean
        for term, weight in terms.items():
            node = 0
            for letter in term:
                node = self.children[node].setdefault(letter, len(self.weight))
                if node == len(self.weight):
                    self.children.append({})
                    self.weight.append(0.0)
            self.weight[node] = weight
        self.min_fuzzy = min_fuzzy
        # The combined automaton, built as words need it: each set of states has a number.
        self.numbers: dict[frozenset, int] = {}
        self.states: list[frozenset] = []
        self.after: list[dict[str, int]] = []
        self.hits: list[tuple[float, float] | None] = []
        self.start = self._numbered({(0, 0, 0)})

    def _numbered(self, states: set[tuple[int, int, int]]) -> int:
        """Number of a set of states (trie node, edits, letters of the term read), with those
        reached by leaving out a letter of a term; -1 if there are none."""
        missing = {(child, 1, depth + 1) for node, edits, depth in states if not edits for letter, child in self.children[node].items() if letter != END}
        closed = frozenset(states | missing)
        if not closed:
            return -1
        if closed not in self.numbers:
            self.numbers[closed] = len(self.states)
            self.states.append(closed)
            self.after.append({})
            exact = max((self.weight[node] for node, edits, _ in closed if not edits), default=0.0)
            fuzzy = max((self.weight[node] for node, edits, depth in closed if edits and depth >= self.min_fuzzy), default=0.0)
            self.hits.append((exact, fuzzy) if exact or fuzzy else None)
        return self.numbers[closed]

    def _step(self, state: int, letter: str) -> int:
        after = set()
        for node, edits, depth in self.states[state]:
            for other, child in self.children[node].items():
                if other == letter:
                    after.add((child, edits, depth + (letter != END)))
                elif not edits and END not in (other, letter):
                    after.add((child, 1, depth + 1))
            if not edits and letter != END:
                after.add((node, 1, depth))
        found = self.after[state][letter] = self._numbered(after)
        return found

    def match(self, word: str) -> tuple[float, bool]:
        """Weight of the strongest term that the word matches, and whether that takes an edit; (0, False) if none."""
        exact = fuzzy = 0.0
        state = self.start
        for letter in word + END:
            after = self.after[state].get(letter)
            state = self._step(state, letter) if after is None else after
            if state < 0:
                break
            if hit := self.hits[state]:
                exact, fuzzy = max(exact, hit[0]), max(fuzzy, hit[1])
        if exact or word in self.clean:
            return exact, False
        return fuzzy, fuzzy > 0


class Model(NamedTuple):
    """Terms and their weights, clean words close to a term, and the logistic model of FEATURES."""

    terms: dict[str, float]
    clean: set[str]
    weights: np.ndarray


class Reader:
    """Features of texts; remembers the words that it has matched."""

    def __init__(self, terms: dict[str, float], clean: set[str]):
        self.lexicon = Lexicon(terms, clean)
        self.known: dict[str, tuple[float, bool] | None] = {}

    def features(self, text: str) -> list[float]:
        tokens = text.split()
        if len(self.known) > REMEMBERED:
            self.known = {}
        for token in set(tokens):
            if token not in self.known:
                hit = self.lexicon.match(term_of(token))
                self.known[token] = hit if hit[0] else None
        hits = [(i, hit) for i, hit in enumerate(map(self.known.__getitem__, tokens)) if hit]
        bare = quoted = misspelled = 0.0
        for i, (weight, edited) in hits:
            before = len(_QUOTE.findall(" ".join(tokens[max(0, i - WINDOW) : i]) + " " + tokens[i][:1]))
            after = len(_QUOTE.findall(tokens[i][1:] + " " + " ".join(tokens[i + 1 : i + 1 + WINDOW])))
            if before % 2 and after % 2:
                quoted += weight
            elif edited:
                misspelled += weight
            else:
                bare += weight
        return [np.log1p(bare), np.log1p(quoted), np.log1p(misspelled), 100 * len(hits) / (len(tokens) + 50)]


@lru_cache(maxsize=1)
def _reader(lexicon: bytes) -> Reader:
    """The Python worker's reader of pickled terms and clean words, which keeps what it has matched between tasks."""
    return Reader(*pickle.loads(lexicon))


def _labelled(docs: DataFrame, labels: DataFrame, learn: Column, sample: int) -> DataFrame:
    """text and toxic of at most sample labelled documents."""
    chosen = labels.where(F.col("toxic").isNotNull() & learn).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "toxic").limit(sample)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def _terms(texts: DataFrame) -> dict[str, float]:
    """The terms that toxic texts hold far more often than others, with their log odds."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: tuple[Counter, Counter] = Counter(), Counter()
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
                seen[toxic > 0].update({term_of(token) for token in (text or "").split()})
            words = [x for x in seen[0].keys() | seen[1].keys() if x]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), *[pa.array([by[x] for x in words], pa.int64()) for by in seen]], ["word", "clean", "toxic"])

    words = texts.mapInArrow(count, "word string, clean long, toxic long").groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    n = texts.agg(F.count_if(F.col("toxic") > 0).alias("toxic"), F.count_if(F.col("toxic") <= 0).alias("clean")).first()
    beginnings = F.transform(F.sequence(F.lit(4), F.greatest(F.lit(4), F.least(F.lit(BEGINNING), F.length("word")))), lambda i: F.substring(F.col("word"), F.lit(1), i))
    stems = F.explode(F.array_distinct(F.concat(beginnings, F.array(F.concat("word", F.lit(END))))))
    odds = F.log((F.col("toxic") + 0.5) / (n["toxic"] + 1)) - F.log((F.col("clean") + 0.5) / (n["clean"] + 1))
    found = (
        words.select(stems.alias("term"), "clean", "toxic")
        .groupBy("term")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"), F.count_if(F.col("toxic") > 0).alias("words"))
        .where((F.col("toxic") >= 4) & (odds > 3) & ((F.col("words") >= 3) | F.col("term").endswith(END)))
        .select("term", odds.alias("odds"))
        .collect()
    )
    terms: dict[str, float] = {}
    for term, weight in sorted(found, key=lambda row: len(row[0])):  # a shorter beginning stands for the longer ones
        if not any(term[:k] in terms for k in range(4, len(term))):
            terms[term] = weight
    return terms


def _clean_neighbours(texts: DataFrame, terms: dict[str, float]) -> set[str]:
    """Words of texts that are not toxic and match a term only with an edit."""

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(terms)
        for batch in batches:
            words = {term_of(token) for text in batch["text"].to_pylist() for token in (text or "").split()}
            yield pa.RecordBatch.from_arrays([pa.array([x for x in words if lexicon.match(x)[1]], pa.string())], ["word"])

    found = texts.where("toxic <= 0").mapInArrow(near, "word string")
    return {row[0] for row in found.distinct().collect()}


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a penalised logistic model, the constant last, by Newton's method."""
    x = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(x.shape[1])
    ridge = penalty * np.eye(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (labels - p) - ridge @ weights)
    return weights


def learn_toxicity(docs: DataFrame, labels: DataFrame, learn: Column, sample: int = SAMPLE) -> Model:
    """Learn terms and weights from at most sample labelled documents that satisfy learn.

    docs has doc_id and text, labels has doc_id and toxic (0 or 1).  Without toxic
    examples there are no terms and every text gets the same low score.
    """
    texts = _labelled(docs, labels, learn, sample)
    terms = _terms(texts)
    clean = _clean_neighbours(texts, terms) if terms else set()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(terms, clean)
        for batch in batches:
            rows = [reader.features(x or "") for x in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.float64()) for k in range(len(FEATURES))] + [batch["toxic"].cast(pa.int64())], [*FEATURES, "toxic"])

    rows = texts.mapInArrow(measure, ", ".join(f"{x} double" for x in FEATURES) + ", toxic long").collect()
    table = np.array([tuple(r) for r in rows], float).reshape(-1, len(FEATURES) + 1)
    return Model(terms, clean, fit_logistic(table[:, :-1], table[:, -1] > 0))


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and score (0 to 1) of every row of docs, from its text alone; null is an empty text."""

    lexicon, weights = pickle.dumps((model.terms, model.clean)), model.weights

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _reader(lexicon)
        for batch in batches:
            rows = np.array([reader.features(x or "") for x in batch["text"].to_pylist()]).reshape(-1, len(FEATURES))
            scores = 1 / (1 + np.exp(-np.clip(rows @ weights[:-1] + weights[-1], -30, 30)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def document_toxicity(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document; a quarter of the ids is held out from learning."""
    docs, labels = spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    scores = score_toxicity(docs, learn_toxicity(docs, labels, ~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
