"""How the word use of each source differs from that of others in its language.

Term counts are kept as run-length columns.  A stretch of the vocabulary is ordered so
that terms with equal counts stand together; each source's counts then form few runs.
Two sources are compared where their runs overlap, once for each overlap instead of
once for each term.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablescope.llm.storage import fresh_folder

#: Terms that a task counts before it passes them on.
HELD = 400_000
#: Shares are whole numbers of billionths.
SCALE_DIGITS = 9

# Bytes of terms: letters in lower case and all bytes beyond ASCII.  All others separate terms.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Uses and documents of every term by language and source; the empty term stands for the source itself."""
    uses: dict[tuple[str, str], Counter] = {}
    documents: dict[tuple[str, str], Counter] = {}

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), terms in uses.items():
            n = len(terms)
            own = documents[lang, source]
            columns = [pa.array([lang] * n), pa.array([source] * n), pa.array(list(terms), pa.binary()).cast(pa.string()), pa.array(list(terms.values()), pa.int64()), pa.array([own[x] for x in terms], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])
        uses.clear()
        documents.clear()

    for batch in batches:
        for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist(), strict=True):
            key = lang or "", source or ""
            if key not in uses:
                uses[key], documents[key] = Counter({b"": 0}), Counter()
            terms = (text or b"").translate(_TERM_BYTES).split()
            uses[key].update(terms)
            documents[key].update(set(terms))
        if sum(map(len, uses.values())) > HELD:
            yield from counted()
    yield from counted()


def vocabulary(docs: DataFrame, min_docs: int) -> DataFrame:
    """lang, term, counts (array of source and n) of the terms in at least min_docs documents of their language.

    The empty term has all sources of a language, with n = 0.
    """
    counted = docs.select("lang", "source", "text").mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
    # Dealt by term once: both sums then need no further shuffle.
    by_source = counted.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = by_source.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("counts"))
    return terms.where((F.col("docs") >= min_docs) | (F.col("term") == "")).select("lang", "term", "counts")


def share(count: np.ndarray, total: int, terms: int) -> np.ndarray:
    """1 + floor(10^9 * (count + 2) / (total + 2 * terms)), by long division that stays within 64 bits."""
    whole, rest = np.divmod(count + 2, total + 2 * terms)
    for _ in range(SCALE_DIGITS // 3):
        digits, rest = np.divmod(rest * 1000, total + 2 * terms)
        whole = whole * 1000 + digits
    return 1 + whole


def runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Values and ends of the runs of equal numbers."""
    ends = np.append(np.flatnonzero(np.diff(counts)) + 1, len(counts))
    return counts[ends - 1], ends


def run_divergence(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> int:
    """Sum of floor((p - q)^2 / (p + q)) over two run-length columns of shares p and q."""
    ends = np.union1d(a[1], b[1])
    p, q = (values[np.searchsorted(own, ends)] for values, own in (a, b))
    return int(((p - q) ** 2 // (p + q) * np.diff(ends, prepend=0)).sum())


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Divergence of every two sources over the terms of a batch."""
    for batch in batches:
        out: list[tuple] = []
        langs = batch["lang"].to_pylist()
        first = {lang: i for i, lang in reversed(list(enumerate(langs)))}
        terms, counts = batch["term"].to_pylist(), batch["counts"].to_pylist()
        for lang, i in first.items():
            groups, n_terms = batch["groups"][i].as_py(), batch["n_terms"][i].as_py()
            column = {x["source"]: k for k, x in enumerate(groups)}
            rows = [counts[k] for k in range(i, len(langs)) if langs[k] == lang and terms[k]]
            table = np.zeros((len(groups), len(rows)), np.int64)
            for k, row in enumerate(rows):
                for x in row:
                    table[column[x["source"]], k] = x["n"]
            table = table[:, np.lexsort(table)]
            columns = []
            for own, group in zip(table, groups, strict=True):
                values, ends = runs(own) if len(rows) else (own, np.zeros(0, np.int64))
                columns.append((share(values, group["total"], n_terms) if len(rows) else values, ends))
            for k, a in enumerate(columns):
                out += [(lang, groups[k]["source"], groups[m]["source"], run_divergence(a, columns[m])) for m in range(k + 1, len(columns))]
        columns = list(zip(*out, strict=True)) or [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, [pa.string()] * 3 + [pa.int64()], strict=True)], ["lang", "source", "item", "value"])


def divergence(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """lang, source, part, item, value, rank: how far each source is from others of its language, and by which terms.

    docs has text, lang and source; other columns are ignored and null counts as
    empty.  Terms are runs of letters A-Z, in lower case, and characters beyond ASCII;
    a language keeps those in at least min_docs of its documents.  With p and q the
    smoothed shares of a term in two groups, in billionths, the term adds
    (p - q)^2 / (p + q), rounded down.  Part 'pair' ranks all other sources of the
    language by their sums, 0 where no terms are kept.  Part 'term' ranks the top terms
    that the source uses more than its language does.  Equal values rank by item.  A
    table without rows gives none.
    """
    spark = docs.sparkSession
    path = fresh_folder(spark, "vocabulary")
    vocabulary(docs, min_docs).write.parquet(path)
    kept = spark.read.parquet(path)
    uses = kept.select("lang", "term", F.inline("counts"))
    totals = uses.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sizes = kept.groupBy("lang").agg(F.count(F.when(F.col("term") != "", 1)).alias("n_terms"))
    groups = totals.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("source", "total"))).alias("groups"), F.sum("total").alias("lang_total"))
    # One number for each source of a language.  The result has a row for every two of them, so this is always small.
    groups = F.broadcast(groups.join(sizes, "lang"))

    sums = kept.join(groups, "lang").select("lang", "term", "counts", "groups", "n_terms").mapInArrow(_compare, "lang string, source string, item string, value long")
    pairs = sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = pairs.unionByName(pairs.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))

    lang_uses = F.aggregate("counts", F.lit(0).cast("long"), lambda a, x: a + x["n"]).alias("lang_n")
    used = kept.where(F.col("term") != "").select("lang", "term", lang_uses, F.inline("counts")).where(F.col("n") > 0)
    used = used.join(groups, "lang").withColumn("total", F.filter("groups", lambda x: x["source"] == F.col("source"))[0]["total"])
    billion = f"CAST(1{'0' * SCALE_DIGITS} AS DECIMAL(10, 0))"
    used = used.withColumn("p", F.expr(f"1 + ({billion} * (n + 2)) DIV (total + 2 * n_terms)")).withColumn("q", F.expr(f"1 + ({billion} * (lang_n + 2)) DIV (lang_total + 2 * n_terms)"))
    terms = used.where("p > q").select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) DIV (p + q)").alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [x.withColumn("rank", F.row_number().over(order)) for x in (pairs, terms)]
    return ranked[0].withColumn("part", F.lit("pair")).unionByName(ranked[1].where(F.col("rank") <= top).withColumn("part", F.lit("term"))).select("lang", "source", "part", "item", "value", "rank")


def document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Divergence between the sources of all stored documents."""
    return divergence(spark.read.parquet(f"{folder}/documents.parquet"))
