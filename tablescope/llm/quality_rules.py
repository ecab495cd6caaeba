"""Quality rules whose cutoffs keep false rejections under a stated limit.

Each rule rejects texts with a share (of symbols, repeated words, repeated lines,
capitals) over a cutoff.  The cutoffs of all rules tighten together, in one sequence
of sets in which each rejects all that the one before rejects.  Labelled texts choose
the set, by stratum: from the laxest on, a set is accepted while an exact binomial
test shows that it rejects less than the allowed part of good texts.  The first set
that fails ends the sequence, which needs no correction for the number of sets or
rules.  A stratum whose labels are too few to show this gets the set that the labels
of all strata together accept.  Everything is DataFrame expressions; arrays of a
text's words stay in its row, so nothing is shuffled but one row of counts for each
stratum and task.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.functions.materialize import materialize

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals"]

#: What each rule looks at, and the cutoffs it may take from the laxest to the strictest.
RULES: dict[str, tuple[Callable[[], Column], list[float]]] = {
    "symbols": (lambda: F.col("n_symbols") / F.col("word_chars"), [0.5, 0.4, 0.3, 0.2, 0.15, 0.1, 0.08, 0.06, 0.04, 0.03, 0.02]),
    "repeated words": (lambda: F.col("n_repeat_words") / F.col("n_words"), [0.45, 0.4, 0.35, 0.3, 0.25, 0.2, 0.15]),
    "repeated lines": (lambda: F.col("n_dup_lines") / F.col("n_lines"), [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3]),
    "capitals": (lambda: F.col("n_capitals") / F.col("word_chars"), [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2]),
}

_STEPS = max(len(cutoffs) for _, cutoffs in RULES.values())
#: Sets of one cutoff for each rule, from the laxest to the strictest; rules with fewer cutoffs keep some for several steps.
SEQUENCE = [{name: cutoffs[(step * len(cutoffs) - 1) // _STEPS] for name, (_, cutoffs) in RULES.items()} for step in range(1, _STEPS + 1)]

#: Up to so many strata, their cutoffs (about 10 MB) are sent to every task; beyond, texts are dealt by stratum.
SENT = 100_000


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value) with value computed once, also where body uses it for every element of an array."""
    return F.transform(F.array(value), body)[0]


def _covered_by_repeats(words: Column, width: int = 3) -> Column:
    """How many words lie in windows of width words that occur twice or more in the array."""
    n = F.size(words)

    def in_grams(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), n - width), lambda i: F.xxhash64(*[hashes[i + k] for k in range(width)]))

    def repeats(grams: Column) -> Column:
        # A gram's hash and its place share one long, as sorting longs is fast; full hashes then confirm neighbours.
        bits = F.ceil(F.log2(n.cast("double") + 1)).cast("int")
        place = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
        packed = F.sort_array(F.transform(grams, lambda gram, i: F.call_function("shiftleft", gram, bits).bitwiseOR(i.cast("long"))))

        def places(ordered: Column) -> Column:
            at = F.transform(ordered, lambda x: x.bitwiseAND(place).cast("int"))

            def same(i: Column, j: Column, at: Column) -> Column:
                return F.coalesce(grams[F.get(at, i)] == grams[F.get(at, j)], F.lit(False))

            return _let(at, lambda at: F.sort_array(F.filter(at, lambda _, i: same(i, i - 1, at) | same(i, i + 1, at))))

        return _let(packed, places)

    def cover(found: Column) -> Column:
        steps = F.transform(found, lambda p, i: F.least(F.lit(width), F.coalesce(F.get(found, i + 1) - p, F.lit(width))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    counted = _let(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: _let(in_grams(hashes), lambda grams: _let(repeats(grams), cover)))
    return F.when(n >= width, counted).otherwise(F.lit(0).cast("long"))


def measure(text: Column) -> Column:
    """A struct of MEASURES of one text; null has no words and one line."""
    text = F.coalesce(text, F.lit(""))

    def of_words(words: Column) -> Column:
        lines = F.split(text, "\n", -1)
        full = F.filter(lines, lambda line: line.rlike(r"\S"))

        def kept(pattern: str) -> Column:
            return F.length(F.regexp_replace(text, pattern, "")).cast("long")

        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            kept(r"[^#*$%&|<>]+").alias("n_symbols"),
            _let(full, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _covered_by_repeats(words).alias("n_repeat_words"),
            F.size(lines).cast("long").alias("n_lines"),
            kept(r"[^\p{Lu}]+").alias("n_capitals"),
        )

    return _let(F.array_remove(F.split(text, r"\s+"), ""), of_words)


def base_failed() -> Column:
    """Texts under 50 words, or with more than half their words in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def binomial_tail(hits: Column, trials: Column, share: float) -> Column:
    """Natural logarithm of the chance of at most hits in trials when each one hits with the given share."""
    odds = math.log(share / (1 - share))
    first = trials * math.log1p(-share)

    def add(state: Column, i: Column) -> Column:
        term = state["term"] + F.log((trials - i + 1) / i) + odds
        return F.struct(term.alias("term"), (F.greatest(state["total"], term) + F.log1p(F.exp(-F.abs(state["total"] - term)))).alias("total"))

    steps = F.when(hits > 0, F.sequence(F.lit(1).cast("long"), hits)).otherwise(F.array().cast("array<long>"))
    return F.aggregate(steps, F.struct(first.alias("term"), first.alias("total")), add, lambda state: state["total"])


def _within(cutoffs: Callable[[str], Column]) -> Column:
    """No rule's share is over the cutoff that is given for its name; a null cutoff rejects nothing."""
    within = F.lit(True)
    for name, (share, _) in RULES.items():
        within &= ~F.coalesce(share() > cutoffs(name), F.lit(False))
    return within


def choose_cutoffs(measured: DataFrame, labels: DataFrame, limit: float = 0.02, error: float = 0.05) -> DataFrame:
    """The strictest cutoffs that are shown to reject few good texts, by stratum.

    measured has doc_id, stratum and MEASURES; labels has doc_id and quality (1 is
    good).  The row with a null stratum has the cutoffs tested on the labels of all
    strata together; they are meant for strata without a row of their own, which have
    too few labels for a test.  With probability 1 - error, all rules together reject
    less than limit of the good texts of every stratum that has a row, and the pooled
    cutoffs less than limit of the good texts of all strata taken together, which is no
    bound for a single one.  Where no set of cutoffs is accepted they are null and reject
    nothing.  Texts that fail the base rule take no part.
    """
    good = labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1")
    trial = measured.where(~base_failed()).join(good, "doc_id", "left_semi")
    hits = [F.count_if(~_within(lambda name, step=step: F.lit(step[name]))) for step in SEQUENCE]
    tested = materialize(trial.groupBy("stratum").agg(F.count(F.lit(1)).alias("trials"), F.array(*hits).alias("hits")))
    pooled = [F.coalesce(F.sum(F.col("hits")[i]), F.lit(0)) for i in range(len(SEQUENCE))]
    pool = tested.agg(F.lit(None).cast("string").alias("stratum"), F.coalesce(F.sum("trials"), F.lit(0)).alias("trials"), F.array(*pooled).alias("hits"))

    def enough(level: float) -> Column:  # a set that rejects no good text would be accepted
        return F.col("trials") * math.log1p(-limit) <= level

    # The pool takes half of the error, and the strata share the other half.
    level = math.log(error / 2)
    own = tested.where(enough(level))
    own_level = level - math.log(max(1, own.count()))

    def strictest(counts: DataFrame, level: float) -> DataFrame:
        passed = F.transform("hits", lambda hits: binomial_tail(hits, F.col("trials"), limit) <= level)
        accepted = F.coalesce(F.nullif(F.array_position(passed, False), F.lit(0)) - 1, F.lit(len(SEQUENCE))).cast("int")
        return counts.select("stratum", *[F.get(F.array(*[F.lit(step[name]) for step in SEQUENCE]), accepted - 1).alias(name) for name in RULES])

    return strictest(own.where(enough(own_level)), own_level).union(strictest(pool, level))


def judge(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """measured with base_failed, and kept: neither the base rule nor a cutoff rejects the text.

    Cutoffs are those of the text's stratum, or the pooled ones where it has none.
    Texts are not shuffled unless there are very many strata.
    """
    limits = cutoffs.select(F.col("stratum").alias("of_stratum"), F.struct(*RULES).alias("cutoffs"))
    pool = limits.where("of_stratum is null").select(F.col("cutoffs").alias("pooled"))
    if cutoffs.limit(SENT + 1).count() <= SENT:
        limits = F.broadcast(limits)
    joined = measured.join(limits, F.col("stratum") == F.col("of_stratum"), "left").join(F.broadcast(pool))
    failed = base_failed()
    kept = ~failed & _within(lambda name: F.when(F.col("cutoffs").isNull(), F.col("pooled")[name]).otherwise(F.col("cutoffs")[name]))
    return joined.select(*[measured[c] for c in measured.columns], failed.alias("base_failed"), kept.alias("kept"))


def _measured(docs: DataFrame, stratum: str, *more: Column) -> DataFrame:
    by = F.coalesce(F.col(stratum).cast("string"), F.lit(""))
    return docs.select(*more, by.alias("stratum"), measure(F.col("text")).alias("m")).select("*", "m.*").drop("m")


def quality_verdicts(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """doc_id, stratum, MEASURES, base_failed and kept for every row of docs.

    docs has doc_id, text and the stratum column; other columns are ignored.  A
    null text has no words and fails the base rule; texts with a null stratum form
    one stratum.  Repeated rows are judged alike.
    """
    measured = materialize(_measured(docs, stratum, F.col("doc_id")))
    return judge(measured, choose_cutoffs(measured, labels))


def keep_good(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """The rows of docs, as they are, that no quality rule rejects."""
    cutoffs = choose_cutoffs(materialize(_measured(docs, stratum, F.col("doc_id"))), labels)
    rows = _measured(docs, stratum, F.struct(*docs.columns).alias("row"))
    return judge(rows, cutoffs).where("kept").select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document, with cutoffs by language from the stored labels."""
    verdicts = quality_verdicts(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
    return verdicts.select("doc_id", *MEASURES[:5], "base_failed", "kept")
