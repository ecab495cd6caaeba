"""Packing, source divergence and whitening against brute force on small made-up rows, odd ones included."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tablescope.llm import packing, source_divergence, whitening
from tablescope.llm.byte_encoder import ByteEncoder
from tablescope.llm.polar_eigen import leading_components
from tablescope.llm.storage import tokenizer_file

# Made-up texts: runs of white space, marks, other scripts, special token names, null and empty.
ODD_TEXTS = [None, "", " ", "one", "a  b", " x", "x \n y", "a\n b", "it's 'really' so,'tis", "x" * 9000, "日本 ça été  b", "ab <|endoftext|> cd", "a b \n", "two words", "two words"]


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_str(tokenizer_file("byte_bpe_50k.json").decode())


def made_up_texts(n, longest, seed=3):
    rng = random.Random(seed)
    words = [f"Word{i}" for i in range(150)] + ["the", "of", "Ünï", "l'eau", "x1,", "\n"]
    return [" ".join(rng.choices(words, k=rng.randint(1, longest))) for _ in range(n)]


def test_words_encode_as_the_library_does(library):
    import pyarrow as pa

    encoder = ByteEncoder(tokenizer_file("byte_bpe_50k.json"), 7)
    for texts in (ODD_TEXTS, made_up_texts(50, 80), ODD_TEXTS[::-1]):  # the second time with known words
        expected = [[*library.encode(x or "", add_special_tokens=False).ids, 7] for x in texts]
        assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected


@pytest.mark.parametrize("length", [64, 100])
def test_packed_sequences_hold_every_token_once(spark, library, length):
    texts = ODD_TEXTS + made_up_texts(300, 120)
    rows = [(i if i else None, x, "clash") for i, x in enumerate(texts)] + [(5, texts[5], "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(3)
    pieces = packing.pack(docs, tokenizer_file("byte_bpe_50k.json"), 1, length).collect()
    tokens = {i: [*library.encode(x or "", add_special_tokens=False).ids, 1] for i, x, _ in rows}
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p["ids"], "<u4").tolist()
        assert ids == tokens[p["doc_id"]][p["start"] : p["start"] + len(ids)] and ids and p["doc_tokens"] == len(tokens[p["doc_id"]])
        by_doc[p["doc_id"]] += range(p["start"], p["start"] + len(ids))
        by_sequence[p["sequence_id"]].append((p["offset"], len(ids)))
    for i, x in tokens.items():
        assert Counter(by_doc[i]) == Counter(list(range(len(x))) * (2 if i == 5 else 1))
    sizes = []
    for parts in by_sequence.values():
        at = 0
        for offset, size in sorted(parts):
            assert offset == at
            at += size
        sizes.append(at)
    assert all(x == length or x < length and x & (x - 1) == 0 for x in sizes)
    whole = [i for i, x in tokens.items() if i != 5 and len(x) < length and sum(p["doc_id"] == i for p in pieces) == 1]
    assert len(whole) > 0.5 * sum(len(x) < length for x in tokens.values())  # most short documents stay in one piece


def test_level_choice_minimises_the_sum_of_squares():
    rng = random.Random(1)
    windows, length = packing.Windows(20), 20
    for doc in range(400):
        size = rng.randint(1, 19)
        counts = [len(x) for x in windows.open]
        options = {}
        for level in range(length - size + 1):
            if level == 0 or counts[level]:
                after = Counter(dict(enumerate(counts)))
                after[level] -= level > 0
                after[level + size] += level + size < length
                options[level] = sum(x * x for h, x in after.items() if 0 < h < length)
        windows.add(doc, np.zeros(size, np.uint32))
        assert sum(len(x) ** 2 for x in windows.open) == min(options.values())


def test_memory_of_open_windows_is_bounded(monkeypatch):
    monkeypatch.setattr(packing, "OPEN", 10)
    windows = packing.Windows(100)
    for doc in range(500):
        windows.add(doc, np.full(60, doc, np.uint32))  # no two fit into a window
        assert windows.n_open <= 10
    windows.close()
    assert sum(len(x[2]) for x in windows.full) == 4 * 60 * 500
    assert windows.next <= 60 * 500 / 100 + 7


def test_no_documents_pack_into_nothing(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id int, text string"), tokenizer_file("byte_bpe_50k.json"), 1).collect() == []


def brute_divergence(rows, min_docs, top):
    uses, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        uses[lang or "", source or ""].update(words)
        docs[lang or ""].update(set(words))
    out = set()
    for lang in {x for x, _ in uses}:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        groups = {s: c for (x, s), c in uses.items() if x == lang}

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        def f(p, q):
            return (p - q) ** 2 // (p + q)

        q = shares(sum(groups.values(), Counter()))
        own = {s: shares(c) for s, c in groups.items()}
        for s, p in own.items():
            pair = [(o, sum(f(p[t], x[t]) for t in kept)) for o, x in own.items() if o != s]
            term = [(t, f(p[t], q[t])) for t in kept if groups[s][t] and p[t] > q[t]]
            for part, items, limit in (("pair", pair, None), ("term", term, top)):
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                out |= {(lang, s, part, item, value, i + 1) for i, (item, value) in enumerate(items[:limit])}
    return out


def test_divergence_equals_brute_force(spark):
    rng = random.Random(9)
    words = ["Apple", "apple", "bread", "Éa", "éa", "日本", "x_y", "l'eau", "of2the", "zeta", "iota", "rare"]
    rows = [(" ".join(rng.choices(words[: rng.randint(2, 12)], k=rng.randint(0, 30))), rng.choice(["en", "fr", None]), rng.choice(["a", "b", "c", None])) for _ in range(150)]
    rows += [(None, "en", "silent"), ("", "de", "one"), ("lone words", "de", "two"), ("only", "it", "single")] + rows[:20]
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "text string, lang string, source string, term string, n int").repartition(4)
    for min_docs, top in ((10, 10), (3, 2), (1000, 10)):
        found = source_divergence.divergence(docs, min_docs, top).collect()
        assert len(found) == len(set(found)) and {tuple(x) for x in found} == brute_divergence(rows, min_docs, top)
    assert source_divergence.divergence(docs.limit(0)).collect() == []


def test_run_overlaps_equal_single_terms():
    rng = np.random.default_rng(2)
    p, q = (np.sort(rng.integers(1, 40, 500)) for _ in range(2))
    p[100:300] = 7
    assert source_divergence.run_divergence(source_divergence.runs(p), source_divergence.runs(q)) == ((p - q) ** 2 // (p + q)).sum()
    counts, total = np.array([0, 5, 10**12]), 4 * 10**12
    assert source_divergence.share(counts, total, 3).tolist() == [1 + 10**9 * (c + 2) // (total + 6) for c in counts.tolist()]


@pytest.mark.parametrize("size", [1, 2, 5, 64])
def test_components_equal_a_library_decomposition(size):
    rng = np.random.default_rng(size)
    axes, _ = np.linalg.qr(rng.standard_normal((size, size)))
    matrix = (axes * np.exp(2 * rng.standard_normal(size))) @ axes.T
    values, vectors = leading_components((matrix + matrix.T) / 2, 16)
    expected, basis = np.linalg.eigh(matrix)
    np.testing.assert_allclose(values, expected[::-1][:16], rtol=1e-10)
    np.testing.assert_allclose(np.abs((vectors * basis[:, ::-1][:, :16]).sum(axis=0)), 1, rtol=1e-10)


def test_equal_eigenvalues_and_none():
    values, vectors = leading_components(np.diag([1.0, 3, 3, 0, 3, 0]), 4)
    np.testing.assert_allclose(values, [3, 3, 3, 1])
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(4), atol=1e-12)
    assert leading_components(np.zeros((3, 3)), 2)[0].tolist() == [0, 0]


def test_whitened_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    good = (rng.standard_normal((200, 6)) @ rng.standard_normal((6, 6))).astype("float32").tolist()
    rows = list(enumerate(good + good[:50]))  # copies count once in the covariance
    odd = [None, [], [None] * 6, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1.0, 2.0], [1e30] * 6]
    rows += [(None, good[7])] + [(1000 + i, x) for i, x in enumerate(odd)]
    table = spark.createDataFrame([(*r, 1, "clash") for r in rows], "vec_id long, v array<float>, n int, id string").repartition(3)
    found = whitening.whiten(table, "vec_id", "v", 4).collect()
    x = np.floor(64 * np.array(good, "float32").astype(float)).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:4], axes[:, ::-1][:, :4]
    assert len(found) == 4 * 251 and {r["vec_id"] for r in found} == {None, *range(250)}
    signs = {}
    for r in found:
        own, k = x[(r["vec_id"] if r["vec_id"] is not None else 7) % 200], r["component"] - 1
        expected = (own - sums / n) @ axes[:, k] / np.sqrt(values[k])
        sign = signs.setdefault(k, np.sign(expected * r["whitened"]))
        assert r["whitened"] * sign == pytest.approx(expected, rel=1e-6, abs=1e-8)
        assert r["n"] == n and r["deviation"] == ((n * own - sums) ** 2).sum()
        assert r["explained"] == pytest.approx(values[k] / np.trace(centred.T @ centred / n)) and r["identity_error"] < 1e-9


def test_vectors_without_variance_give_nothing(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, v array<double>")
    for table in (same, same.limit(0), same.where("vec_id = 1")):
        assert whitening.whiten(table, "vec_id", "v").collect() == []
    line = spark.createDataFrame([(i, [float(i), 2.0 * i]) for i in range(9)], "vec_id long, v array<double>")
    assert {r["component"] for r in whitening.whiten(line, "vec_id", "v").collect()} == {1}
