"""Text operators against brute force on small made-up rows, odd ones included."""

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tablescope.llm import decontamination, jaccard_join, language_model, line_dedup, main_text, piece_codec, quality_rules, substring_dedup, token_files, toxicity
from tablescope.llm.storage import fresh_folder, tokenizer_file

SCHEMA = "doc_id long, text string, chunk string, n_words string, point int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: shared passages and lines, copies, near copies, null, empty, one very long word."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)] + ["Ünï", "日本", "it's", "the", "the", "the"]

    def text(n):
        return " ".join(rng.choice(words) + ("\n" if rng.random() < 0.1 else "") for _ in range(n))

    passage, line = text(60), "A line of text that many documents share"
    base = text(200).split(" ")
    texts = [None, "", " ", "one", "x" * 5000, "two words", "two words", text(3000), "a b " * 300, "tab\there\r\n  twice  \n\n"]
    texts += [text(40) + " " + passage + " " + text(40) for _ in range(4)]
    texts += [text(30) + "\n" + line + " \n" + text(30) + "\n" + line.upper() for _ in range(4)]
    for k in range(6):
        copy = list(base)
        for _ in range(k):
            copy[rng.randrange(len(copy))] = "changed"
        texts.append(" ".join(copy))
    return [(i, t) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "clash", "clash", 7) for i, t in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text):
    return (text or "").encode().split()


def test_repeated_windows_are_removed(docs, no_docs, rows):
    for length in (3, 35):
        seen = Counter(tuple(w[i : i + length]) for _, t in rows for w in [words_of(t)] for i in range(len(w) - length + 1))
        got = {r["doc_id"]: (r["text"], r["n_words"], r["n_removed"]) for r in substring_dedup.remove_repeated(docs, length).collect()}
        for i, t in rows:
            w = words_of(t)
            keep = np.ones(len(w), bool)
            for k in range(len(w) - length + 1):
                if seen[tuple(w[k : k + length])] > 1:
                    keep[k : k + length] = False
            assert got[i] == (b" ".join(x for x, y in zip(w, keep) if y).decode(), len(w), int((~keep).sum()))
    assert substring_dedup.remove_repeated(no_docs).count() == 0


def test_shared_lines_stay_in_the_last_document(docs, no_docs, rows):
    def key(line):
        return line.encode().strip(b" \t\n\x0b\x0c\r").lower()

    holders = defaultdict(set)
    for i, t in rows:
        for line in (t or "").split("\n"):
            if len(key(line).decode()) >= 20:
                holders[key(line)].add(i)
    got = {r["doc_id"]: r for r in line_dedup.remove_shared_lines(docs, carry=["chunk"]).collect()}
    dropped = 0
    for i, t in rows:
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        dropped += len(lines) - len(kept)
        assert (got[i]["text"], got[i]["n_lines"], got[i]["n_dropped"], got[i]["chunk"]) == ("\n".join(kept), len(lines), len(lines) - len(kept), "clash")
    assert dropped >= 6  # the planted line alone
    assert line_dedup.remove_shared_lines(no_docs).count() == 0


def test_bloom_filter_misses_nothing():
    values = np.random.default_rng(1).integers(0, 2**63, 5000).astype(np.uint64)
    seen = line_dedup.BloomFilter(len(values))
    seen.add(values)
    assert seen.holds(values).all()
    assert seen.holds(values + np.uint64(1)).mean() < 0.05


@pytest.mark.parametrize(("width", "percent", "block"), [(3, 90, None), (5, 80, None), (3, 90, 4000)])
def test_near_duplicate_groups(docs, no_docs, rows, width, percent, block, monkeypatch):
    if block:
        monkeypatch.setattr(jaccard_join, "BLOCK", block)
    sets = {}
    for i, t in rows:
        w = [x.lower() for x in words_of(t)]
        sets[i] = {tuple(w[k : k + width]) for k in range(len(w) - width + 1)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.near_duplicates(docs, width, percent).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}
    assert len(set(group.values())) < len(group) - 1
    if not block:
        assert jaccard_join.near_duplicates(no_docs).count() == 0


def test_large_families_are_split_into_regions(spark, monkeypatch):
    """Made-up texts that drift: each is linked with its neighbours, and the ends of a chain share no word."""
    monkeypatch.setattr(jaccard_join, "BLOCK", 12_000)
    split = []
    regions_of = jaccard_join._split
    monkeypatch.setattr(jaccard_join, "_split", lambda *x: split.append(regions_of(*x)) or split[-1])
    drift = [(1000 * chain + i, " ".join(f"c{chain}w{k}" for k in range(3 * i, 3 * i + 60))) for chain in (1, 2) for i in range(120)]
    # The second chain has a gap that no link crosses, but single shingles do.
    drift = [x for x in drift if not 2050 <= x[0] < 2060]
    docs = spark.createDataFrame(drift, "doc_id long, text string").repartition(3)
    got = {r["doc_id"]: r["component_id"] for r in jaccard_join.near_duplicates(docs, width=3, percent=85).collect()}
    assert got == {i: 1000 if i < 2000 else 2000 if i < 2050 else 2060 for i, _ in drift}
    assert split and split[0].where("not whole").select("region").distinct().count() > 4


def test_links_by_pivots_equal_all_pairs():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**60, 60).astype(np.uint64)
    sets = []
    for _ in range(80):
        own = base.copy()
        changed = rng.integers(0, 9)
        own[rng.integers(0, 60, changed)] = rng.integers(0, 2**60, changed).astype(np.uint64)
        sets.append(np.unique(own))
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            common = len(np.intersect1d(a, b))
            if 100 * common >= 85 * (len(a) + len(b) - common) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert jaccard_join.links(sets, 85).tolist() == group


def test_language_model_scores(spark, docs, no_docs, rows):
    from pyspark.sql import functions as F

    got = {r["doc_id"]: r for r in language_model.score_texts(docs, F.col("doc_id") % 5 == 2).collect()}
    counts = Counter(x for i, t in rows if i % 5 != 2 for x in [*(w.lower() for w in words_of(t)), None])
    total, known = sum(counts.values()), len(counts)
    for i, t in rows:
        tokens = [*(w.lower() for w in words_of(t)), None]
        assert (got[i]["held_out"], got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (i % 5 == 2, len(tokens), sum(counts[x] > 0 for x in tokens), total)
        assert got[i]["base_score"] == pytest.approx(sum(np.log10((counts[x] + 1) / (total + known + 1)) for x in tokens))
    assert sum(r["score"] for r in got.values()) > sum(r["base_score"] for r in got.values())
    assert language_model.score_texts(no_docs, F.lit(False)).count() == 0


def test_words_after_unknown_words_have_their_full_probability(spark):
    from pyspark.sql import functions as F

    docs = spark.createDataFrame([(0, "a b b"), (1, "new b"), (2, "new new b")], "doc_id long, text string")
    score = {r["doc_id"]: r["score"] for r in language_model.score_texts(docs, F.col("doc_id") > 0).collect()}
    discount = (2 + 1) / (2 + 2 * 1 + 2)  # two tokens were learned once, one twice
    assert score[2] - score[1] == pytest.approx(np.log10(discount * 3 / 4))  # three distinct tokens of four


def test_pointers_are_read_at_any_place():
    for values in ([0], [0, 0, 0], [0, 1, 1, 900, 901], list(range(0, 10_000, 7)), [0] * 70 + [100_000] * 70):
        pointers = language_model.Pointers.pack(np.array(values))
        assert pointers.at(np.arange(len(values))).tolist() == values
        assert pointers.at(np.array([len(values) - 1, 0])).tolist() == [values[-1], 0]


def test_successors_are_found_in_their_own_context():
    rng = np.random.default_rng(8)
    contexts = np.unique(rng.integers(1, 2**63, 50).astype(np.uint64))
    learned = [np.unique(rng.integers(0, 60, n)).astype(np.uint32) for n in rng.integers(0, 40, len(contexts))]
    successors = np.concatenate(learned)
    codes = rng.integers(1, 256, len(successors)).astype(np.uint8)
    pointers = language_model.Pointers.pack(np.cumsum([0, *map(len, learned)]))
    code = dict(zip([(c, s) for c, own in zip(contexts, learned, strict=True) for s in own], codes, strict=True))
    part = language_model.Part(contexts, pointers, successors, codes)
    asked = contexts[::2]
    found = part.find(asked, np.full(len(asked), 60), np.tile(np.arange(60, dtype=np.uint32), len(asked)))
    assert found.tolist() == [code.get((c, s), 0) for c in asked for s in range(60)]
    none = language_model.Part(contexts[:1], language_model.Pointers.pack(np.array([0, 0])), successors[:0], codes[:0])
    assert none.find(contexts[:1], np.array([2]), successors[:2]).tolist() == [0, 0]


def test_benchmark_passages(spark, docs, no_docs):
    items = [f"q{i}" for i in range(40)]
    benchmark = spark.createDataFrame([(1, " ".join(items)), (2, None), (3, "too short"), (4, " ".join(items))], "item_id long, text string")
    other = [f"x{i}" for i in range(50)]
    leaks = [items, other + items[20:] + other + items[:20], items[:34] + other, items[:30] + other, [x.upper() for x in items]]
    more = spark.createDataFrame([(100 + i, " ".join(x)) for i, x in enumerate(leaks)], "doc_id long, text string")
    table = docs.select("doc_id", "text").union(more)
    found = decontamination.find_leaks(table, benchmark).collect()
    assert {(r["doc_id"], r["item_id"], r["n_passages"]) for r in found} == {(100, 1, 1), (101, 1, 2), (102, 1, 1), (104, 1, 1)}
    assert decontamination.drop_leaks(table, benchmark).count() == table.count() - 4
    assert decontamination.find_leaks(no_docs, benchmark).count() == 0
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_pieces_equal_the_library(docs, no_docs, rows):
    import sentencepiece

    model = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    got = {r["doc_id"]: (r["ids"], r["decoded"]) for r in piece_codec.encode_and_decode(docs, model).collect()}
    for i, t in rows:
        ids = library.encode(t or "")
        assert got[i] == (",".join(map(str, ids)), library.decode(ids))
    codec = piece_codec.PieceCodec(model)
    for text in ["  two  spaces ", "▁x▁ y", "<s> </s> <0x41>", "　\xa0 \x00é́ 한글", "hello" * 40, " "]:
        codec.learn(piece_codec.split(text))
        assert codec.run(text) == (",".join(map(str, library.encode(text))), library.decode(library.encode(text)))
    assert piece_codec.encode_and_decode(no_docs, model).count() == 0


def test_token_files(spark, docs, no_docs, rows):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    path = fresh_folder(spark, "tokens")
    token_files.write_tokens(docs, path, tokenizer_file("byte_bpe_50k.json"), 2)
    got = {r["doc_id"]: r for r in token_files.read_tokens(spark, path).collect()}
    start = 0
    for i, t in rows:
        ids = [*library.encode(t or "", add_special_tokens=False).ids, 2]
        assert (got[i]["start"], got[i]["n_tokens"], list(got[i]["ids"])) == (start, len(ids), ids)
        start += len(ids)
    empty = fresh_folder(spark, "tokens")
    token_files.write_tokens(no_docs, empty, tokenizer_file("byte_bpe_50k.json"), 2)
    assert token_files.read_tokens(spark, empty).count() == 0


def test_quality_measures_and_cutoffs(spark, docs, no_docs, rows):
    labels = spark.createDataFrame([(i, 1) for i, _ in rows] + [(0, None), (99, 0)], "doc_id long, quality int")
    got = {r["doc_id"]: r for r in quality_rules.quality_verdicts(docs, labels, "chunk").collect()}
    for i, t in rows:
        w = (t or "").encode().split()
        grams = Counter(zip(w, w[1:], w[2:]))
        covered = {k + j for k in range(len(w) - 2) if grams[tuple(w[k : k + 3])] > 1 for j in range(3)}
        assert (got[i]["n_words"], got[i]["n_repeat_words"]) == (len(w), len(covered))
        assert got[i]["base_failed"] == (len(w) < 50 or 2 * len(covered) > len(w))
        assert got[i]["kept"] == (not got[i]["base_failed"])  # so few labels prove nothing, so no rule may reject
    assert quality_rules.quality_verdicts(no_docs, labels, "chunk").count() == 0


def test_strata_with_few_labels_get_pooled_cutoffs(spark):
    """Made-up texts: plain ones, some with symbol junk, and one without words."""
    plain, junk = " ".join(f"w{i}" for i in range(60)), " ".join(f"w{i} ####" for i in range(60))
    few = [(i, plain, f"s{i % 10}") for i in range(300)]
    odd = [(1000, junk, "s1"), (1001, junk, "unlabelled"), (1002, junk, None), (1003, "", "s1"), (1004, plain, "s1"), (1005, junk, "symbols")]
    many = [(2000 + i, junk if i % 10 == 0 else plain, "symbols") for i in range(400)]
    docs = spark.createDataFrame(few + odd + many, "doc_id long, text string, lang string")

    def kept(labelled):
        labels = spark.createDataFrame([(i, 1) for i, _, _ in labelled], "doc_id long, quality int")
        return {r["doc_id"]: r["kept"] for r in quality_rules.quality_verdicts(docs, labels).collect()}

    got = kept(few)
    assert [got[i] for i, _, _ in odd] == [False, False, False, False, True, False]
    assert all(got[i] for i, _, _ in few)
    got = kept(many)  # good texts of this stratum have many symbols, so nothing may be rejected for them
    assert all(got[i] for i, _, _ in many)


@pytest.mark.parametrize("sent", [0, 100_000])
def test_every_stratum_gets_cutoffs(spark, monkeypatch, sent):
    """Made-up texts, plain or with symbol junk; many strata are joined like few."""
    monkeypatch.setattr(quality_rules, "SENT", sent)
    plain, junk = " ".join(f"w{i}" for i in range(60)), " ".join(f"w{i} ####" for i in range(60))
    good = [(i, plain, "large" if i % 5 < 3 else "small") for i in range(3000)]
    docs = spark.createDataFrame([*good, (5000, junk, "large"), (5001, junk, "small")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i, _, _ in good], "doc_id long, quality int")
    assert {r["doc_id"] for r in quality_rules.quality_verdicts(docs, labels).where("not kept").collect()} == {5000, 5001}


def test_binomial_tail(spark):
    from math import comb

    from pyspark.sql import functions as F

    table = spark.createDataFrame([(x, 40) for x in range(0, 41, 8)], "x long, n long")
    for x, value in table.select("x", F.exp(quality_rules.binomial_tail(F.col("x"), F.col("n"), 0.1))).collect():
        assert value == pytest.approx(sum(comb(40, k) * 0.1**k * 0.9 ** (40 - k) for k in range(x + 1)))


def test_lexicon_matches_within_one_edit():
    def near(a, b):  # at most one edit
        edits = {a} | {a[:i] + a[i + 1 :] for i in range(len(a))}
        edits |= {a[:i] + c + a[i + d :] for i in range(len(a) + 1) for c in set(b) for d in (0, 1)}
        return b in edits

    lexicon = toxicity.Lexicon({"rotten\n": 2.0, "vile\n": 1.0}, {"gotten"})
    for word in ["rotten", "rottn", "rottten", "rotzen", "rotteny", "rooten", "rtoten", "gotten", "vile", "vila", "rot", "", "rottenly", "otten", "xotten", "xrotten", "xxotten"]:
        weight, edited = lexicon.match(word)
        assert (weight > 0) == (word == "vile" or word != "gotten" and near("rotten", word)), word
        assert edited == (weight > 0 and word not in ("vile", "rotten"))


def test_toxicity_learns_terms(spark):
    """The insults are made up for this test."""
    from pyspark.sql import functions as F

    rng = random.Random(2)
    texts = [(i, " ".join(rng.choice(["plain", "words", "here", "again"]) for _ in range(30)) + (" you grobbel!" if i % 4 == 0 else "")) for i in range(200)]
    docs = spark.createDataFrame([*texts, (900, "you grobel"), (901, None), (902, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs, labels, F.col("doc_id") % 5 != 0)
    scores = dict(toxicity.score_toxicity(docs, model).collect())
    assert all((scores[i] >= 0.3) == (i % 4 == 0) for i in range(200))
    assert scores[900] > scores[902] == scores[901]
    nothing = toxicity.learn_toxicity(docs, labels.limit(0), F.lit(True))
    assert toxicity.score_toxicity(docs.limit(0), nothing).count() == 0


def test_main_text(spark):
    """Made-up pages."""
    page = """<html><head><title>T</title><script>var a="<p>no</p>";</script></head><body class="notice"><header><p>Site</p></header>
    <nav><ul><li><a href="/">Home</a></ul></nav><article><h1>Head &amp; line</h1><p>First <b>bold</b>
    text<br>more<div class="ad">Buy!</div><p>Second &lt;p&gt;<form><p>Mail</p></form><!-- <p>gone</p> --></article>
    <div class="comments"><p>I disagree with all of this, and at length</p></div><footer>End</footer>"""
    pages = spark.createDataFrame([(1, "u", page, 1), (2, None, None, 1), (3, "u", "", 1), (4, "u", "<nav>only</nav>", 1)], "page_id long, url string, html string, text int")
    weights = main_text.learn_weights(pages)
    got = {r["page_id"]: r["text"] for r in main_text.extract_main_text(pages, weights).collect()}
    assert got == {1: "Head & line\n\nFirst bold text more\n\nSecond <p>", 2: "", 3: "", 4: ""}
    assert main_text.extract_main_text(pages.limit(0), {}).count() == 0


def test_checksums_use_little_endian_ids():
    assert zlib.crc32(np.array([1, 2], "<u4")) == zlib.crc32(b"\x01\0\0\0\x02\0\0\0")


def test_stored_documents_pass_all_stages(spark, data_root):
    import corpus_pipeline

    tokens = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    assert 0 < tokens.count() < spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").count()


def test_names_of_wrappers_and_paragraphs_keep_the_article():
    """Made-up pages whose class names hold words for what lies beside an article."""
    text = "These words are the article of the page"
    kept = [
        f'<div class="content has-sidebar"><article><p>{text}</p></article><div class="sidebar">other links</div></div>',
        f'<main class="related-rates"><p>{text}</p></main><div id="site-footer">our address</div>',
        f'<div class="comments-wrap"><article><p class="share-price">{text}</p><div class="share-buttons">send it on</div></article></div>',
        f'<div class="no-menu"><p>{text}</p></div><div class="main-nav">home page</div><span class="ad">buy this</span>',
    ]
    assert [main_text.extract(page, {}) for page in kept] == [text] * len(kept)


def test_best_stretch_equals_all_stretches():
    rng = random.Random(8)
    for _ in range(300):
        scores = [rng.choice([-2.0, -1.0, 0.5, 1.0, 3.0]) for _ in range(rng.randint(0, 12))]
        start, end = main_text.best_stretch(scores)
        best = max((sum(scores[i:j]) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)), default=0)
        assert sum(scores[start:end]) == max(best, 0)


def test_rows_that_share_an_id_are_judged_by_their_own_text(spark):
    rng = random.Random(2)
    shared, unique = (" ".join(f"{x}{rng.randrange(10**6)}" for _ in range(80)) for x in "su")
    rows = [(1, shared, 7), (2, shared, 7), (2, unique, 7), (3, None, 7), (3, "", 7), (4, unique + " more", 7), (None, "no id", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, gone_hash int")
    left = [tuple(r) for r in jaccard_join.keep_one(docs).collect()]
    assert Counter(left) == Counter([rows[0], *rows[2:5], rows[6]])


def test_benchmark_ids_keep_their_type(spark):
    item = " ".join(f"word{i}" for i in range(30))
    docs = spark.createDataFrame([(1, f"before {item} after"), (1, f"before {item} after"), (2, "clean")], "doc_id long, text string")
    found = decontamination.find_leaks(docs, spark.createDataFrame([(9, item)], "item_id int, text string"))
    assert [(r["doc_id"], r["item_id"]) for r in found.collect()] == [(1, 9), (1, 9)] and found.schema["item_id"].dataType.simpleString() == "int"


def test_misspelled_first_letters_are_caught():
    lexicon = toxicity.Lexicon({"rotten\n": 2.0}, clean={"gotten"})
    assert [lexicon.match(x) for x in ("rotten", "xotten", "otten", "xrotten", "gotten", "xottex")] == [(2.0, False)] + [(2.0, True)] * 3 + [(0.0, False)] * 2
