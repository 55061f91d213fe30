"""The training-data operators against plain statements of their rules, odd rows included."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lakelane.llm import metric_tree
from lakelane.llm.context_mixing import BitTables, MixingModel, SymbolCode, SymbolStream, predictions, read_symbols
from lakelane.llm.language import fit_language_filter, identify_languages
from lakelane.llm.language_model import build_code, count_words, score_language_model
from lakelane.llm.line_dedup import drop_repeated_lines
from lakelane.llm.metric_tree import top_inner_products
from lakelane.llm.mixing import mix_sources, plan_copies
from lakelane.llm.near_duplicates import near_duplicate_groups
from lakelane.llm.packing import pack_documents
from lakelane.llm.quality import score_quality
from lakelane.llm.repetition import repetition_rule
from lakelane.llm.text_blocks import text_blocks
from lakelane.llm.toxicity import score_toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
FOLD = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
SCHEMA = "doc_id long, text string, lang string, source string, score string"


def stored(spark, tmp_path, rows, schema=SCHEMA):
    """The rows as a stored table; the clashing column score must not disturb any operator."""
    path = str(tmp_path / f"t{len(os.listdir(tmp_path))}")
    spark.createDataFrame(rows, schema).write.parquet(path)
    return spark.read.parquet(path)


def made_up_texts():
    """Invented texts: near and exact copies, repeated lines, blanks, nulls, a long text, other scripts."""
    draw = np.random.default_rng(5)
    words = [f"w{i}" for i in range(400)] + ["ÉTÉ", "Straße", "漢字", "don't", "a1.", "###"]

    def text(n):
        return " ".join(draw.choice(words, n).tolist())

    line = "A line that is long enough to be counted as one by the rule"
    texts = [None, "", " \t\n", "one", "One", "two words", "x\n\ny ", text(6000), "a b a b a b " * 40]
    for _ in range(12):
        base = text(int(draw.integers(30, 200))).split(" ")
        texts.append(" ".join(base))
        texts.append(" ".join(base).upper())
        for _ in range(3):
            copy = list(base)
            for at in draw.integers(0, len(copy), 2):
                copy[at] = "changed"
            texts.append(" ".join(copy))
    texts += [f"{text(20)}\n  {line.upper()} \n{text(5)}\n{line}" for _ in range(7)]
    return [(i * 3, t, "en", f"s{i % 4}" if i % 5 else None, "x") for i, t in enumerate(texts)]


@pytest.fixture
def documents(spark, tmp_path):
    return stored(spark, tmp_path, made_up_texts())


def tokens(text):
    return WORD.findall((text or "").translate(FOLD))


def test_near_duplicate_groups(spark, tmp_path, documents):
    rows = {r.doc_id: r.text for r in documents.collect()}
    sets = {}
    for doc, text in rows.items():
        words = tokens(text)
        runs = {tuple(words[i : i + 5]) for i in range(len(words) - 4)}
        sets[doc] = runs or ({tuple(words)} if words else set())
    group = {doc: doc for doc in rows}
    for _ in rows:
        before = dict(group)
        for a in rows:
            for b in rows:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
        if group == before:
            break
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(documents).collect()}
    assert found == {doc: (len(sets[doc]), group[doc]) for doc in rows}
    assert near_duplicate_groups(stored(spark, tmp_path, [])).count() == 0


def test_language_model_scores(spark, tmp_path, documents):
    learned = F.col("doc_id") % 2 == 0
    rows = {r.doc_id: [*tokens(r.text), "\n"] for r in documents.collect()}
    counts = Counter(t for doc, found in rows.items() if doc % 2 == 0 for t in found)
    total = sum(counts.values())
    texts = {i: t for i, t, *_ in made_up_texts()}
    scores = score_language_model(documents, learned).collect()
    assert len(scores) == len(rows)
    for r in scores:
        found = rows[r.doc_id]
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in found)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(found), sum(counts[t] > 0 for t in found), total)
        assert r.base_score == pytest.approx(base, rel=1e-9)
        assert -math.inf < r.score < 0
        size = len((texts[r.doc_id] or "").encode())
        assert r.bits_per_byte == (pytest.approx(-r.score * math.log2(10) / size) if size else None)
    assert score_language_model(stored(spark, tmp_path, []), learned).count() == 0


def test_language_model_beats_word_counts(spark):
    """Texts not learned from are likelier under the model than under single-word shares."""
    stored_texts = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "documents.parquet"))
    scores = score_language_model(stored_texts, F.col("doc_id") % 5 != 1).where("doc_id % 5 = 1")
    found = scores.agg(F.sum("score").alias("score"), F.sum("base_score").alias("base")).first()
    assert found.score > 0.97 * found.base


def small_model(texts, slot_bits):
    """A model of a few texts whose first words have a code; few slots make contexts collide."""
    block = next(text_blocks(pa.array(texts)))
    words, counts = np.unique(block.word_hashes(), return_counts=True)
    code = SymbolCode(words[:5], counts[:5], int(counts[5:].sum()), len(texts), np.bincount(block.data, minlength=256))
    tables = BitTables(code, slot_bits)
    counts = np.zeros(2 * tables.cells, np.uint32)
    tables.count(read_symbols(block, code, block.word_hashes()), counts)
    return MixingModel(tables, predictions(counts)), block


def test_chances_of_all_next_symbols_add_up_to_one():
    """After any context, the chances of all words, and of all letters, are a distribution, collisions or not."""
    model, block = small_model(["a few words a few more words", "Ünused and a few others", "", "a a a"], 6)
    code = model.code
    stream = read_symbols(block, code, block.word_hashes())
    naming = math.log10(len(code.lead_shares) + 1)
    for at in (0, 1, 5, len(stream.symbols) - 1):
        for symbols in (np.arange(code.letter), code.letter + np.arange(256)):
            contexts = np.repeat(stream.contexts[:, at : at + 1], len(symbols), axis=1)
            each = SymbolStream(symbols, contexts, np.arange(len(symbols) + 1))
            assert np.sum(10 ** (model.scores(each) + naming)) == pytest.approx(1, rel=1e-4)


def test_texts_are_spelled_out_in_symbols():
    """Words without a code are read as a mark, their letters and a blank; nothing depends on other texts of a block."""
    texts = ["a few words a few more words", "Ünused and a few others", "", " \n", "a a a"]
    model, block = small_model(texts, 12)
    code = model.code
    stream = read_symbols(block, code, block.word_hashes())
    together = model.scores(stream)
    for i, text in enumerate(texts):
        expected = []
        alone = next(text_blocks(pa.array([text])))
        for word, symbol in zip(tokens(text), code.symbols(alone.word_hashes())):
            spelled = [code.letter + b for b in f"{word} ".encode()] if symbol == code.other else []
            expected += [symbol, *spelled]
        assert stream.symbols[stream.bounds[i] : stream.bounds[i + 1]].tolist() == [*expected, code.end]
        own = read_symbols(alone, code, alone.word_hashes())
        assert model.scores(own)[0] == pytest.approx(together[i], rel=1e-5)


def test_short_texts_refine_their_weights():
    """The second half of a text of one repeated word costs less than the first."""
    model, _ = small_model(["a b c d e a b f g h"] * 20, 12)

    def score(words):
        block = next(text_blocks(pa.array(["a " * words])))
        return model.scores(read_symbols(block, model.code, block.word_hashes()))[0]

    assert score(400) - score(200) > score(200) - score(0) + 0.1


def test_small_languages_are_told_apart(spark, tmp_path):
    """Invented words: one text in 200 is in a language of its own."""
    draw = np.random.default_rng(6)
    rows = []
    for i in range(4000):
        lang = "rare" if i % 200 == 7 else "often"
        rows.append((i, " ".join(f"{lang}{j}" for j in draw.zipf(1.3, 60) % 150), lang, None, None))
    counts = Counter(t for _, text, *_ in rows for t in text.split())
    code = build_code(count_words(stored(spark, tmp_path, rows)), sum(counts.values()) + len(rows))
    assert sorted(code.counts.tolist()) == sorted(counts.values()) and code.texts == len(rows)
    block = next(text_blocks(pa.array([text for _, text, *_ in rows]), 1 << 30))
    found = code.favourites(code.symbols(block.word_hashes()), block.word_bounds)
    rare = {int(c) for c, row in zip(found, rows) if row[2] == "rare"}
    assert not rare & {int(c) for c, row in zip(found, rows) if row[2] == "often"}


def test_repetition_rule(documents):
    for r in repetition_rule(documents).collect():
        text = next(t for i, t, *_ in made_up_texts() if i == r.doc_id) or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        runs = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeated = {i + j for i in range(len(words) - 7) if runs[tuple(words[i : i + 8])] > 1 for j in range(8)}
        assert r.n_words == len(words)
        assert r.word_chars == sum(map(len, words))
        assert r.n_symbols == sum(c in "#*$%&|<>" for c in text)
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.n_repeat_words == len(repeated)
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (r.kept and r.base_failed)


def test_top_inner_products(spark, tmp_path):
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(300, 8)).round(2)
    vectors[50:130] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (910, [1.0, None]), (920, [float("nan")] * 8), (None, [1.0] * 8), (930, [float("inf")] * 8)]
    table = stored(spark, tmp_path, rows + odd, "vec_id long, embedding array<double>")
    scaled = np.floor(vectors * 1024).astype(np.int64)
    wanted = []
    for q in range(0, 300, 10):
        scores = scaled @ scaled[q]
        order = [int(i) for i in np.lexsort((np.arange(300), -scores)) if i != q][:10]
        wanted += [(q, n + 1, i, int(scores[i])) for n, i in enumerate(order)]
    found = top_inner_products(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == wanted
    assert top_inner_products(table.limit(0), F.lit(True)).count() == 0


def test_vectors_move_once_however_many_tasks_there_are(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(metric_tree, "TREE_VECTORS", 100)
    monkeypatch.setattr(metric_tree, "PANEL_QUERIES", 20)
    draw = np.random.default_rng(2)
    vectors = draw.integers(-9, 9, size=(1000, 3)).astype(float)
    table = stored(spark, tmp_path, [(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = top_inner_products(table, F.col("vec_id") % 25 == 0, k=4, scale=1)
    wanted = []
    for q in range(0, 1000, 25):
        scores = (vectors @ vectors[q]).astype(int)
        order = [int(i) for i in np.lexsort((np.arange(1000), -scores)) if i != q][:4]
        wanted += [(q, n + 1, i, int(scores[i])) for n, i in enumerate(order)]
    assert sorted(map(tuple, found.collect())) == wanted
    # Nothing is copied to every task by way of the driver.
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_classifiers_on_held_out_texts(spark, tmp_path):
    """Invented texts: label 1 if a text has a rude word, or good quality if it has no signs."""
    draw = np.random.default_rng(2)
    rows, labels = [(-1, None, None, None, None), (-2, "", None, None, None)], []
    for i in range(600):
        rude, poor = i % 5 == 0, i % 4 == 0
        words = draw.choice([f"w{j}" for j in range(300)], 40).tolist()
        words[7] = "nitwit" if rude else "friend"
        rows.append((i, (" ### " if poor else " ").join(words), "en", None, None))
        labels.append((i, int(rude), int(not poor)))
    documents = stored(spark, tmp_path, rows)
    known = stored(spark, tmp_path, [*labels, (None, 1, 1), (5, None, None)], "doc_id long, toxic int, quality int")
    learned = F.col("doc_id") % 3 != 0
    truth = {i: labels for i, *labels in labels}
    for place, score in ((0, score_toxicity), (1, score_quality)):
        scores = {r.doc_id: r for r in score(documents.drop("score"), known, learned).collect()}
        assert len(scores) == len(rows)
        assert all(0 <= r["score"] <= 1 for r in scores.values())
        right = [(scores[i]["score"] >= 0.5) == bool(truth[i][place]) for i in truth if i % 3 == 0]
        assert np.mean(right) > 0.97


def test_rare_words_lead_to_toxic_examples(spark, tmp_path):
    """Invented texts: each rude word is in two toxic examples only, and in one text to be judged."""
    draw = np.random.default_rng(8)
    rows, labels = [], []
    for i in range(300):
        words = draw.choice([f"w{j}" for j in range(300)], 40).tolist()
        if i < 60:
            words[3] = f"{i // 3}nitwit"
        rows.append((i, " ".join(words), None, None, None))
        labels.append((i, int(i < 60)))
    known = stored(spark, tmp_path, labels, "doc_id long, toxic int")
    scored = score_toxicity(stored(spark, tmp_path, rows).drop("score"), known, F.col("doc_id") % 3 != 0)
    evidence = {r.doc_id: r.evidence for r in scored.collect()}
    assert all({i + 1, i + 2} <= set(evidence[i]) for i in range(0, 60, 3))


def test_languages(spark, tmp_path):
    parts = {"xx": ["kra", "tor", "mik"], "yy": ["lou", "éan", "sie"], "zz": ["ßen", "fug", "dwo"]}
    draw = np.random.default_rng(3)
    rows = [(-1, None, None, None, None), (-2, "", None, None, None), (-3, "12 # 3", "xx", None, None)]
    for i in range(150):
        lang = list(parts)[i % 3]
        text = " ".join("".join(draw.choice(parts[lang], 3)) for _ in range(20))
        rows.append((i, text, lang, None, None))
    documents = stored(spark, tmp_path, rows).drop("score")
    model = fit_language_filter(documents, F.col("doc_id") % 2 == 0)
    found = {r.doc_id: r.lang_pred for r in identify_languages(documents, model).collect()}
    assert [found[i] for i in (-1, -2, -3)] == ["und"] * 3
    assert all(found[i] == list(parts)[i % 3] for i in range(150))


def test_language_stage_keeps_clean_texts(spark, tmp_path):
    """Invented texts: short and rare words are kept, texts without a letter are not."""
    schema = "doc_id long, text string, lang string"
    rows = [(i, "some words that are common here", "en") for i in range(20)]
    rows += [(100, "one", "en"), (101, "zyx", None), (102, "漢字", None), (103, "12 # 3", "en"), (104, None, "en")]
    kept = corpus_pipeline.keep_identified(spark, stored(spark, tmp_path, rows, schema), "")
    assert sorted(r.doc_id for r in kept.collect()) == [*range(20), 100, 101, 102]
    unnamed = stored(spark, tmp_path, [(i, text, None) for i, text, _ in rows], schema)
    assert corpus_pipeline.keep_identified(spark, unnamed, "").count() == len(rows)


def test_stages_pass_on_columns_named_like_their_own(spark, tmp_path):
    """Invented texts in two made-up languages, with extra columns that have the names stages use inside."""
    names = ["score", "lang_pred", "n_lines", "n_dropped", "_id", "_row", "_text", "target", "size", "copies"]
    draw = np.random.default_rng(8)
    rows = []
    for i in range(40):
        words = [f"{'ab'[i % 2] * 3}{'xyzuvw'[j % 6]}{'klmn'[j % 4]}" for j in draw.integers(0, 500, 60)]
        rows.append((i, " ".join(words), "ab"[i % 2], "web", *(f"{name} {i}" for name in names)))
    schema = "doc_id long, text string, lang string, source string, " + ", ".join(f"{name} string" for name in names)
    docs = stored(spark, tmp_path, rows, schema)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, "")
        assert found.columns == docs.columns
        kept = found.collect()
        assert kept and all(r[name] == f"{name} {r.doc_id}" for r in kept for name in names)


def test_one_row_of_each_group_stays(spark, tmp_path):
    """Invented texts with repeated ids: exact repeats, and a copy that shares its id with another text."""
    one, two, three = (" ".join(f"{name}{i}" for i in range(40)) for name in "abc")
    rows = [(1, one), (5, one), (5, two), (7, three), (7, three), (8, None)]
    docs = stored(spark, tmp_path, rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=lambda r: r[0]) == [(1, one), (5, two), (7, three), (8, None)]


def test_source_mix(spark, tmp_path, documents):
    rows = plan_copies(documents).collect()
    sizes = defaultdict(int)
    for r in rows:
        assert r["size"] == len(WORD.findall(r.text or ""))
        assert r.copies <= 2
        sizes[r.source] += r["size"]
    targets = {r.source: r.target for r in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(targets[s] <= 2 * sizes[s] + 1e-6 for s in sizes)
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s)), [3, 1, 2, 3, 1]))
    shares = {targets[s] / weights[s] for s in sizes if targets[s] < 2 * sizes[s] * (1 - 1e-9)}
    assert max(shares) == pytest.approx(min(shares))
    mixed = Counter(r.doc_id for r in mix_sources(documents).collect())
    assert mixed == Counter({r.doc_id: r.copies for r in rows if r.copies})
    assert mix_sources(stored(spark, tmp_path, [])).count() == 0


def test_packing_keeps_every_id(documents):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    pieces = sorted(pack_documents(documents, file).collect(), key=lambda r: (r.doc_id, r.start))
    found, used = defaultdict(bytes), defaultdict(list)
    for r in pieces:
        assert r.start * 4 == len(found[r.doc_id]) and len(r.ids) == 4 * r.length
        found[r.doc_id] += r.ids
        used[r.sequence_id].append((r.offset, r.length))
    for doc, text, *_ in made_up_texts():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert zlib.crc32(np.array(ids, "<u4").tobytes()) == zlib.crc32(found[doc])
    for parts in used.values():
        ends = np.cumsum([length for _, length in sorted(parts)]).tolist()
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]]
        assert ends[-1] == 4096 or ends[-1] & (ends[-1] - 1) == 0


def test_repeated_lines(spark, tmp_path, documents):
    rows = {r.doc_id: r.text or "" for r in documents.collect()}
    holders = defaultdict(set)

    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(FOLD)

    for doc, text in rows.items():
        for line in text.split("\n"):
            holders[key(line)].add(doc)
    for r in drop_repeated_lines(documents).collect():
        lines = rows[r.doc_id].split("\n")
        dropped = {k for k, docs in holders.items() if len(k) >= 40 and len(docs) >= 5 and max(docs) != r.doc_id}
        kept = "\n".join(line for line in lines if key(line) not in dropped)
        assert hashlib.sha256(r.text.encode()).digest() == hashlib.sha256(kept.encode()).digest()
        assert (r.n_lines, r.n_dropped) == (len(lines), sum(key(line) in dropped for line in lines))
    assert drop_repeated_lines(stored(spark, tmp_path, [])).count() == 0
