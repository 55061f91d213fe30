"""Token counts, ranked search and infilling texts against plain statements of their rules."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakelane.llm import token_counts
from lakelane.llm.fill_in_middle import fill_in_middle, restored_text
from lakelane.llm.lexical_search import rank_documents
from lakelane.llm.packing import WordTokenizer
from lakelane.llm.text_blocks import text_blocks
from lakelane.llm.token_counts import count_tokens

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LINE = re.compile(r"[^\n]*\n|[^\n]+")
FOLD = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
# Columns named like those of results must not disturb any operator.
SCHEMA = "doc_id long, text string, n_tokens string, output string, score string, rank string, form string"


def stored(spark, tmp_path, texts, ids=None):
    rows = [(i, t, "x", "x", "x", "x", "x") for i, t in zip(ids or range(len(texts)), texts)]
    path = str(tmp_path / f"t{len(os.listdir(tmp_path))}")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def texts():
    """Invented texts: nulls, blanks of all kinds, repeated rows, long texts, wide scripts, special strings."""
    draw = random.Random(3)
    signs = ["a", "B", "can't", "été", "漢字", "。", "x1", "22", "_", "’", "<|endoftext|>", "<|end", "😀", "İ", "-"]
    gaps = [" ", " ", " ", "  ", "\n", "\n", "\t", " ", "　", "\r\n", "\x1c", ""]

    def text(n):
        return "".join(draw.choice(signs) + draw.choice(gaps) for _ in range(n))

    made = [None, "", " ", "\n", "\n\n", "a", "a\n", "<P> of a page\nnext", text(300_000), "x1" * 150_000]
    made += ["字" * 70_000 + "。" + "字" * 70_000, "one line " * 5_000]
    return made + ["the same row"] * 5 + [text(draw.randint(1, 80)) for _ in range(400)]


def test_token_counts_equal_the_tokenizer(spark, tmp_path, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)
    expected = [(i, len((t or "").encode()), len(e)) for i, (t, e) in enumerate(zip(texts, encoded))]
    found = count_tokens(stored(spark, tmp_path, texts), path)
    assert sorted(map(tuple, found.collect())) == expected
    assert count_tokens(stored(spark, tmp_path, []), path).count() == 0


def test_token_counts_need_a_tokenizer_that_can_be_cut_at_blanks(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(stored(spark, tmp_path, ["a"]), path)


def test_forgotten_pieces_are_counted_again(monkeypatch):
    monkeypatch.setattr(token_counts, "REMEMBERED_PIECES", 2)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counter = token_counts.PieceCounter(token_counts._read_definition(path))
    tokenizer = Tokenizer.from_file(path)
    for text in ("some words of a text", "other words", "some words of a text"):
        (block,) = text_blocks(pa.array([text]))
        assert counter.text_lengths(block).tolist() == [len(tokenizer.encode(text))]


def brute_force_ranking(documents, queries, k):
    found = {i: Counter(TERM.findall((t or "").translate(FOLD))) for i, t in enumerate(documents)}
    held = [c for c in found.values() if c]
    n, total, df = len(held), sum(c.total() for c in held), Counter(w for c in held for w in c)
    rows = []
    for item, query in enumerate(queries):
        terms = TERM.findall((query or "").translate(FOLD))
        weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) for t in terms}
        scores = []
        for doc, counts in found.items():
            m = 75 + 25 * counts.total() * n // total
            scores.append((-sum(weight[t] * (10**9 * counts[t] // (1000 * counts[t] + 12 * m)) for t in terms), doc))
        best = sorted(s for s in scores if s[0] < 0)[:k]
        rows += [(item, rank + 1, doc, -score) for rank, (score, doc) in enumerate(best)]
    return sorted(rows)


def test_ranked_search_equals_scoring_every_document(spark, tmp_path, texts):
    draw = random.Random(4)
    words = [f"w{i}" for i in range(150)] + ["École", "漢字", "Z9"]
    documents = texts + [" ".join(draw.choices(words, k=draw.randint(1, 400))) for _ in range(500)]
    queries = [None, "", "--", "no such term here", "W1 w1 w2, école", "the same row", "漢字 x1 22"]
    queries += [" ".join(draw.choices(words, k=12)) for _ in range(8)] + documents[-1:]
    found = rank_documents(stored(spark, tmp_path, documents), stored(spark, tmp_path, queries), 7, query_key="doc_id")
    assert sorted(map(tuple, found.collect())) == brute_force_ranking(documents, queries, 7)


def test_ranked_search_of_repeated_ids_and_empty_tables(spark, tmp_path):
    documents = stored(spark, tmp_path, ["red fox", "red fox", "blue", None], ids=[4, 4, 5, None])
    queries = stored(spark, tmp_path, ["fox"])
    found = rank_documents(documents, queries, query_key="doc_id").collect()
    assert [(r["rank"], r["doc_id"]) for r in found] == [(1, 4), (2, 4)]
    assert rank_documents(documents.limit(0), queries, query_key="doc_id").count() == 0
    assert rank_documents(documents, queries.limit(0), query_key="doc_id").count() == 0


def test_infilling_moves_the_middle_lines_and_can_be_undone(spark, tmp_path, texts):
    made = fill_in_middle(stored(spark, tmp_path, texts), percent=90)
    rows = made.withColumn("restored", restored_text(F.col("output"), F.col("form"))).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.restored == text
        assert row.n_lines == len(LINE.findall(text))
        if row.form == "plain":
            assert row.output == text and row.prefix_chars is None and row.middle_chars is None
            continue
        a, b = row.prefix_chars, row.prefix_chars + row.middle_chars
        prefix, middle, suffix = text[:a], text[a:b], text[b:]
        for cut in (a, b):
            assert cut in (0, len(text)) or text[cut - 1] == "\n"
        ends = f"<P>{prefix}<S>{suffix}<M>{middle}", f"<S>{suffix}<P>{prefix}<M>{middle}"
        assert row.output == ends[row.form == "spm"]
    forms = Counter(r.form for r in rows)
    assert min(forms["psm"], forms["spm"]) > 100 and 20 < forms["plain"] < 90
    assert fill_in_middle(stored(spark, tmp_path, [])).count() == 0


def test_remembered_word_parts_give_the_tokenizers_ids(texts):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    plain, ours = Tokenizer.from_str(definition), WordTokenizer(definition)
    draw = random.Random(8)
    signs = ["İ", ".", "'", "s", "T", "ll", "é", "é", "3", "_", " ", "\n", "<|endoftext|>", "<|ENDOFTEXT|>", "<", "̸", "ß", " "]
    made = ["".join(draw.choices(signs, k=draw.randint(1, 30))) for _ in range(5000)] + texts
    for block in text_blocks(pa.array(made)):
        found = ours.encode(block)
        part = [t or "" for t in made[block.first_row : block.first_row + len(block)]]
        expected = plain.encode_batch(part, add_special_tokens=False)
        for text, ids, encoded in zip(part, found, expected):
            assert list(memoryview(ids).cast("I")) == encoded.ids, text[:80]
