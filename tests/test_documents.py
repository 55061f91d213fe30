"""Movie loader and index queries against a plain-Python statement of the rules."""

from __future__ import annotations

import json
import math
from collections import Counter

import pytest

import movie_rules as R
from lakelane.operators import documents as D
from lakelane.plans import document_queries as Q

FOLDERS = ["sf001", "odd"]


@pytest.fixture(params=FOLDERS)
def folder(request):
    return request.getfixturevalue(request.param)


def _close(a, b):
    if a is None or b is None:
        return a is b
    return math.isclose(a, b, rel_tol=1e-6)


def test_json_array_scan_keeps_every_element(spark, folder):
    got = {(r.batch_id, r.position): json.loads(r.element) for r in Q.json_array_scan(spark, folder).collect()}
    want = {}
    for r in R.landings(folder):
        for i, e in enumerate(R.parse_body(r["body"]) or [], start=1):
            want[(r["batch_id"], i)] = e
    assert got == want


def test_apply_mapping_matches_rules(spark, folder):
    got = {(r.batch_id, r.position): r for r in Q.apply_mapping(spark, folder).collect()}
    n = 0
    for land in R.landings(folder):
        for i, e in enumerate(R.parse_body(land["body"]) or [], start=1):
            rejected, fields = R.map_element(e)
            row = got[(land["batch_id"], i)]
            assert row.rejected == rejected, (e, row)
            for f in ("title", "director", "description", "year", "genre"):
                assert getattr(row, f) == fields[f], (f, e, row)
            assert _close(row.rating, fields["rating"]), (e, row)
            n += 1
    assert n == len(got)


def test_assign_ids_and_load_counts(spark, folder):
    docs, rejects = R.loaded(folder)
    ids = Q.assign_ids(spark, folder).collect()
    assert sorted(r._id for r in ids) == list(range(1, len(docs) + len(rejects) + 1))
    report = Q.load_report(spark, folder).first()
    assert report.documents_read == len(docs) + len(rejects)
    assert report.documents_loaded == report.total_documents == len(docs)
    assert report.errors == len(rejects)


def test_document_load_and_rejects(spark, folder):
    docs, rejects = R.loaded(folder)
    got = {r._id: r for r in Q.document_load(spark, folder).collect()}
    assert set(got) == {d["_id"] for d in docs}
    for d in docs:
        row = got[d["_id"]]
        assert json.loads(row._source) == d["_source"]
        assert row.title == d["title"] and row.genre == d["genre"] and row.year == d["year"]
    rej = {r._id: r for r in Q.split_rejects(spark, folder).collect()}
    assert set(rej) == {r["_id"] for r in rejects}
    for r in rejects:
        assert rej[r["_id"]].label == r["label"]
        assert rej[r["_id"]].error
        assert json.loads(rej[r["_id"]]._source) == r["_source"]


def test_text_index_and_statistics(spark, folder):
    docs, _ = R.loaded(folder)
    want = R.postings(docs)
    got = [(r.field, r.term, r._id, r.tf, r.dl) for r in Q.text_index(spark, folder).collect()]
    assert sorted(got) == sorted(want)
    stats = {r.field: (r.n_docs, r.n_tokens) for r in Q.field_stats(spark, folder).collect()}
    assert stats == R.field_stats(docs)
    terms = Counter()
    freq = Counter()
    for f, t, _, tf, _ in want:
        terms[(f, t)] += 1
        freq[(f, t)] += tf
    got_terms = {(r.field, r.term): (r.df, r.cf) for r in Q.term_statistics(spark, folder).collect()}
    assert got_terms == {k: (terms[k], freq[k]) for k in terms}


def test_keyword_index(spark, folder):
    docs, _ = R.loaded(folder)
    want = set()
    for d in docs:
        for g in d["genre"] or []:
            want.add(("genre", g, d["_id"]))
        if d["title"] is not None:
            want.add(("title.keyword", d["title"], d["_id"]))
        if d["director"] is not None:
            want.add(("director.keyword", d["director"], d["_id"]))
    got = [(r.field, r.value, r._id) for r in Q.keyword_index(spark, folder).collect()]
    assert len(got) == len(set(got))
    assert set(got) == want


def test_filters_facets_and_top_k(spark, folder):
    docs, _ = R.loaded(folder)
    tf = {r._id for r in Q.term_filter(spark, folder).collect()}
    assert tf == {d["_id"] for d in docs if set(d["genre"] or []) & {"Drama", "Sci-Fi"}}
    import numpy as np

    lo, hi = float(np.float32(7.5)), float(np.float32(9.0))
    rf = {r._id for r in Q.range_filter(spark, folder).collect()}
    assert rf == {d["_id"] for d in docs if d["rating"] is not None and lo <= d["rating"] <= hi}
    counts = Counter(g for d in docs for g in set(d["genre"] or []))
    top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:10]
    got = [(r.rank, r.value, r.doc_count) for r in Q.facet_counts(spark, folder).orderBy("rank").collect()]
    assert got == [(i + 1, v, c) for i, (v, c) in enumerate(top)]
    ordered = sorted(docs, key=lambda d: (d["rating"] is None, -(d["rating"] or 0), d["_id"]))[:20]
    got = [(r.rank, r._id) for r in Q.sorted_top_k(spark, folder).orderBy("rank").collect()]
    assert got == [(i + 1, d["_id"]) for i, d in enumerate(ordered)]


def test_match_search_and_facets(spark, folder):
    docs, _ = R.loaded(folder)
    want = R.bm25(docs, "description", "salt map")
    got = [(r._id, r.score) for r in Q.match_search(spark, folder).orderBy("rank").collect()]
    assert [g[0] for g in got] == [w[0] for w in want[:10]]
    assert all(abs(a[1] - b[1]) < 2e-6 for a, b in zip(got, want))
    hits = {h[0] for h in want}
    counts = Counter(g for d in docs if d["_id"] in hits for g in set(d["genre"] or []))
    got = {r.value: r.doc_count for r in Q.search_facets(spark, folder).collect()}
    assert got == dict(counts)


def test_batch_match_search(spark, folder):
    docs, _ = R.loaded(folder)
    import pyarrow.parquet as pq

    requests = pq.read_table(f"{folder}/search_requests.parquet").to_pylist()
    got = {}
    for r in Q.batch_match_search(spark, folder).collect():
        got.setdefault(r.request_id, []).append((r.rank, r._id, r.score))
    expected = {}
    for req in requests:
        if req["field"] not in R.TEXT_FIELDS or not R.tokens(req["query_text"]):
            continue
        hits = R.bm25(docs, req["field"], req["query_text"])[: req["k"]]
        if hits:
            expected[req["request_id"]] = hits
    assert set(got) == set(expected)
    for rid, hits in expected.items():
        ranked = sorted(got[rid])
        assert [h[1] for h in ranked] == [h[0] for h in hits], rid
        assert [h[0] for h in ranked] == list(range(1, len(hits) + 1))


def test_upsert_documents_latest_wins(spark, folder):
    best = {}
    for land in sorted(R.landings(folder), key=lambda r: (r["landed_at"], r["batch_id"])):
        for i, e in enumerate(R.parse_body(land["body"]) or [], start=1):
            rejected, fields = R.map_element(e)
            if not rejected:
                best[(land["object_key"], i)] = (land["batch_id"], fields)
    got = {(r.object_key, r.position): r for r in Q.upsert_documents(spark, folder).collect()}
    assert set(got) == set(best)
    for key, (batch, fields) in best.items():
        assert got[key].batch_id == batch
        assert got[key].title == fields["title"]


def test_document_versions_and_batch_report(spark, folder):
    rows = R.landings(folder)
    cur = {r["object_key"]: r for r in R.current(rows)}
    got = {r.object_key: r for r in Q.document_versions(spark, folder).collect()}
    assert set(got) == set(cur)
    for k, r in cur.items():
        assert got[k].current_batch_id == r["batch_id"]
        assert got[k].landings == sum(1 for x in rows if x["object_key"] == k)
        assert got[k].elements == len(R.parse_body(r["body"]) or [])
    rep = {r.batch_id: r for r in Q.batch_load_report(spark, folder).collect()}
    for r in rows:
        els = R.parse_body(r["body"]) or []
        rejected = sum(1 for e in els if R.map_element(e)[0])
        got_r = rep[r["batch_id"]]
        assert (got_r.documents_read, got_r.documents_loaded, got_r.errors) == (
            len(els),
            len(els) - rejected,
            rejected,
        )


def test_edge_case_elements(spark):
    # Made-up landing for the test: one body holding each kind of defect.
    body = json.dumps(
        [
            {"title": "Salt Road", "year": 2001, "genre": ["Drama", "Sci-Fi"], "director": "Ana Reyes",
             "rating": 8.7, "description": "A pilot's long-lost map, a map of salt."},
            {"title": "Night Map", "year": "1999", "genre": "Drama", "director": "Ana Reyes, Bo Lind",
             "rating": "7.5", "description": "One map."},
            {"title": "Bad Year", "year": "soon"},
            {"year": 2010.7, "genre": [], "studio": "North"},
            {"title": {"en": "Nested"}},
            7,
            {"title": "Été", "genre": ["drama", "drama"], "description": None},
            {"title": 12, "director": True, "year": " -3.9e1 ", "rating": 1e39},
            {"title": "Huge", "year": 3e9},
            {"genre": [1, None, "x", True]},
        ]
    )
    df = spark.createDataFrame(
        [(1, "k.json", "2024-01-01 00:00:00", body)], "batch_id long, object_key string, landed_at string, body string"
    )
    got = {r.position: r for r in D.apply_mapping(df).collect()}
    assert [p for p, r in sorted(got.items()) if r.rejected] == [3, 5, 6, 8, 9]
    assert got[2].year == 1999 and got[2].genre == ["Drama"] and abs(got[2].rating - 7.5) < 1e-6
    assert got[4].year == 2010 and got[4].genre == []
    assert got[7].genre == ["drama", "drama"] and got[7].description is None
    assert got[10].genre == ["1", "x", "true"]


def test_search_request_stats_matches_sql(spark, folder):
    from compare import assert_same, duck

    assert_same(Q.search_request_stats(spark, folder), duck(folder).sql(Q.SEARCH_REQUEST_STATS_SQL))


def _random_value(rng, depth=0):
    kinds = ["null", "int", "float", "bool", "str", "numstr", "list", "obj"] if depth < 2 else ["null", "int", "str"]
    k = rng.choice(kinds)
    if k == "null":
        return None
    if k == "int":
        return rng.choice([0, 1, -7, 1999, 2**31 - 1, 2**31, -(2**31), 10**12])
    if k == "float":
        return rng.choice([2010.7, -0.5, 7.25, 1e39, 3.4e38, 1e-7, 99.99])
    if k == "bool":
        return rng.choice([True, False])
    if k == "str":
        return rng.choice(["Drama", "drama", "", "  Été  ", "soon", "NaN", "Inf", "l'été", "x,y"])
    if k == "numstr":
        return rng.choice(["1999", " 2001.9 ", "-3e1", "+.5", "1e400", "12.", "1_000", "0x10", "7,5"])
    if k == "list":
        return [_random_value(rng, depth + 1) for _ in range(rng.randint(0, 3))]
    return {"a": _random_value(rng, depth + 1)}


def test_mapping_agrees_with_rules_on_random_elements(spark):
    import random

    # Made-up elements for the test: every field takes values of every JSON kind.
    rng = random.Random(7)
    elements = []
    for _ in range(600):
        if rng.random() < 0.1:
            elements.append(_random_value(rng))
            continue
        el = {}
        for f in ("title", "year", "genre", "director", "rating", "description", "studio"):
            if rng.random() < 0.8:
                el[f] = _random_value(rng)
        elements.append(el)
    body = json.dumps(elements)
    df = spark.createDataFrame(
        [(1, "r.json", "2024-01-01 00:00:00", body)], "batch_id long, object_key string, landed_at string, body string"
    )
    got = {r.position: r for r in D.apply_mapping(df).collect()}
    assert len(got) == len(elements)
    for i, e in enumerate(json.loads(body), start=1):
        rejected, fields = R.map_element(e)
        row = got[i]
        assert row.rejected == rejected, (e, row)
        for f in ("title", "director", "description", "year", "genre"):
            assert getattr(row, f) == fields[f], (f, e, row)
        assert _close(row.rating, fields["rating"]), (e, row)
