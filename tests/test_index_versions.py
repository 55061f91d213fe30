"""Index versions, their changes and searches on them, against the plain statement of the rules."""

from __future__ import annotations

import movie_rules as R
import pyarrow.parquet as pq
import pytest
from compare import multiset
from pyspark.sql import functions as F

from lakelane.operators import search as S
from lakelane.plans import document_queries as Q
from lakelane.sources.tables import read_table


@pytest.fixture(params=["sf0.001", "odd"], scope="module")
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def versions(folder):
    return R.versions(folder)


@pytest.fixture(scope="module")
def store(spark, folder):
    return Q.monthly_versions(spark, folder)


def test_versions_count_their_tables(store, versions):
    got = [tuple(r) for r in store.versions().drop("load").orderBy("version").collect()]
    expected = []
    for number, (at, docs, rejects) in enumerate(versions, start=1):
        values = sum(len(set(d["genre"] or [])) + (d["title"] is not None) + (d["director"] is not None) for d in docs)
        expected.append((number, at, len(docs), len(rejects), len(R.postings(docs)), values, 3))
    assert got == expected


def test_changes_between_versions(store, versions):
    expected, before = {}, {}
    for number, (_, docs, _) in enumerate(versions, start=1):
        after = {d["at"]: d for d in docs}
        for at in before.keys() | after.keys():
            old, new = before.get(at), after.get(at)
            if old and new and all(old[f] == new[f] for f in R.FIELDS):
                continue
            change = "changed" if old and new else "added" if new else "removed"
            expected[(number, *at)] = (change, old and old["_id"], new and new["_id"])
        before = after
    got = {tuple(r)[:3]: tuple(r)[3:] for r in store.changes().collect()}
    assert got == expected


def test_requests_are_answered_by_the_version_in_force(spark, folder, store, versions):
    expected, known = {}, {}
    for request in pq.read_table(f"{folder}/search_requests.parquet").to_pylist():
        number = sum(at <= request["requested_at"] for at, *_ in versions)
        if number:
            hits = R.answer(versions[number - 1][1], request, known.setdefault(number, {}))
            expected |= {(request["request_id"], i): (number, *hit) for i, hit in enumerate(hits, start=1)}
    rows = store.search(read_table(spark, folder, "search_requests")).collect()
    got = {(r.request_id, r["rank"]): (r.version, r._id, r.score) for r in rows}
    assert len(got) == len(rows) and got.keys() == expected.keys()
    for key, (version, _id, score) in expected.items():
        assert got[key][:2] == (version, _id)
        assert abs(got[key][2] - score) < 2e-6


def test_terms_that_cannot_make_a_hit_are_left_out_without_loss(spark, folder, store, monkeypatch):
    requests = S.without_filters(read_table(spark, folder, "search_requests")).withColumn("k", F.lit(2))
    # Made-up requests: a rare word beside the most common ones.
    common = store.table("term_statistics").filter("field = 'description'").orderBy(F.col("df").desc()).limit(3)
    words = " ".join(r.term for r in common.collect())
    rare = store.table("term_statistics").filter("field = 'description' AND df = 2").orderBy("term").limit(20)
    at = F.lit("2024-12-01 00:00:00").cast("timestamp_ntz")
    mixed = rare.select(
        (F.xxhash64("load", "term")).alias("request_id"), at.alias("requested_at"), "field",
        F.concat(F.lit(words + " "), "term").alias("query_text"), F.lit(2).alias("k"),
    )
    requests = requests.unionByName(mixed, allowMissingColumns=True)
    left_out = []
    weigh = S.query_terms

    def all_needed(*args):
        terms = weigh(*args)
        left_out.append(terms.filter("NOT needed").count())
        return terms.withColumn("needed", F.lit(True))

    pruned = multiset(store.search(requests).collect())
    monkeypatch.setattr(S, "query_terms", all_needed)
    assert multiset(store.search(requests).collect()) == pruned
    assert left_out[0] > 0


def test_filtered_search_equals_the_plain_rules(spark, folder):
    docs, _ = R.loaded(folder)
    known, expected = {}, set()
    for request in pq.read_table(f"{folder}/search_requests.parquet").to_pylist():
        hits = R.answer(docs, request, known)
        expected |= {(request["request_id"], i, hit[0]) for i, hit in enumerate(hits, start=1)}
    assert {tuple(r)[:3] for r in Q.filtered_match_search(spark, folder).collect()} == expected


def test_numeric_index_is_stored_in_order_of_value(spark, folder):
    docs, _ = R.loaded(folder)
    index = Q.numeric_index(spark, folder)
    expected = {(f, float(d[f]), d["_id"]) for d in docs for f in ("year", "rating") if d[f] is not None}
    assert {tuple(r) for r in index.collect()} == expected
