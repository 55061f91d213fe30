"""Incremental merges, file streams and JSON array files, on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from compare import multiset
from lakelane.operators import documents as D
from lakelane.operators import trips as ops
from lakelane.sources.json_arrays import read_json_arrays, write_json_arrays
from lakelane.streaming import document_stream

TRIP_SCHEMA = (
    "vendorid long, tpep_pickup_datetime timestamp_ntz, passenger_count long, trip_distance double, "
    "fare_amount double, tip_amount double, total_amount double, year string, month string, source_file string"
)


def _trip(vendor, ts, pax, dist, fare, tip, total, year, month, key):
    return (vendor, None if ts is None else dt.datetime.fromisoformat(ts), pax, dist, fare, tip, total, year, month, key)


# Made-up landed files: January, February (with a late January row and a NULL
# pickup), and March (with a row from a faulty clock and a repeated row).
FILES = {
    "yellow/year=2024/month=01/a.parquet": [
        _trip(1, "2024-01-03 08:10:00", 1, 2.0, 10.0, 1.0, 12.0, "2024", "01", "yellow/year=2024/month=01/a.parquet"),
        _trip(2, "2024-01-03 08:40:00", 2, 3.5, 14.5, 0.0, 16.0, "2024", "01", "yellow/year=2024/month=01/a.parquet"),
        _trip(None, "2024-01-20 23:59:00", 0, 1.0, 5.0, 0.0, 6.0, "2024", "01", "yellow/year=2024/month=01/a.parquet"),
    ],
    "yellow/year=2024/month=02/b.parquet": [
        _trip(1, "2024-01-31 23:50:00", 1, 4.0, 20.0, 2.0, 23.5, "2024", "02", "yellow/year=2024/month=02/b.parquet"),
        _trip(1, "2024-02-02 10:00:00", 3, 1.2, 7.0, 1.4, 9.9, "2024", "02", "yellow/year=2024/month=02/b.parquet"),
        _trip(2, None, 1, 2.0, 9.0, 0.0, 10.0, "2024", "02", "yellow/year=2024/month=02/b.parquet"),
    ],
    "yellow/year=2024/month=03/c.parquet": [
        _trip(2, "2098-03-01 01:00:00", 1, 2.0, 9.0, 0.0, 10.0, "2024", "03", "yellow/year=2024/month=03/c.parquet"),
        _trip(2, "2024-03-05 07:00:00", 1, 2.0, 9.0, 0.0, 10.0, "2024", "03", "yellow/year=2024/month=03/c.parquet"),
        _trip(2, "2024-03-05 07:00:00", 1, 2.0, 9.0, 0.0, 10.0, "2024", "03", "yellow/year=2024/month=03/c.parquet"),
    ],
}


def _frame(spark, keys):
    rows = [r for k in keys for r in FILES[k]]
    return spark.createDataFrame(rows, TRIP_SCHEMA)


def _hourly_rows(df):
    return multiset(df.select(*ops.HOURLY_COLUMNS).collect())


def _files_under(path):
    out = set()
    for root, _, names in os.walk(path):
        out |= {os.path.join(root, n) for n in names if n.endswith(".parquet")}
    return out


LANDING = "batch_id long, object_key string, landed_at timestamp_ntz, body string"


def _landing(batch, key, when, docs):
    return (batch, key, dt.datetime.fromisoformat(when), json.dumps(docs))


def test_document_stream_replaces_by_position(spark, tmp_path):
    # Made-up landings: file a lands twice (the second copy is shorter and
    # edits its first movie), and file b holds a rejected element.
    first = [
        _landing(1, "a.json", "2024-01-01 00:00:00", [{"title": "One", "year": 2001}, {"title": "Two"}]),
        _landing(2, "b.json", "2024-01-02 00:00:00", [{"title": {"x": 1}}, {"title": "Four", "genre": "Drama"}]),
    ]
    second = [_landing(3, "a.json", "2024-01-03 00:00:00", [{"title": "One, again", "year": "2002"}])]
    landing, target, ck = str(tmp_path / "landing"), str(tmp_path / "index"), str(tmp_path / "ck")
    spark.createDataFrame(first, LANDING).write.mode("append").parquet(landing)
    document_stream.run_incremental_document_load(spark, landing, target, ck)
    spark.createDataFrame(second, LANDING).write.mode("append").parquet(landing)
    document_stream.run_incremental_document_load(spark, landing, target, ck)
    index = document_stream.run_incremental_document_load(spark, landing, target, ck)
    docs = {(r.object_key, r.position): r for r in index.documents().collect()}
    assert set(docs) == {("a.json", 1), ("a.json", 2), ("b.json", 2)}
    assert docs[("a.json", 1)].title == "One, again" and docs[("a.json", 1)].year == 2002
    assert docs[("a.json", 2)].batch_id == 1
    batch = D.upsert_documents(spark.createDataFrame(first + second, LANDING))
    assert {(r.object_key, r.position, r.batch_id) for r in batch.collect()} == {
        (k[0], k[1], r.batch_id) for k, r in docs.items()
    }
    terms = {r.term for r in index.entries().filter("field = 'title' AND object_key = 'a.json' AND position = 1").collect()}
    assert terms == {"one", "again"}


@pytest.mark.parametrize("per_file", [1, 2, 10])
def test_json_arrays_round_trip(spark, tmp_path, per_file):
    # Made-up documents with ids out of order across partitions.
    docs = [(i, json.dumps({"title": f"t{i}", "n": i})) for i in (5, 1, 4, 2, 3)]
    df = spark.createDataFrame(docs, "_id long, _source string").repartition(3)
    path = str(tmp_path / f"json{per_file}")
    write_json_arrays(df, path, file_bytes=per_file * (len(docs[0][1]) + 1))
    got = sorted((r.ordinal, json.loads(r.document)["n"]) for r in read_json_arrays(spark, path).collect())
    assert got == [(i, i) for i in range(1, 6)]
    files = sorted(_files_under_text(path))
    assert len(files) == -(-5 // per_file)
    firsts = [json.loads(open(f).read())[0]["n"] for f in files]
    assert firsts == sorted(firsts)


def _files_under_text(path):
    out = []
    for root, _, names in os.walk(path):
        out += [os.path.join(root, n) for n in names if n.startswith("part-")]
    return out
