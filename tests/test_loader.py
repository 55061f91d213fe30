"""The loader job: validation before publishing, index replacement, shared folders."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from lakelane.plans import document_queries as Q
from lakelane.session import fresh_dir, shared_dir

LANDING = "batch_id long, object_key string, landed_at timestamp_ntz, body string"


def _landings(spark, rows):
    return spark.createDataFrame(
        [(b, k, dt.datetime.fromisoformat(t), body) for b, k, t, body in rows], LANDING
    )


def test_replace_index_reports_current_tables(spark, sf001):
    sizes = {r.table_name: r.row_count for r in Q.replace_index(spark, sf001).collect()}
    idx = Q.LoadedIndex(spark, sf001)
    assert sizes == {
        "documents": idx.documents.count(),
        "rejects": Q.split_rejects(spark, sf001).count(),
        "text_postings": idx.postings.count(),
        "keyword_postings": idx.keywords.count(),
        "field_stats": 3,
    }


def test_scratch_folders_live_under_the_checkpoint_folder(spark):
    base = shared_dir(spark)
    assert spark.sparkContext.getCheckpointDir().rstrip("/") == base
    assert fresh_dir(spark, "x").startswith(base + "/lakelane/x-")
    assert fresh_dir(spark, "x") != fresh_dir(spark, "x")
