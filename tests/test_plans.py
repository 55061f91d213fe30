"""Physical-plan properties that matter on large inputs."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakelane.operators import search as S
from lakelane.operators import synth
from lakelane.operators import trips as ops
from lakelane.plans import document_queries as Q


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_needs_no_shuffle(spark, sf001):
    df = ops.enrich(spark.read.parquet(f"{sf001}/trip_records.parquet"))
    assert "Exchange" not in _plan(df)


def test_generation_needs_no_shuffle(spark):
    assert "Exchange" not in _plan(synth.generate_trips(spark, 5000, 1))


def test_search_broadcasts_only_query_terms(spark, sf001):
    store = Q.loaded_store(spark, sf001)
    postings, *statistics = store.search_tables()
    load = store.newest_load()
    requests = spark.read.parquet(f"{sf001}/search_requests.parquet").withColumn("load", F.lit(load))
    terms = S.query_terms(S.distinct_queries(requests)[1], *statistics)
    plan = _plan(S.posting_pairs(terms, postings))
    assert plan.count("BroadcastExchange") == 1
    # The scan under the broadcast reads the query terms, not the postings.
    broadcast_scan = plan.split("BroadcastExchange", 1)[1].split("FileScan parquet [", 1)[1].split("]", 1)[0]
    columns = {c.split("#")[0] for c in broadcast_scan.split(",")}
    assert {"tid", "idf"} <= columns and not {"tf", "dl"} & columns


def test_one_search_filters_the_postings_scan_by_term(spark, sf001):
    postings = Q.loaded_store(spark, sf001).search_tables()[0]
    plan = _plan(postings.filter((F.col("field") == "title") & F.col("term").isin("salt", "map")))
    assert "In(term, [map,salt])" in plan or "In(term, [salt,map])" in plan
