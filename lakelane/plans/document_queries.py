"""Named movie-document and search queries over a folder of landed tables.

Each function takes a session and the folder holding ``movie_batches.parquet``
(and ``search_requests.parquet``) and returns a DataFrame. Index-backed
queries type and number the current landings once, write that to the
shared folder, and derive the index tables from it.
"""

from __future__ import annotations

import uuid
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelane.functions.mapping import MAPPED_FIELDS
from lakelane.functions.text import distinct_tokens
from lakelane.operators import documents as D
from lakelane.operators import index as I
from lakelane.operators import search as S
from lakelane.plans import document_load as L
from lakelane.session import fresh_dir, materialize
from lakelane.sources.index_store import INDEX_TABLES, IndexStore
from lakelane.sources.json_arrays import read_json_arrays, write_json_arrays
from lakelane.sources.live_index import LiveIndex
from lakelane.sources.tables import read_table

SEARCH_FIELD = "description"
SEARCH_TEXT = "salt map"


def landings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "movie_batches")


class LoadedIndex:
    """Index tables of the current landings, for queries that need one or two of them.

    Typed elements are written once to the shared folder; text postings are
    too, when a query first needs them.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.mapped = materialize(D.mapped_current(landings(spark, folder)), "typed-elements")
        self.documents = D.documents_of(self.mapped)
        self.keywords = I.keyword_postings(self.documents)
        self.stats = I.field_stats(self.documents)

    @cached_property
    def postings(self) -> DataFrame:
        return materialize(I.text_postings(self.documents), "text-postings")


def loaded_store(spark: SparkSession, folder: str) -> IndexStore:
    """A store with one version: a full load of the landings."""
    store = IndexStore(spark, fresh_dir(spark, "index"))
    L.load_documents(spark, landings(spark, folder), store)
    return store


def json_array_scan(spark: SparkSession, folder: str) -> DataFrame:
    return D.json_array_scan(landings(spark, folder))


def apply_mapping(spark: SparkSession, folder: str) -> DataFrame:
    return D.apply_mapping(landings(spark, folder))


def assign_ids(spark: SparkSession, folder: str) -> DataFrame:
    return D.assign_ids(landings(spark, folder))


def split_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected elements of the current landings, written to their own table."""
    mapped = D.mapped_current(landings(spark, folder))
    path = f"{fresh_dir(spark, 'split_rejects')}/rejects"
    D.rejects_of(mapped).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def document_versions(spark: SparkSession, folder: str) -> DataFrame:
    return D.document_versions(landings(spark, folder))


def batch_load_report(spark: SparkSession, folder: str) -> DataFrame:
    return D.batch_load_report(landings(spark, folder))


def upsert_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Take all landings into a live index, postings and statistics included; return its documents."""
    index = LiveIndex(spark, fresh_dir(spark, "upsert_documents"))
    index.apply(landings(spark, folder), "all")
    return index.documents().select("object_key", "position", "batch_id", *MAPPED_FIELDS)


def _database() -> str:
    return f"movies_{uuid.uuid4().hex[:10]}"


def document_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run the loader into a fresh index folder; return the published documents by name."""
    store = IndexStore(spark, fresh_dir(spark, "document_load"), _database())
    L.load_documents(spark, landings(spark, folder), store)
    return spark.table(f"{store.database}.documents")


def load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of a full load: read, loaded, rejected and finally present."""
    r = L.load_documents(spark, landings(spark, folder), IndexStore(spark, fresh_dir(spark, "load_report")))
    return spark.createDataFrame(
        [(r.documents_read, r.documents_loaded, r.errors, r.total_documents)],
        "documents_read bigint, documents_loaded bigint, errors bigint, total_documents bigint",
    )


def replace_index(spark: SparkSession, folder: str) -> DataFrame:
    """Publish an index of the superseded landings, then replace it by a full load.

    Returns the size of each table that is visible by name afterwards. The
    replaced index is deleted.
    """
    store = IndexStore(spark, fresh_dir(spark, "replace_index"), _database())
    all_landings = landings(spark, folder)
    superseded = all_landings.join(D.latest_landings(all_landings).select("batch_id"), "batch_id", "left_anti")
    store.publish(L.build_index(materialize(D.mapped_current(superseded), "typed-elements")))
    L.load_documents(spark, all_landings, store)
    store.remove_replaced()
    parts = [
        spark.table(f"{store.database}.{name}").select(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")
        )
        for name in INDEX_TABLES
    ]
    return reduce(DataFrame.unionByName, parts)


def monthly_versions(spark: SparkSession, folder: str) -> IndexStore:
    """A store with the versions that a monthly schedule of the loader publishes."""
    store = IndexStore(spark, fresh_dir(spark, "monthly_versions"))
    L.replay_monthly_loads(spark, landings(spark, folder), store)
    return store


def index_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every version the monthly loader publishes: its time and the rows of each table."""
    return monthly_versions(spark, folder).versions().drop("load")


def index_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that each monthly index version added, changed or removed."""
    return monthly_versions(spark, folder).changes()


def published_index_search(spark: SparkSession, folder: str) -> DataFrame:
    """Hits of every logged request, from the index version in force when it was asked."""
    return monthly_versions(spark, folder).search(read_table(spark, folder, "search_requests"))


def numeric_index(spark: SparkSession, folder: str) -> DataFrame:
    """Years and ratings of the loaded documents in order of value, as the index stores them."""
    return loaded_store(spark, folder).table("numeric_values").drop("load")


def json_array_sink(spark: SparkSession, folder: str) -> DataFrame:
    idx = LoadedIndex(spark, folder)
    path = f"{fresh_dir(spark, 'json_array_sink')}/movies_json"
    write_json_arrays(idx.documents, path)
    return read_json_arrays(spark, path)


def text_index(spark: SparkSession, folder: str) -> DataFrame:
    return LoadedIndex(spark, folder).postings


def keyword_index(spark: SparkSession, folder: str) -> DataFrame:
    return LoadedIndex(spark, folder).keywords


def field_stats(spark: SparkSession, folder: str) -> DataFrame:
    return LoadedIndex(spark, folder).stats


def term_statistics(spark: SparkSession, folder: str) -> DataFrame:
    return I.term_statistics(LoadedIndex(spark, folder).postings)


def term_filter(spark: SparkSession, folder: str) -> DataFrame:
    docs = LoadedIndex(spark, folder).documents
    return S.term_filter(docs, "genre", ["Drama", "Sci-Fi"]).select("_id", "title")


def range_filter(spark: SparkSession, folder: str) -> DataFrame:
    docs = LoadedIndex(spark, folder).documents
    return S.range_filter(docs, "rating", 7.5, 9.0).select("_id", "rating")


def facet_counts(spark: SparkSession, folder: str) -> DataFrame:
    return S.facet_counts(LoadedIndex(spark, folder).keywords, "genre", k=10)


def sorted_top_k(spark: SparkSession, folder: str) -> DataFrame:
    return S.sorted_top_k(LoadedIndex(spark, folder).documents, "rating", 20, descending=True)


def match_search(spark: SparkSession, folder: str) -> DataFrame:
    tables = loaded_store(spark, folder).search_tables()
    return S.match(*tables, SEARCH_FIELD, SEARCH_TEXT, 10)


def batch_match_search(spark: SparkSession, folder: str) -> DataFrame:
    """Hits of every logged request, its filters left aside."""
    requests = S.without_filters(read_table(spark, folder, "search_requests"))
    return loaded_store(spark, folder).search_newest(requests).drop("version")


def filtered_match_search(spark: SparkSession, folder: str) -> DataFrame:
    """Hits of every logged request that pass its filters."""
    return loaded_store(spark, folder).search_newest(read_table(spark, folder, "search_requests")).drop("version")


def search_facets(spark: SparkSession, folder: str) -> DataFrame:
    """Genre counts over every document whose description holds a query token."""
    idx = LoadedIndex(spark, folder)
    terms = spark.range(1).select(F.explode(distinct_tokens(F.lit(SEARCH_TEXT))).alias("term"))
    hits = S.matching_documents(idx.postings, SEARCH_FIELD, terms)
    genres = idx.keywords.filter(F.col("field") == "genre").join(hits, "_id", "left_semi")
    return genres.groupBy("value").agg(F.count(F.lit(1)).alias("doc_count"))


def search_request_stats(spark: SparkSession, folder: str) -> DataFrame:
    return S.request_stats(read_table(spark, folder, "search_requests"))


# Result SQL (DuckDB dialect) for the request statistics; DuckDB's regular
# expressions know the same letter, mark and number classes.
SEARCH_REQUEST_STATS_SQL = r"""
WITH r AS (
  SELECT field, k, genre, year_from, year_to, min_rating,
         list_sort(list_distinct(regexp_extract_all(lower(query_text),
                   '[\p{L}\p{M}\p{N}_]+(?:[''’.][\p{L}\p{M}\p{N}_]+)*'))) AS t
  FROM search_requests WHERE field IN ('title', 'director', 'description'))
SELECT field, array_to_string(t, ' ') AS terms, count(*) AS requests, max(k) AS max_k,
       count(DISTINCT (genre, year_from, year_to, min_rating)) AS filter_sets
FROM r WHERE len(t) > 0 GROUP BY field, t"""
