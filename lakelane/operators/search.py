"""Relevance search, filters, facets and top-k over the index tables.

``score(d) = sum(idf(t) * tf * (k1 + 1) / (tf + k1 * (1 - b + b * dl / avgdl)))`` over the
distinct query terms a document holds, ``idf = ln(1 + (N - df + 0.5) / (df + 0.5))``,
``k1 = 1.2``, ``b = 0.75``; ``N`` and ``avgdl`` cover documents with at least one
token in the field. Scores are rounded to six decimals and ties go to the
smaller ``_id``.

A batch of requests, each on its own index version, is answered in one job:

- Documents are split into shards. Each task scores all queries on one shard and
  returns their best hits there, so no row is made for a scored document.
- Postings carry the fields that filters test, so no document is looked up. A
  shard stops reading a query's common words once no further document can be a hit.
- Stored statistics bound every term's share of a score from above, and the k-th
  best score from below. Terms that together stay under that bound cannot lift a
  document into the hits, so their postings, usually by far the most, count
  only for documents that hold another term of the query.
- The query terms are broadcast to the postings scan when their count is
  below a fixed bound (no posting moves); above it the join is shuffled on
  field, term and a salt that spreads very common terms over tasks.
- Ranking merges at most k hits per query and shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakelane.functions.text import distinct_tokens
from lakelane.llm.shipping import ship_package
from lakelane.operators.index import FILTER_FIELDS, K1, PART_STEPS, TEXT_FIELDS, tf_part
from lakelane.operators.scoring import SLACK, best_hits
from lakelane.operators.trips import ranked_top
from lakelane.session import materialize

SCORE_DECIMALS = 6
# Postings of one shard of the documents, at most and at least, and the queries that one task holds.
SHARD_POSTINGS = 2_000_000
LEAST_SHARD_POSTINGS = 200_000
PANEL_QUERIES = 250_000
DEFAULT_SALTS = 8
# Largest number of (query, term) rows broadcast to the postings scan; a row
# is under 100 bytes, so the broadcast stays within a few tens of megabytes.
BROADCAST_QUERY_TERMS = 250_000

FILTER_COLUMNS = ("genre", "year_from", "year_to", "min_rating")


def answerable(requests: DataFrame) -> DataFrame:
    """Requests whose field is exactly a text field and whose text has a token, with sorted distinct ``terms``."""
    valid = requests.filter(F.col("field").isin(*TEXT_FIELDS))
    return valid.withColumn("terms", distinct_tokens(F.col("query_text"))).filter(F.size("terms") > 0)


def request_stats(requests: DataFrame) -> DataFrame:
    """Per distinct answerable query (field and sorted distinct terms): how often it
    was asked, the largest k, and how many distinct filter combinations came with it.

    A query asked by a large share of the log only grows the map-side partial
    aggregates.
    """
    reqs = answerable(requests)
    filters = F.to_json(F.struct(*[F.col(c) for c in FILTER_COLUMNS]))
    return reqs.groupBy("field", "terms").agg(
        F.count(F.lit(1)).alias("requests"),
        F.max("k").alias("max_k"),
        F.countDistinct(filters).alias("filter_sets"),
    ).select("field", F.array_join("terms", " ").alias("terms"), "requests", "max_k", "filter_sets")


def _digest(*parts: str) -> Column:
    return F.sha2(F.to_json(F.struct(*parts)), 256)


def distinct_queries(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Answerable requests that want a hit, and their distinct queries with the largest k asked.

    ``tid`` is common to the queries of equal load, field and terms; ``qid`` also
    tells filters apart. Both are compact ids, fixed by a write.
    """
    valid = answerable(requests).filter(F.col("k") > 0)
    valid = valid.withColumn("text_key", _digest("load", "field", "terms"))
    valid = valid.withColumn("query_key", _digest("text_key", *FILTER_COLUMNS))
    keys = ["query_key", "text_key", "load", "field", "terms", *FILTER_COLUMNS]
    grouped = valid.groupBy(*keys).agg(F.max("k").cast("int").alias("kmax"))
    queries = materialize(grouped.withColumn("qid", F.monotonically_increasing_id()), "queries")
    texts = queries.groupBy("text_key").agg(F.min("qid").alias("tid"))
    return valid, materialize(queries.join(texts, "text_key"), "query-texts")


def query_terms(queries: DataFrame, term_stats: DataFrame, field_stats: DataFrame) -> DataFrame:
    """Every indexed term of every text: ``(tid, load, field, term, idf, avgdl, needed)``.

    A term is not needed if it and all terms of smaller weight together stay
    below the text's k-th best score. That score is at least any single term's
    k-th best share, which the stored counts by share give. Filters may drop
    those documents, so texts with filters need all their terms.
    """
    unfiltered = F.coalesce(*[F.col(c).cast("string") for c in FILTER_COLUMNS]).isNull()
    texts = queries.groupBy("tid", "load", "field", "terms").agg(
        F.max("kmax").alias("k"), F.every(unfiltered).alias("unfiltered")
    )
    terms = texts.select("tid", "load", "field", "k", "unfiltered", F.explode("terms").alias("term"))
    n = F.col("n_docs").cast("double")
    idf = F.log(1.0 + (n - F.col("df") + 0.5) / (F.col("df") + 0.5))
    steps_held = F.size(F.filter("holders", lambda count: count >= F.col("k")))
    sure_part = F.when(F.col("unfiltered"), steps_held / F.lit(PART_STEPS) * F.lit(K1 + 1)).otherwise(0.0)
    found = terms.join(term_stats, ["load", "field", "term"]).join(field_stats, ["load", "field"])
    weighted = found.select(
        "tid", "load", "field", "term", idf.alias("idf"), (F.col("n_tokens") / n).alias("avgdl"),
        (idf * F.col("max_part")).alias("_most"), (idf * sure_part).alias("_sure"),
    )
    text = Window.partitionBy("tid")
    lightest_first = text.orderBy("_most", "term").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    needed = F.sum("_most").over(lightest_first) >= F.max("_sure").over(text) - F.lit(SLACK)
    return materialize(weighted.withColumn("needed", needed).drop("_most", "_sure"), "query-terms")


def posting_pairs(terms: DataFrame, postings: DataFrame, salts: int = DEFAULT_SALTS) -> DataFrame:
    """Every posting of every query term."""
    keys = ["load", "field", "term"]
    if terms.count() <= BROADCAST_QUERY_TERMS:
        # Size checked. Postings stay where they are.
        return postings.join(F.broadcast(terms), keys)
    salted = terms.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    spread = postings.withColumn("_salt", F.pmod(F.col("_id"), F.lit(salts)).cast("int"))
    return spread.join(salted.hint("shuffle_hash"), [*keys, "_salt"]).drop("_salt")


def shard_hits(queries: DataFrame, terms: DataFrame, postings: DataFrame) -> DataFrame:
    """``(qid, kmax, _id, score)``: the hits of every query in every shard of the documents.

    Queries go to the shards and only their best hits leave them, so that what
    moves doesn't grow with the documents that hold a common term.
    """
    ship_package(postings.sparkSession)
    held, cores = postings.count(), postings.sparkSession.sparkContext.defaultParallelism
    # Small indexes are split further, so that no core idles.
    shards = max(1, -(-held // SHARD_POSTINGS), min(cores, held // LEAST_SHARD_POSTINGS))
    panels = max(1, -(-queries.count() // PANEL_QUERIES))

    def numbers(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    words = terms.groupBy("tid").agg(F.collect_list(F.struct("term", "idf", "needed")).alias("words"))
    columns = ["tid", "qid", "load", "field", "kmax", *FILTER_COLUMNS, "words"]
    asked = queries.join(words, "tid").select(
        *columns, F.pmod(F.xxhash64("tid"), F.lit(panels)).cast("int").alias("panel"), numbers(shards).alias("shard")
    )
    part = tf_part(F.col("tf"), F.col("dl"), F.col("avgdl")).alias("part")
    held = posting_pairs(terms.select("load", "field", "term", "avgdl").distinct(), postings).select(
        "load", "field", "term", "_id", part, *[F.col(f).alias(f"d_{f}") for f in FILTER_FIELDS],
        numbers(panels).alias("panel"), F.pmod("_id", F.lit(shards)).cast("int").alias("shard"),
    )
    keys = ["load", "field", "panel", "shard"]
    grouped = held.groupBy(*keys).cogroup(asked.groupBy(*keys))
    return grouped.applyInArrow(best_hits(SCORE_DECIMALS), "qid long, kmax int, _id long, score double")


def top_hits(scores: DataFrame, kmax_bound: int, k_col: str = "kmax") -> DataFrame:
    """Rank hits per query by score, then ``_id``; keep ranks up to each query's k.

    ``kmax_bound`` is a literal upper bound on k, which lets Spark cut each
    query's candidates to that many rows per task before the shuffle.
    """
    w = Window.partitionBy("qid").orderBy(F.col("score").desc(), F.col("_id").asc())
    ranked = scores.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= F.lit(kmax_bound))
    return ranked.filter(F.col("rank") <= F.col(k_col)).withColumn("rank", F.col("rank").cast("int"))


def fan_out(
    requests: DataFrame, hits: DataFrame, salts: int = DEFAULT_SALTS, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Give each request the hits of its query, up to its own k; ``carry`` names request columns to keep.

    Requests are salted by id and the (at most k per query) hits replicated
    per salt, so a query asked by a large share of requests is spread out.
    """
    req = requests.select("request_id", *carry, "qid", F.col("k").alias("_k")).withColumn(
        "_salt", F.pmod(F.col("request_id"), F.lit(salts)).cast("int")
    )
    rep = hits.select("qid", "rank", "_id", "score").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))
    )
    joined = req.join(rep, ["qid", "_salt"])
    return joined.filter(F.col("rank") <= F.col("_k")).select("request_id", *carry, "rank", "_id", "score")


def answer_requests(
    requests: DataFrame, postings: DataFrame, term_stats: DataFrame, field_stats: DataFrame
) -> DataFrame:
    """``(request_id, version, rank, _id, score)``: each answerable request's top k hits that pass its filters.

    ``requests`` carry the ``version`` that answers them and its ``load``; the
    tables hold all loads.
    """
    valid, queries = distinct_queries(requests)
    # The largest k bounds what each task sends to the ranking. Loads that nobody asks, one per version, are not read.
    largest_k, loads = queries.agg(F.max("kmax"), F.collect_set("load")).first()
    tables = [t.filter(F.col("load").isin(loads)) for t in (term_stats, field_stats, postings)]
    hits = top_hits(shard_hits(queries, query_terms(queries, *tables[:2]), tables[2]), int(largest_k or 0))
    return fan_out(valid.join(queries.select("query_key", "qid"), "query_key"), hits, carry=("version",))


def without_filters(requests: DataFrame) -> DataFrame:
    """The requests as if they had asked for no filter."""
    return requests.withColumns({c: F.lit(None).cast(requests.schema[c].dataType) for c in FILTER_COLUMNS})


def match(postings: DataFrame, term_stats: DataFrame, field_stats: DataFrame, field: str, text: str, k: int) -> DataFrame:
    """``(rank, _id, score)``: the top ``k`` documents of one index for one query on one field.

    The query's terms are filters on the scans of postings and statistics, which
    are stored in order of term.
    """
    spark = postings.sparkSession
    columns = "request_id long, version int, load string, field string, query_text string, k int, genre string, "
    columns += "year_from int, year_to int, min_rating double"
    request = spark.createDataFrame([(0, 0, "", field, text, k, None, None, None, None)], columns)
    words = answerable(request).select("terms").first()
    wanted = (F.col("field") == field) & F.col("term").isin(*(words["terms"] if words else []))
    tables = [postings.filter(wanted), term_stats.filter(wanted), field_stats]
    return answer_requests(request, *[t.withColumn("load", F.lit("")) for t in tables]).select("rank", "_id", "score")


def term_filter(docs: DataFrame, field: str, values: list[str]) -> DataFrame:
    """Documents with an exact, case-sensitive value of a keyword field."""
    vals = [F.lit(v) for v in values]
    if field == "genre":
        cond = F.exists(F.col("genre"), lambda x: x.isin(*vals))
    else:
        cond = F.col(field.removesuffix(".keyword")).isin(*vals)
    return docs.filter(F.coalesce(cond, F.lit(False)))


def range_filter(docs: DataFrame, field: str, low=None, high=None) -> DataFrame:
    """Documents whose numeric field lies within inclusive bounds of the field's type."""
    col = F.col(field)
    dtype = docs.schema[field].dataType.simpleString()
    cond = col.isNotNull()
    if low is not None:
        cond = cond & (col >= F.lit(low).cast(dtype))
    if high is not None:
        cond = cond & (col <= F.lit(high).cast(dtype))
    return docs.filter(cond)


def facet_counts(keyword_postings: DataFrame, field: str, k: int | None = None) -> DataFrame:
    """Documents per value of a keyword field; with ``k``, the top k ranked by count then value."""
    counts = (
        keyword_postings.filter(F.col("field") == field)
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("doc_count"))
    )
    if k is None:
        return counts
    return ranked_top(counts, [F.col("doc_count").desc(), F.col("value").asc()], k)


def sorted_top_k(docs: DataFrame, field: str, k: int, descending: bool = True) -> DataFrame:
    """The first ``k`` documents by ``field`` (NULLs last), ties by ``_id``."""
    col = F.col(field)
    order = [col.desc_nulls_last() if descending else col.asc_nulls_last(), F.col("_id").asc()]
    return ranked_top(docs.select("_id", field), order, k)


def matching_documents(postings: DataFrame, field: str, text_terms: DataFrame) -> DataFrame:
    """Distinct ``_id`` of documents whose ``field`` holds at least one of the terms."""
    return (
        postings.filter(F.col("field") == field)
        .join(text_terms, "term", "left_semi")
        .select("_id")
        .distinct()
    )
