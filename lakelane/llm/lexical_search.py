"""Ranked full-text search through bit-sliced Bloom signatures.

Every document has a signature: a Bloom filter of its terms, and of how often
they occur. The signatures of a block of documents are stored by bit position,
one bitmap over the documents each, so that the documents that may hold a term
are the AND of a few bitmaps. A filter never misses a term, so the weights of
the terms found add up to an upper bound of a document's score. Only documents
whose bound reaches the score of a query's k-th best known document are read
and scored exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakelane.llm.shipping import ship_package
from lakelane.llm.text_blocks import TextBlock, mix, text_blocks
from lakelane.session import materialize

# Signature bits per entry, and bits set per entry: about 2 % of absent terms seem present.
BITS_PER_ENTRY = 8
HASHES = 3
# A signature tells apart these numbers of occurrences; a term counts up to just below the next.
OCCURRENCE_STEPS = np.array([1, 2, 3, 4, 6, 8, 12, 16, 24, 32, 48, 64, 128, 256, 512, 1024])
# Queries are answered together up to this many bytes of text.
QUERY_BYTES = 1 << 20
# Terms x documents that are weighed at once.
CELLS = 1 << 21

# Bytes outside terms become blanks, A-Z become lower case. Bytes from 0x80 on belong to terms.
_TERM_BYTES = np.arange(256, dtype=np.uint8)
_TERM_BYTES[:128] = [b + 32 if 65 <= b <= 90 else b if chr(b).isalnum() else 32 for b in range(128)]


@dataclass(frozen=True)
class TermCounts:
    """Distinct terms of a block's texts, sorted by text: text number, term hash, occurrences."""

    texts: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray


def count_terms(block: TextBlock) -> TermCounts:
    """Terms are runs of ASCII letters, digits and characters outside ASCII, with A-Z lower-cased."""
    cleaned = TextBlock(block.first_row, _TERM_BYTES[block.data], block.bounds)
    terms, lengths = cleaned.word_hashes(fold_case=False), np.diff(cleaned.word_bounds)
    texts = np.repeat(np.arange(len(block)), lengths)
    order = np.argsort(terms, kind="stable")
    order = order[np.argsort(texts[order], kind="stable")]
    terms, texts = terms[order], texts[order]
    first = np.ones(len(terms), bool)
    first[1:] = (terms[1:] != terms[:-1]) | (texts[1:] != texts[:-1])
    at = np.flatnonzero(first)
    return TermCounts(texts[at], terms[at], np.diff(np.append(at, len(terms))), lengths)


def _bit_positions(entries: np.ndarray, width: int) -> np.ndarray:
    """HASHES bit positions per entry, one row each; width is a power of two."""
    step = (entries >> np.uint64(32)) | np.uint64(1)
    turns = np.arange(HASHES, dtype=np.uint64)
    return ((entries[:, None] + turns * step[:, None]) & np.uint64(width - 1)).astype(np.int64)


def _entries(terms: np.ndarray, step: int) -> np.ndarray:
    """What a signature holds of terms that occur at least OCCURRENCE_STEPS[step] times."""
    return mix(terms + np.uint64(step))


def sign(found: TermCounts) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Bit-sliced signatures: width, text numbers, and the slices as packed bitmaps over these texts.

    Texts with about as many entries share a width, so that filters of short
    and of long texts are equally full.
    """
    texts, entries = [], []
    for step, least in enumerate(OCCURRENCE_STEPS):
        often = found.counts >= least
        if not often.any():
            break
        texts.append(found.texts[often])
        entries.append(_entries(found.terms[often], step))
    if not texts:
        return
    texts, entries = np.concatenate(texts), np.concatenate(entries)
    sizes = np.bincount(texts, minlength=len(found.lengths))
    widths = 1 << np.ceil(np.log2(np.maximum(sizes * BITS_PER_ENTRY, 64))).astype(np.int64)
    for width in np.unique(widths[sizes > 0]).tolist():
        members = np.flatnonzero((widths == width) & (sizes > 0))
        column = np.full(len(sizes), -1)
        column[members] = np.arange(len(members))
        mine = column[texts] >= 0
        bits = np.zeros((width, len(members)), bool)
        bits[_bit_positions(entries[mine], width), column[texts[mine]][:, None]] = True
        yield width, members, np.packbits(bits, axis=1)


def index_documents(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Signatures and term counts of all documents, written once.

    Two kinds of rows, one set of each per block of texts: signatures (width,
    ids, lengths in terms, slices) and the block's terms with the number of its
    documents that hold them (terms, holders). Texts without a term have no
    signature.
    """
    ship_package(documents.sparkSession)
    rows = documents.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            schema = pa.schema(
                {
                    "width": pa.int64(),
                    "ids": pa.list_(ids.type),
                    "lengths": pa.list_(pa.int64()),
                    "slices": pa.binary(),
                    "terms": pa.list_(pa.int64()),
                    "holders": pa.list_(pa.int64()),
                }
            )
            for block in text_blocks(batch.column("text")):
                found = count_terms(block)
                terms, holders = np.unique(found.terms, return_counts=True)
                out = [{"terms": terms.view(np.int64), "holders": holders}]
                for width, members, slices in sign(found):
                    names = ids.take(pa.array(members + block.first_row)).to_pylist()
                    lengths = found.lengths[members]
                    out.append({"width": width, "ids": names, "lengths": lengths, "slices": slices.tobytes()})
                yield pa.RecordBatch.from_pylist(out, schema)

    schema = (
        f"width long, ids array<{kind}>, lengths array<long>, slices binary, terms array<long>, holders array<long>"
    )
    return materialize(rows.mapInArrow(run, schema), "signatures")


@dataclass(frozen=True)
class QueryBlock:
    """Queries answered together: their distinct terms (sorted), and each query's terms in turn."""

    rows: list
    terms: np.ndarray
    occurrences: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, rows: list, texts: list[str]) -> QueryBlock:
        """rows name the queries; those without a term are left out."""
        named, hashes = [], []
        for first, block in [(b.first_row, b) for b in text_blocks(pa.array(texts, pa.string()))]:
            cleaned = TextBlock(first, _TERM_BYTES[block.data], block.bounds)
            found, bounds = cleaned.word_hashes(fold_case=False), cleaned.word_bounds
            for i in np.flatnonzero(np.diff(bounds)).tolist():
                named.append(rows[first + i])
                hashes.append(found[bounds[i] : bounds[i + 1]])
        every = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        terms, occurrences = np.unique(every, return_inverse=True)
        return cls(named, terms, occurrences, np.cumsum([0, *map(len, hashes)])[:-1].astype(np.int64))


@dataclass(frozen=True)
class Weights:
    """Scores documents for a block of queries; all but the term weights' logarithm is integer arithmetic."""

    queries: QueryBlock
    weights: np.ndarray
    documents: int
    all_terms: int

    def length_parts(self, lengths: np.ndarray) -> np.ndarray:
        # Python integers, as the product may pass 64 bits in a large corpus.
        return np.array([75 + 25 * n * self.documents // self.all_terms for n in lengths.tolist()], np.int64)

    def score(self, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Scores (queries x documents) from occurrences (terms x documents), which are overwritten."""
        held = np.nonzero(counts)
        often, parts = counts[held], self.length_parts(lengths)[held[1]]
        counts[held] = self.weights[held[0]] * (1_000_000_000 * often // (1000 * often + 12 * parts))
        return np.add.reduceat(counts[self.queries.occurrences], self.queries.starts, axis=0)

    def spans(self, n_documents: int) -> Iterator[tuple[int, int]]:
        """Spans of documents that are scored together; whole bytes of a bitmap each."""
        wide = 8 * max(1, CELLS // len(self.queries.occurrences) // 8)
        for start in range(0, n_documents, wide):
            yield start, min(start + wide, n_documents)

    def bounds(self, width: int, slices: bytes, lengths: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Upper bounds of scores (queries x documents) from signatures, each with its first document."""
        bitmaps = np.frombuffer(slices, np.uint8).reshape(width, -1)
        for start, end in self.spans(len(lengths)):
            yield start, self._bound(bitmaps[:, start // 8 : (end + 7) // 8], lengths[start:end])

    def _bound(self, bitmaps: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        most = np.zeros((len(self.queries.terms), len(lengths)), np.int64)
        rows = np.arange(len(self.queries.terms))
        present = np.full((len(rows), bitmaps.shape[1]), 255, np.uint8)
        for step in range(len(OCCURRENCE_STEPS)):
            positions = _bit_positions(_entries(self.queries.terms[rows], step), len(bitmaps))
            found = present & np.bitwise_and.reduce(bitmaps[positions], axis=1)
            some = found.any(axis=1)
            rows, present = rows[some], found[some]
            if not len(rows):
                break
            held = np.unpackbits(present, axis=1, count=len(lengths)).astype(bool)
            # Beyond the last step, a term may occur as often as the document has terms.
            last = step + 1 == len(OCCURRENCE_STEPS)
            up_to = lengths if last else np.minimum(lengths, OCCURRENCE_STEPS[step + 1] - 1)
            most[rows] = np.where(held, up_to, most[rows])
        return self.score(most, lengths)

    def exact(self, found: TermCounts) -> Iterator[tuple[int, np.ndarray]]:
        """Scores (queries x documents) from counted terms, each with its first document."""
        terms = self.queries.terms
        at = np.minimum(np.searchsorted(terms, found.terms), len(terms) - 1)
        known = terms[at] == found.terms
        at, texts, times = at[known], found.texts[known], found.counts[known]
        for start, end in self.spans(len(found.lengths)):
            a, b = np.searchsorted(texts, [start, end])
            counts = np.zeros((len(terms), end - start), np.int64)
            counts[at[a:b], texts[a:b] - start] = times[a:b]
            yield start, self.score(counts, found.lengths[start:end])


def weigh(queries: QueryBlock, index: DataFrame) -> Weights:
    """Look up how many documents hold the queries' terms."""
    spark = index.sparkSession
    signed = index.where("width IS NOT NULL").select(F.explode("lengths").alias("n"))
    documents, all_terms = signed.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    wanted = spark.createDataFrame(pa.table({"term": queries.terms.view(np.int64)}))
    held = index.where("terms IS NOT NULL").select(F.explode(F.arrays_zip("terms", "holders")).alias("t"))
    held = held.select(F.col("t.terms").alias("term"), F.col("t.holders").alias("holders")).join(wanted, "term")
    found = held.groupBy("term").agg(F.sum("holders").alias("df")).toArrow()
    df = np.zeros(len(queries.terms), np.int64)
    terms = found.column("term").to_numpy().astype(np.int64).view(np.uint64)
    df[np.searchsorted(queries.terms, terms)] = found.column("df").to_numpy()
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in df.tolist()]
    return Weights(queries, np.array(weights, np.int64), documents, all_terms)


def _bounds(index: DataFrame, weights: Weights, floors: np.ndarray | None, k: int) -> DataFrame:
    """Documents to score: (query, doc_id, bound).

    With floors, all whose bound reaches their query's floor; without, those of
    the k highest bounds per query and task.
    """
    kind = index.schema["ids"].dataType.elementType.simpleString()
    n_queries = len(weights.queries.rows)

    def batch_of(found: list[tuple[np.ndarray, np.ndarray, pa.Array]]) -> pa.RecordBatch:
        columns = [pa.array(np.concatenate([f[i] for f in found])) for i in (0, 1)]
        ids = pa.concat_arrays([f[2] for f in found])
        return pa.RecordBatch.from_arrays([columns[0], ids, columns[1]], ["query", "doc_id", "bound"])

    def best(found: list[tuple[np.ndarray, np.ndarray, pa.Array]]) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        merged = batch_of(found)
        query, bound = merged.column("query").to_numpy(), merged.column("bound").to_numpy()
        order = np.lexsort((-bound, query))
        starts = np.searchsorted(query[order], np.arange(n_queries))
        order = order[np.arange(len(order)) - starts[query[order]] < k]
        return query[order], bound[order], merged.column("doc_id").take(pa.array(order))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top: list[tuple[np.ndarray, np.ndarray, pa.Array]] = []
        least = np.ones(n_queries, np.int64) if floors is None else floors
        for batch in batches:
            for i in range(batch.num_rows):
                lengths = batch.column("lengths")[i].values.to_numpy()
                width, slices = batch.column("width")[i].as_py(), batch.column("slices")[i].as_py()
                for start, bounds in weights.bounds(width, slices, lengths):
                    query, document = np.nonzero(bounds >= least[:, None])
                    ids = batch.column("ids")[i].values.take(pa.array(document + start))
                    found = (query, bounds[query, document], ids)
                    if floors is None:
                        top = [best([*top, found])]
                    elif len(query):
                        yield batch_of([found])
        if top:
            yield batch_of(top)

    signatures = index.where("width IS NOT NULL").select("width", "ids", "lengths", "slices")
    return signatures.mapInArrow(run, f"query long, doc_id {kind}, bound long")


def _exact_scores(documents: DataFrame, wanted: DataFrame, weights: Weights) -> DataFrame:
    """Exact scores (query, doc_id, score) of the wanted pairs of query and document."""
    kind = documents.schema["doc_id"].dataType.simpleString()
    per_document = wanted.groupBy("doc_id").agg(F.collect_set("query").alias("queries"))
    per_document = materialize(per_document.withColumnRenamed("doc_id", "wanted_id"), "wanted-documents")
    texts = documents.join(per_document, F.col("doc_id").eqNullSafe(F.col("wanted_id")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                part = batch.slice(block.first_row, len(block))
                queries = part.column("queries")
                bounds = np.concatenate([[0], np.cumsum(queries.value_lengths().to_numpy())])
                document, query = np.repeat(np.arange(len(block)), np.diff(bounds)), queries.flatten().to_numpy()
                for start, scores in weights.exact(count_terms(block)):
                    mine = slice(bounds[start], bounds[start + scores.shape[1]])
                    ids = part.column("doc_id").take(pa.array(document[mine]))
                    found = scores[query[mine], document[mine] - start]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(query[mine]), ids, pa.array(found)], ["query", "doc_id", "score"]
                    )

    return texts.select("doc_id", "text", "queries").mapInArrow(run, f"query long, doc_id {kind}, score long")


def _ranked(scores: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), F.col("doc_id"))
    return scores.where("score > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _query_blocks(queries: DataFrame) -> Iterator[QueryBlock]:
    """All queries, in blocks of about QUERY_BYTES of text, so that the driver holds one block at a time."""
    rows, texts, size = [], [], 0
    for row in queries.toLocalIterator():
        rows.append(row[0])
        texts.append(row[1])
        size += len(row[1] or "")
        if size >= QUERY_BYTES:
            yield QueryBlock.of(rows, texts)
            rows, texts, size = [], [], 0
    if rows:
        yield QueryBlock.of(rows, texts)


def rank_documents(
    documents: DataFrame,
    queries: DataFrame,
    k: int = 20,
    key: str = "doc_id",
    text: str = "text",
    query_key: str = "item_id",
    query_text: str = "text",
) -> DataFrame:
    """The k best documents of every query: item_id, rank (from 1), doc_id and score.

    A score adds up, over the query's terms and their repeats, the term's weight
    (rarer terms weigh more) times a share that grows with its occurrences in
    the document and falls with the document's length; see Weights. Equal
    scores rank by ascending doc_id, and only scores above 0 count. Null and
    empty texts have no terms, so they are neither found nor answered. Rows that
    share an id are ranked each for itself, and so are queries that share one.
    Other columns are not used, so their names cannot clash. documents are read
    several times and should come from a stored table.
    """
    texts = documents.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    names = queries.select(F.col(query_key), F.col(query_text))
    kinds = names.schema[0].dataType.simpleString(), texts.schema["doc_id"].dataType.simpleString()
    result = documents.sparkSession.createDataFrame([], f"item_id {kinds[0]}, rank int, doc_id {kinds[1]}, score long")
    index = index_documents(texts)
    for block in _query_blocks(names):
        if block.rows:
            result = result.unionByName(_answer(texts, index, block, k, kinds[0]))
    return result


def _answer(documents: DataFrame, index: DataFrame, queries: QueryBlock, k: int, kind: str) -> DataFrame:
    weights = weigh(queries, index)
    by_bound = Window.partitionBy("query").orderBy(F.col("bound").desc())
    likely = _bounds(index, weights, None, k).withColumn("_n", F.row_number().over(by_bound)).where(F.col("_n") <= k)
    known = _ranked(_exact_scores(documents, likely, weights), k).where(F.col("rank") == k)
    floors = np.ones(len(queries.rows), np.int64)
    for row in known.select("query", "score").collect():
        floors[row["query"]] = row["score"]
    best = _ranked(_exact_scores(documents, _bounds(index, weights, floors, k), weights), k)
    names = documents.sparkSession.createDataFrame(list(enumerate(queries.rows)), f"query long, item_id {kind}")
    return best.join(F.broadcast(names), "query").select(
        "item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score"
    )
