"""Exact top-k search by inner product over metric trees.

Vectors are stored in pages under routing vectors with covering radii, and
every entry keeps its distance to its parent. A search takes the pages nearest
to its queries first, and passes over pages and entries whose stored distances
already rule them out by the triangle inequality.

The largest inner product becomes the smallest distance by giving all vectors
one length: they get a further component, which is 0 in queries.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import copy
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakelane.llm.shipping import ship_package
from lakelane.session import materialize

TREE_VECTORS = 8192
PAGE_ENTRIES = 64
# Queries that go down a tree together, and those that one task holds.
QUERIES_PER_BLOCK = 256
PANEL_QUERIES = 65536
NO_SCORE = np.iinfo(np.int64).min + 1


@dataclass
class Page:
    """Entries lie at distances to_parent from the page's routing vector.

    Leaves hold numbers of vectors; others hold child pages, each with its
    routing vector (a vector's number) and covering radius.
    """

    entries: np.ndarray
    to_parent: np.ndarray
    radii: np.ndarray | None = None
    children: list[Page] = field(default_factory=list)


class MetricTree:
    """Metric tree over integer vectors, with ids to name them."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        squares = (self.vectors.astype(float) ** 2).sum(axis=1)
        self.square = float(squares.max(initial=0.0))
        self.points = np.column_stack([self.vectors, np.sqrt(self.square - squares)]).astype(float)
        self.random = np.random.default_rng(0)
        self.root = self._build(np.arange(len(ids)), 0)

    def _distances(self, point: int, others: np.ndarray) -> np.ndarray:
        return np.sqrt(((self.points[others] - self.points[point]) ** 2).sum(axis=1))

    def _build(self, members: np.ndarray, route: int) -> Page:
        if len(members) <= PAGE_ENTRIES:
            return Page(members, self._distances(route, members))
        fanout = min(PAGE_ENTRIES, -(-2 * len(members) // PAGE_ENTRIES))
        routes = self.random.choice(members, fanout, replace=False)
        nearest = np.argmin([self._distances(r, members) for r in routes], axis=0)
        if np.bincount(nearest).max() == len(members):
            # Equal vectors cannot be told apart: deal them out evenly.
            nearest = np.arange(len(members)) * fanout // len(members)
        groups = [(r, members[nearest == i]) for i, r in enumerate(routes) if (nearest == i).any()]
        routes = np.array([r for r, _ in groups])
        radii = np.array([self._distances(r, group).max() for r, group in groups])
        return Page(routes, self._distances(route, routes), radii, [self._build(g, r) for r, g in groups])

    def search(self, queries: np.ndarray, best: Best) -> None:
        """Enter into best what this tree holds for each of the queries.

        Queries go down the tree together. Each passes over pages that can hold
        nothing better than its k-th best so far, also of trees searched before.
        """
        points = np.column_stack([queries, np.zeros(len(queries))]).astype(float)
        lengths = (points**2).sum(axis=1) + self.square
        slack = 1e-6 * (1 + np.sqrt(lengths))

        def reach(asked: np.ndarray) -> np.ndarray:
            return np.sqrt(np.maximum(lengths[asked] - 2.0 * best.least[asked], 0)) + slack[asked]

        def distances(asked: np.ndarray, others: np.ndarray) -> np.ndarray:
            products = points[asked] @ self.points[others].T
            return np.sqrt(np.maximum(lengths[asked, None] - 2.0 * products, 0))

        # Products of doubles are exact up to 2**53.
        widest = float(np.abs(self.vectors).max(initial=0)) * float(np.abs(queries).max(initial=0))
        exact = widest * max(queries.shape[1], 1) < 2**53
        everyone = np.arange(len(queries))
        pages = [(self.root, everyone, distances(everyone, np.zeros(1, int))[:, 0], np.zeros(len(queries)))]
        while pages:
            page, asked, from_parent, least = pages.pop()
            near = least <= reach(asked)
            asked, from_parent = asked[near], from_parent[near]
            if not len(asked):
                continue
            apart = np.abs(from_parent[:, None] - page.to_parent)
            if page.radii is None:
                held = (apart <= reach(asked)[:, None]).any(axis=0)
                entries = page.entries[held]
                if exact:
                    scores = (points[asked, :-1] @ self.points[entries, :-1].T).astype(np.int64)
                else:
                    scores = queries[asked] @ self.vectors[entries].T
                best.enter(asked, self.ids[entries], scores)
                continue
            held = np.flatnonzero((apart - page.radii <= reach(asked)[:, None]).any(axis=0))
            between = distances(asked, page.entries[held])
            bounds = np.maximum(between - page.radii[held], 0)
            # The last page pushed is searched first: the one nearest to most queries.
            for i in np.argsort(-bounds.mean(axis=0), kind="stable").tolist():
                pages.append((page.children[held[i]], asked, between[:, i], bounds[:, i]))


class Best:
    """The k best vectors of every query so far: highest score first, of equals the smaller ids."""

    def __init__(self, queries: int, k: int) -> None:
        self.k = k
        self.ids = np.full((queries, k), np.iinfo(np.int64).max)
        self.scores = np.full((queries, k), NO_SCORE)
        self.least = np.full(queries, -np.inf)

    def of(self, some: slice) -> Best:
        """The part that belongs to some of the queries; what is entered there is entered here."""
        part = copy(self)
        part.ids, part.scores, part.least = self.ids[some], self.scores[some], self.least[some]
        return part

    def enter(self, asked: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Take in the scores of some vectors (columns) for some queries (rows)."""
        if not len(ids):
            return
        better = scores.max(axis=1) >= self.scores[asked, -1]
        asked, scores = asked[better], scores[better]
        ids = np.concatenate([self.ids[asked], np.broadcast_to(ids, scores.shape)], axis=1)
        scores = np.concatenate([self.scores[asked], scores], axis=1)
        order = np.lexsort((ids, -scores), axis=1)[:, : self.k]
        self.ids[asked] = np.take_along_axis(ids, order, axis=1)
        self.scores[asked] = np.take_along_axis(scores, order, axis=1)
        last = self.scores[asked, -1]
        self.least[asked] = np.where(last == NO_SCORE, -np.inf, last)


def _vectors(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return flat.reshape(len(column), -1)


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[tuple[int, int, bool], pa.RecordBatch]]:
    """Cut sorted rows where the lane, the width or their kind changes."""
    keys = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("lane", "width", "stored")]
    changes = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    cuts = [0, *(np.flatnonzero(changes) + 1).tolist(), len(batch)]
    for start, end in zip(cuts, cuts[1:]):
        if start < end:
            yield tuple(key[start].item() for key in keys), batch.slice(start, end - start)


class _Lane:
    """Queries of one lane and width, and the stored vectors that wait for a tree."""

    def __init__(self, k: int) -> None:
        self.k, self.asking, self.waiting = k, [], []
        self.best: Best | None = None

    def add(self, stored: bool, rows: pa.RecordBatch) -> None:
        if not stored:
            self.asking.append((rows.column("query").to_numpy(), rows.column("id").to_numpy(), _vectors(rows.column("vector"))))
        elif self.asking:
            for at in range(0, len(rows), TREE_VECTORS):
                part = rows.slice(at, TREE_VECTORS)
                self.waiting.append((part.column("id").to_numpy(), _vectors(part.column("vector"))))
                if sum(len(ids) for ids, _ in self.waiting) >= TREE_VECTORS:
                    self.search()

    def search(self) -> None:
        if self.best is None:
            self.queries, self.query_ids, self.vectors = map(np.concatenate, zip(*self.asking))
            self.best = Best(len(self.queries), self.k)
        tree = MetricTree(*map(np.concatenate, zip(*self.waiting)))
        self.waiting = []
        for at in range(0, len(self.queries), QUERIES_PER_BLOCK):
            block = slice(at, at + QUERIES_PER_BLOCK)
            tree.search(self.vectors[block], self.best.of(block))

    def found(self) -> Iterator[pa.RecordBatch]:
        if self.waiting:
            self.search()
        if self.best is None:
            return
        row, place = np.nonzero(self.best.scores != NO_SCORE)
        found, scores = self.best.ids[row, place], self.best.scores[row, place]
        own = (found == self.query_ids[row]) & (scores == (self.vectors**2).sum(axis=1)[row])
        columns = [self.queries[row], self.query_ids[row], found, scores, own]
        yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["query", "query_id", "vec_id", "score", "own"])


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, lane = None, _Lane(k)
        for batch in batches:
            for (number, width, stored), rows in _runs(batch):
                if (number, width) != at:
                    yield from lane.found()
                    at, lane = (number, width), _Lane(k)
                lane.add(stored, rows)
        yield from lane.found()

    return run


def top_inner_products(
    vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """For every row that is_query selects, the k other rows of largest inner product.

    Components are scaled and rounded down, so scores are exact integers (for
    components up to about 2**20). Returns query_id, rank from 1, vec_id and
    score; equal scores rank by vec_id. Rows without an id, and vectors that
    are null, or hold nulls, NaN or infinity, take no part; only vectors of
    one width are compared. Of rows with the same id each is a row of its own.

    Vectors are dealt out to lanes, each of which builds its trees one after
    another and searches them for all queries, so that every vector moves once
    and only the best k of each query leave a lane. Where queries are too many for
    one task, they are split into panels, each with lanes of its own.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    rows = vectors.where(F.col(key).isNotNull() & F.col(vector).isNotNull() & finite).select(
        F.col(key).cast("long").alias("id"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
        is_query.alias("asks"),
    )
    queries = materialize(
        rows.where("asks").select("id", "vector", F.monotonically_increasing_id().alias("query")), "vector-queries"
    )
    panels = max(1, -(-queries.count() // PANEL_QUERIES))
    most = int(spark.conf.get("spark.sql.shuffle.partitions"))
    lanes = max(1, min(most, -(-vectors.count() // TREE_VECTORS)))

    def panel_lane(panel: Column, lane: Column) -> Column:
        return (panel * lanes + lane).cast("int").alias("lane")

    def numbers(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    asking = queries.withColumn("_lane", numbers(lanes)).select(
        panel_lane(F.pmod(F.xxhash64("query"), F.lit(panels)), F.col("_lane")), "query", "id", "vector"
    )
    stored = rows.withColumn("_panel", numbers(panels)).select(
        panel_lane(F.col("_panel"), F.pmod(F.xxhash64("id", "vector"), F.lit(lanes))),
        F.lit(-1).cast("long").alias("query"), "id", "vector",
    )
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    ranked = (
        asking.withColumn("stored", F.lit(False))
        .unionByName(stored.withColumn("stored", F.lit(True)))
        .withColumn("width", F.size("vector"))
        .repartitionById(lanes * panels, "lane")
        .sortWithinPartitions("lane", "width", "stored")
        .mapInArrow(_search(k + 1), "query long, query_id long, vec_id long, score long, own boolean")
        .withColumn("_place", F.row_number().over(best))
        .where(F.col("_place") <= k + 1)
    )
    # One of the rows that equal the query in id and score is the query itself.
    before = Window.partitionBy("query").orderBy("_place")
    owned = F.sum(F.col("own").cast("int")).over(before)
    return (
        ranked.withColumn("_owned", owned)
        .where(~(F.col("own") & (F.col("_owned") == 1)))
        .withColumn("rank", (F.col("_place") - F.least("_owned", F.lit(1))).cast("int"))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
