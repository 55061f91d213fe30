"""Toxicity by the nearest labelled examples.

Examples and texts are TF-IDF vectors over whole words and word beginnings.
Terms weigh more the surer their tie to toxic examples is, but none is left
out. The length of a text counts as one more term, so that a chance find in a
long text is not taken for a text full of such terms. Each text is compared with
all examples, so the nearest are exact. Their similarity-weighted votes are
turned into a score, and their keys are the evidence for it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakelane.llm.labelled import fit_logistic, labelled_sample, logistic
from lakelane.llm.text_blocks import TextBlock
from lakelane.llm.text_maps import map_text_blocks
from lakelane.session import materialize

# Learning uses at most this many labelled texts.
LABELLED_TEXTS = 8000
BEGINNINGS = (4, 6)
NEIGHBOURS = 10
# Texts compared with the examples at once.
COMPARED_TEXTS = 64
# Terms in more than this share of the examples are compared as a matrix.
COMMON_SHARE = 1 / 32
# A likelihood ratio statistic that gives a term half of its full tie to the class.
HALF_ASSOCIATION = 20.0
# Weight of terms without a tie to the class.
LEAST_TIE = 0.01


def term_hashes(block: TextBlock) -> list[np.ndarray]:
    """Hashes of the words, and of the first bytes of longer words (0 for others)."""
    starts, ends = block.word_spans
    terms = [block.word_hashes()]
    for size in BEGINNINGS:
        begins = block.span_hashes(starts, np.minimum(starts + size, ends), fold_case=True)
        terms.append(np.where(ends - starts > size, ~begins, np.uint64(0)))
    return terms


def _distinct_terms(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct terms of each text in order, how often each occurs, and bounds of texts."""
    terms = np.column_stack(term_hashes(block))
    texts = np.repeat(np.arange(len(block)), np.diff(block.word_bounds) * terms.shape[1])
    terms = terms.ravel()
    texts, terms = texts[terms != 0], terms[terms != 0]
    order = np.lexsort((terms, texts))
    texts, terms = texts[order], terms[order]
    first = np.flatnonzero(np.append(True, (texts[1:] != texts[:-1]) | (terms[1:] != terms[:-1]))[: len(terms)])
    counts = np.diff(np.append(first, len(terms)))
    return terms[first], counts, np.searchsorted(texts[first], np.arange(len(block) + 1))


def _example_terms(block: TextBlock) -> dict[str, pa.Array]:
    terms, counts, bounds = _distinct_terms(block)
    counts, spans = counts.astype(np.int32), list(zip(bounds[:-1], bounds[1:]))
    return {
        "words": pa.array(np.diff(block.word_bounds)),
        "terms": pa.array([terms[a:b].tobytes() for a, b in spans], pa.binary()),
        "counts": pa.array([counts[a:b].tobytes() for a, b in spans], pa.binary()),
    }


def _spread(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The numbers of all ranges starts[i]..ends[i] - 1, one after another."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes)


@dataclass
class ExampleIndex:
    """Examples as postings by term; examples and texts are vectors of length 1."""

    terms: np.ndarray
    term_weights: np.ndarray
    posting_bounds: np.ndarray
    posting_example: np.ndarray
    posting_weight: np.ndarray
    length_weight: np.ndarray
    keys: np.ndarray
    labels: np.ndarray

    def __getstate__(self) -> dict:
        return {name: value for name, value in self.__dict__.items() if not name.startswith("_")}

    def _common(self) -> tuple[np.ndarray, np.ndarray]:
        """For each term its row in the matrix of common terms, or -1; and the matrix."""
        if "_matrix" not in self.__dict__:
            sizes = np.diff(self.posting_bounds)
            common = np.flatnonzero(sizes > COMMON_SHARE * len(self.keys))
            self._rows = np.full(len(sizes), -1, np.int32)
            self._rows[common] = np.arange(len(common))
            self._matrix = np.zeros((len(common), len(self.keys)), np.float32)
            postings = _spread(self.posting_bounds[common], self.posting_bounds[common + 1])
            rows = np.repeat(np.arange(len(common)), sizes[common])
            self._matrix[rows, self.posting_example[postings]] = self.posting_weight[postings]
        return self._rows, self._matrix

    def nearest(
        self, terms: np.ndarray, counts: np.ndarray, bounds: np.ndarray, words: np.ndarray, skip: np.ndarray | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text, the NEIGHBOURS examples of highest cosine that share a term, best first; ties to the earlier.

        skip names an example for each text that is not its neighbour.
        """
        if not len(self.terms):
            yield from ((np.zeros(0, np.int64), np.zeros(0)) for _ in words)
            return
        row_of, matrix = self._common()
        for start in range(0, len(words), COMPARED_TEXTS):
            end = min(start + COMPARED_TEXTS, len(words))
            part, size = slice(bounds[start], bounds[end]), end - start
            at = np.minimum(np.searchsorted(self.terms, terms[part]), len(self.terms) - 1)
            known = self.terms[at] == terms[part]
            texts = np.repeat(np.arange(size), np.diff(bounds[start : end + 1]))[known]
            at, weights = at[known], (1 + np.log(counts[part][known])) * self.term_weights[at[known]]
            long = 1 + np.log(np.maximum(words[start:end], 1))
            lengths = np.sqrt(np.bincount(texts, weights * weights, size) + long * long)
            weights, long = weights / lengths[texts], long / lengths
            common = row_of[at] >= 0
            dense = np.zeros((size, len(matrix)), np.float32)
            dense[texts[common], row_of[at[common]]] = weights[common]
            cosines = dense @ matrix
            texts, at, weights = texts[~common], at[~common], weights[~common]
            own = np.searchsorted(texts, np.arange(size + 1))
            for i in range(size):
                mine = at[own[i] : own[i + 1]]
                starts, ends = self.posting_bounds[mine], self.posting_bounds[mine + 1]
                postings = _spread(starts, ends) if len(mine) else np.zeros(0, np.int64)
                parts = np.repeat(weights[own[i] : own[i + 1]], ends - starts) * self.posting_weight[postings]
                total = cosines[i] + np.bincount(self.posting_example[postings], parts, len(self.keys))
                total = np.where(total > 0, total + long[i] * self.length_weight, 0)
                if skip is not None:
                    total[skip[start + i]] = 0
                least = np.partition(total, -NEIGHBOURS)[-NEIGHBOURS] if len(total) > NEIGHBOURS else 0
                found = np.flatnonzero((total > 0) & (total >= least - 1e-5))
                found = found[np.lexsort((found, -np.round(total[found], 5)))][:NEIGHBOURS]
                yield found, total[found]


def _association(a: np.ndarray, b: np.ndarray, positives: float, negatives: float) -> np.ndarray:
    """Likelihood ratio statistic between holding a term and the class."""
    share = (a + b) / max(positives + negatives, 1)

    def part(count: np.ndarray, expected: np.ndarray) -> np.ndarray:
        return count * np.log(np.maximum(count, 1e-9) / np.maximum(expected, 1e-9))

    return 2 * (
        part(a, positives * share)
        + part(b, negatives * share)
        + part(positives - a, positives * (1 - share))
        + part(negatives - b, negatives * (1 - share))
    )


def build_index(examples: DataFrame) -> ExampleIndex:
    """Index stored rows with columns example, key, label (0 or 1), words, terms and counts.

    Postings are put together in parts, each for a range of terms.
    """
    names = examples.select("example", "key", "label", "words").orderBy("key", "label", "example").toPandas()
    labels, keys = names["label"].to_numpy(np.int64), names["key"].to_numpy()
    order = np.argsort(names["example"].to_numpy())
    numbers = names["example"].to_numpy()[order]
    partitions = int(examples.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    columns = ["part", "terms", "examples", "counts"]

    def rows(part: int, *arrays: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), *(pa.array([a.tobytes()]) for a in arrays)], columns)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            sizes = [len(row) // 8 for row in batch.column("terms").to_pylist()]
            terms = np.frombuffer(b"".join(batch.column("terms").to_pylist()), np.uint64)
            counts = np.frombuffer(b"".join(batch.column("counts").to_pylist()), np.int32)
            owners = np.repeat(batch.column("example").to_numpy(), sizes)
            order = np.argsort(terms, kind="stable")
            terms, counts, owners = terms[order], counts[order], owners[order]
            parts = (terms >> np.uint64(32)) * np.uint64(partitions) >> np.uint64(32)
            bounds = np.searchsorted(parts, np.arange(partitions + 1, dtype=np.uint64))
            for part, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                if a < b:
                    yield rows(part, terms[a:b], owners[a:b], counts[a:b])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list] = {}
        for batch in batches:
            for row in batch.to_pylist():
                found.setdefault(row["part"], []).append([row[name] for name in columns[1:]])
        for part, pieces in found.items():
            terms, owners, counts = (
                np.frombuffer(b"".join(piece), kind) for piece, kind in zip(zip(*pieces), (np.uint64, np.int64, np.int32))
            )
            order = np.lexsort((owners, terms))
            yield rows(part, terms[order], owners[order], counts[order])

    schema = "part int, terms binary, examples binary, counts binary"
    dealt = examples.select("example", "terms", "counts").mapInArrow(deal, schema)
    parts = {}
    positives, negatives = float(labels.sum()), float(len(labels) - labels.sum())
    squares = np.square(1 + np.log(np.maximum(names["words"].to_numpy(), 1)))
    own_length = np.sqrt(squares)
    for row in dealt.repartitionById(partitions, F.col("part")).mapInArrow(gather, schema).toLocalIterator():
        terms = np.frombuffer(row.terms, np.uint64)
        owners = order[np.searchsorted(numbers, np.frombuffer(row.examples, np.int64))].astype(np.int32)
        first = np.flatnonzero(np.append(True, terms[1:] != terms[:-1]))
        sizes = np.diff(np.append(first, len(terms)))
        toxic = np.add.reduceat(labels[owners], first).astype(float)
        tie = np.maximum(_association(toxic, sizes - toxic, positives, negatives), 0)
        tie *= toxic / max(positives, 1) > (sizes - toxic) / max(negatives, 1)
        idf = np.log((len(labels) + 1) / (sizes + 1)) + 1
        term_weights = (idf * np.maximum((tie / (tie + HALF_ASSOCIATION)) ** 2, LEAST_TIE)).astype(np.float32)
        weights = ((1 + np.log(np.frombuffer(row.counts, np.int32))) * np.repeat(term_weights, sizes)).astype(np.float32)
        squares += np.bincount(owners, weights.astype(float) ** 2, len(labels))
        parts[row.part] = terms[first], term_weights, sizes, owners, weights
    none = np.zeros(0, np.uint64), np.zeros(0, np.float32), np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.float32)
    terms, term_weights, sizes, owners, weights = map(np.concatenate, zip(none, *(parts[part] for part in sorted(parts))))
    lengths = np.sqrt(squares)
    weights /= lengths[owners].astype(np.float32)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    return ExampleIndex(terms, term_weights, bounds, owners, weights, own_length / lengths, keys, labels)


@dataclass
class ToxicityModel:
    """The index and the curve from votes to scores."""

    index: ExampleIndex
    slope: float
    offset: float

    def votes(self, found: np.ndarray, cosines: np.ndarray) -> float:
        """Similarity-weighted share of votes for the class, less those against it.

        Half a vote is undecided, so a few distant neighbours count for little.
        """
        return float((cosines * (2 * self.index.labels[found] - 1)).sum() / (cosines.sum() + 0.5))

    def score(self, block: TextBlock) -> dict[str, np.ndarray | pa.Array]:
        votes, evidence = np.zeros(len(block)), []
        for i, (found, cosines) in enumerate(self.index.nearest(*_distinct_terms(block), np.diff(block.word_bounds))):
            votes[i] = self.votes(found, cosines)
            evidence.append(self.index.keys[found].tolist())
        return {"score": logistic(self.slope * votes + self.offset), "evidence": pa.array(evidence, pa.list_(pa.int64()))}


def fit_toxicity_model(examples: DataFrame) -> ToxicityModel:
    """Index the examples and fit the curve to their votes, each example left out of its own search."""
    model = ToxicityModel(build_index(examples), 0.0, 0.0)
    order = examples.select("example", "key", "label").orderBy("key", "label", "example").toPandas()["example"].to_numpy()
    shared = examples.sparkSession.sparkContext.broadcast((model, order))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, order = shared.value
        place = np.argsort(order)
        for batch in batches:
            terms, counts = (batch.column(name).to_pylist() for name in ("terms", "counts"))
            bounds = np.cumsum([0, *(len(row) // 8 for row in terms)])
            terms, counts = np.frombuffer(b"".join(terms), np.uint64), np.frombuffer(b"".join(counts), np.int32)
            own = place[np.searchsorted(order[place], batch.column("example").to_numpy())]
            found = model.index.nearest(terms, counts, bounds, batch.column("words").to_numpy(), own)
            votes = pa.array([model.votes(*pair) for pair in found], pa.float64())
            yield pa.RecordBatch.from_arrays([votes, batch.column("label")], ["votes", "label"])

    voted = examples.mapInArrow(vote, "votes double, label int").toPandas()
    model.slope, model.offset = fit_logistic(voted["votes"].to_numpy(float), voted["label"].to_numpy(np.int64))
    return model


def score_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    learn_from: Column,
    label: str = "toxic",
    sample_size: int = LABELLED_TEXTS,
    text: str = "text",
) -> DataFrame:
    """Replace the text column by score (0 to 1) and evidence (keys of the nearest examples).

    documents and labels share an integer doc_id column. The examples are at
    most sample_size labelled texts among the label rows that learn_from selects;
    their index is broadcast. Texts that share no term with any example, null and
    empty ones among them, get the score of an undecided vote.
    """
    sample = labelled_sample(documents, labels, label, learn_from, sample_size, text=text)
    examples = map_text_blocks(sample, _example_terms, "words long, terms binary, counts binary")
    model = fit_toxicity_model(
        materialize(examples.withColumn("example", F.monotonically_increasing_id()), "toxicity-examples")
    )
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return map_text_blocks(
        documents, lambda block: shared.value.score(block), "score double, evidence array<bigint>", text
    )
