"""Text probabilities by logistic mixing of bit predictors.

A text is a row of symbols: frequent words, a mark before each other word,
the letters of such a word up to the blank that closes it, and the text's end.
Every symbol has a binary code. Each bit of it is predicted from hashed
contexts: for words the kind of text and the preceding words, for letters the
preceding letters. What followed in a context is counted over the whole training
corpus. Predictions are added in the logistic domain by weights, gated by the
place in the code, and each text refines its weights as it goes on.

The chances of a bit's two values add up to 1 whatever the tables hold, so
contexts that share a slot cost accuracy, but scores stay probabilities.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from lakelane.llm.text_blocks import TextBlock, mix

INPUTS = 3
# Texts are told apart by the word, of the most frequent ones, that they favour most.
LEADING_WORDS = 256
# A text refines its weights after this many symbols; stretches then double up to the longest.
STRETCH, LONGEST_STRETCH = 32, 256
LEARNING_RATE = 0.003
# Weights that every text begins with, by input: for words, and for letters.
FIRST_WEIGHTS = (0.9, 0.2, 0.1), (0.2, 0.5, 0.5)
# Places in a symbol's code with weights of their own; the last stands for all further ones.
PLACES = 4
# Added to both counts of a bit, so that rare contexts predict with care.
PRIOR = 0.4

_BLANK = 32
_SCALE = 16
_GATES = 2 * PLACES
_COUNTED_SYMBOLS = 1 << 15
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32


def spread(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The numbers of all ranges starts[i]..ends[i] - 1, one after another."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def _binary_code(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A prefix code that is short for heavy symbols: symbol, node and bit of every step."""
    count = len(weights)
    heap = [(int(weight) + 1, symbol) for symbol, weight in enumerate(weights)]
    heapq.heapify(heap)
    above, bit = np.full(2 * count - 1, -1), np.zeros(2 * count - 1, np.int64)
    for node in range(count, 2 * count - 1):
        (a, left), (b, right) = heapq.heappop(heap), heapq.heappop(heap)
        above[[left, right]], bit[right] = node, 1
        heapq.heappush(heap, (a + b, node))
    symbols, at, steps = np.arange(count), np.arange(count), []
    while len(at := at[inner := above[at] >= 0]):
        symbols = symbols[inner]
        steps.append((symbols, above[at] - count, bit[at]))
        at = above[at]
    return tuple(np.concatenate(part) for part in zip(*steps))


class SymbolCode:
    """Binary codes of words and letters.

    Symbols are the given words in order of hash, the mark before other words,
    the end of a text, and the 256 bytes.
    """

    def __init__(self, words: np.ndarray, counts: np.ndarray, others: int, texts: int, letters: np.ndarray) -> None:
        order = np.argsort(words)
        self.words, self.counts = words[order], counts[order]
        self.other, self.end, self.letter = len(words), len(words) + 1, len(words) + 2
        self.texts = texts
        leading = order.argsort()[np.argsort(-counts, kind="stable")[:LEADING_WORDS]]
        self.leads = np.full(self.letter, len(leading))
        self.leads[leading] = np.arange(len(leading))
        self.lead_shares = (self.counts[leading] + 1) / (counts.sum() + others + 1)
        word_steps = _binary_code(np.array([*self.counts, others, texts]))
        letter_steps = _binary_code(letters)
        symbols = np.concatenate([word_steps[0], letter_steps[0] + self.letter])
        nodes = np.concatenate([word_steps[1], letter_steps[1] + self.letter])
        bits = np.concatenate([word_steps[2], letter_steps[2]])
        order = np.argsort(symbols, kind="stable")
        self.lengths = np.bincount(symbols, minlength=self.letter + 256)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.nodes = mix(nodes[order].astype(np.uint64) + np.uint64(1)).astype(np.uint32)
        self.bits = bits[order].astype(np.uint32)
        # Steps are listed from the last to the first.
        place = np.repeat(self.starts + self.lengths, self.lengths) - np.arange(len(order)) - 1
        self.gates = np.minimum(place, PLACES - 1) + PLACES * (symbols[order] >= self.letter)
        self.signs = ((2.0 * self.bits - 1) / _SCALE).astype(np.float32)

    def symbols(self, hashes: np.ndarray) -> np.ndarray:
        """The symbol of each word."""
        if not len(self.words):
            return np.full(len(hashes), self.other)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, at, self.other)

    def favourites(self, symbols: np.ndarray, word_bounds: np.ndarray) -> np.ndarray:
        """For each text, the leading word that is most over-represented in it."""
        texts, leads = len(word_bounds) - 1, len(self.lead_shares)
        owners = np.repeat(np.arange(texts), np.diff(word_bounds))
        counts = np.bincount(owners * (leads + 1) + self.leads[symbols], minlength=texts * (leads + 1))
        counts = counts.reshape(texts, leads + 1)[:, :leads]
        expected = np.diff(word_bounds)[:, None] * self.lead_shares
        gains = counts * np.log(np.maximum(counts, 1) / np.maximum(expected, 1e-9))
        return np.argmax(np.column_stack([gains, np.full(texts, 1e-6)]), axis=1)


@dataclass
class SymbolStream:
    """Symbols of several texts, INPUTS contexts of each symbol, the bounds of texts, and the symbols of words alone."""

    symbols: np.ndarray
    contexts: np.ndarray
    bounds: np.ndarray
    words: np.ndarray | None = None


def _letter_contexts(letters: np.ndarray, place: np.ndarray, prefixes: np.ndarray) -> Iterator[np.ndarray]:
    """The last 2 and 4 letters of the word so far, and all of them."""
    padded, last = np.append(np.zeros(4, np.uint8), letters), np.zeros(len(letters), np.uint64)
    for back in range(1, 5):
        previous = np.where(place >= back, padded[4 - back : len(padded) - back], 0).astype(np.uint64)
        last |= previous << np.uint64(8 * (back - 1))
        if back in (2, 4):
            yield mix(last + (np.uint64(back) << np.uint64(40)))
    yield prefixes


def read_symbols(block: TextBlock, code: SymbolCode, hashes: np.ndarray) -> SymbolStream:
    """The texts of a block as symbols; hashes are those of its words."""
    words, bounds, (starts, ends) = code.symbols(hashes), block.word_bounds, block.word_spans
    other = words == code.other
    sizes = np.where(other, ends - starts + 2, 1)
    texts = np.repeat(np.arange(len(block)), np.diff(bounds))
    until = np.concatenate([[0], np.cumsum(sizes)])
    at, closes = until[:-1] + texts, until[bounds[1:]] + np.arange(len(block))
    total = int(until[-1]) + len(block)
    symbols, contexts = np.full(total, code.end), np.zeros((INPUTS, total), np.uint32)
    symbols[at] = words

    # Words and ends, each text for itself.
    is_head = np.zeros(total, bool)
    is_head[at] = is_head[closes] = True
    heads = np.flatnonzero(is_head)
    first = np.searchsorted(heads, np.append(0, closes[:-1] + 1)[: len(block)])
    count = np.diff(np.append(first, len(heads)))
    place = np.arange(len(heads)) - np.repeat(first, count)
    known = np.zeros(total, np.uint64)
    known[at] = hashes
    known = known[heads]
    before = [np.zeros(len(heads), np.uint64) for _ in range(2)]
    for back in (1, 2):
        before[back - 1][back:] = known[:-back] * (place[back:] >= back)
    kind = np.repeat(code.favourites(words, bounds), count).astype(np.uint64)
    pair = before[0] * np.uint64(3) + before[1]
    for i, values in enumerate((kind, before[0] + np.uint64(101), pair + np.uint64(102))):
        contexts[i, heads] = mix(values).astype(np.uint32)

    # Letters of other words, each word closed by a blank.
    starts, ends, sizes = starts[other], ends[other], sizes[other] - 1
    to = np.cumsum(sizes) - sizes
    letters = np.full(int(sizes.sum()), _BLANK, np.uint8)
    letters[spread(to, to + sizes - 1)] = _FOLD[block.data[spread(starts, ends)]]
    place = np.arange(len(letters)) - np.repeat(to, sizes)
    cells, begins = spread(at[other] + 1, at[other] + 1 + sizes), np.repeat(starts, sizes)
    symbols[cells] = code.letter + letters.astype(np.int64)
    prefixes = block.span_hashes(begins, begins + place, fold_case=True)
    for i, values in enumerate(_letter_contexts(letters, place, prefixes)):
        contexts[i, cells] = values.astype(np.uint32)
    return SymbolStream(symbols, contexts, np.append(0, closes + 1), words)


class BitTables:
    """For each input, 2**slot_bits slots that contexts and nodes of the code are hashed to."""

    def __init__(self, code: SymbolCode, slot_bits: int) -> None:
        self.code, self.slot_bits = code, slot_bits
        self.cells = INPUTS << slot_bits

    def steps(self, stream: SymbolStream, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All steps through the code that the chosen symbols take, and how many each takes."""
        symbols = stream.symbols[chosen]
        starts, lengths = self.code.starts[symbols], self.code.lengths[symbols]
        return spread(starts, starts + lengths), lengths

    def slots(self, stream: SymbolStream, chosen: np.ndarray, steps: np.ndarray, lengths: np.ndarray) -> Iterator[np.ndarray]:
        """For each input, the slot of every step among the input's own."""
        nodes, shift = self.code.nodes[steps], np.uint32(32 - self.slot_bits)
        for i in range(INPUTS):
            mixed = (np.repeat(stream.contexts[i][chosen], lengths) ^ nodes) * np.uint32(0x9E3779B1)
            yield mixed >> shift

    def count(self, stream: SymbolStream, counts: np.ndarray) -> None:
        """Add the bits of all texts to counts, two for each slot."""
        for start in range(0, len(stream.symbols), _COUNTED_SYMBOLS):
            chosen = np.arange(start, min(start + _COUNTED_SYMBOLS, len(stream.symbols)))
            steps, lengths = self.steps(stream, chosen)
            bits = self.code.bits[steps]
            for own, slots in zip(counts.reshape(INPUTS, -1), self.slots(stream, chosen, steps, lengths)):
                np.add.at(own, (slots << np.uint32(1) | bits).astype(np.int64), np.uint32(1))


def predictions(counts: np.ndarray) -> np.ndarray:
    """Logistic predictions of bit 1 from pairs of counts, in sixteenths."""
    zeros, ones = counts.reshape(-1, 2).T + PRIOR
    return np.clip(np.rint(_SCALE * np.log(ones / zeros)), -127, 127).astype(np.int8)


class MixingModel:
    """Predictions learned from the corpus, mixed anew for each text."""

    def __init__(self, tables: BitTables, table: np.ndarray) -> None:
        self.tables, self.code, self.table = tables, tables.code, table.reshape(INPUTS, -1)

    def scores(self, stream: SymbolStream) -> np.ndarray:
        """Log10 probability of each text: its favourite leading word, then every bit by earlier ones alone."""
        bounds = stream.bounds
        texts = np.arange(len(bounds) - 1)
        scores = np.full(len(texts), -np.log(len(self.code.lead_shares) + 1))
        weights = np.tile(np.repeat(np.array(FIRST_WEIGHTS, np.float32).T, PLACES, axis=1), (1, len(texts)))
        start, stretch = bounds[:-1], STRETCH
        while len(texts):
            end = np.minimum(start + stretch, bounds[texts + 1])
            chosen = spread(start, end)
            steps, lengths = self.tables.steps(stream, chosen)
            signs = self.code.signs[steps]
            slots = self.tables.slots(stream, chosen, steps, lengths)
            known = [own[found] * signs for own, found in zip(self.table, slots)]
            last = np.cumsum(lengths)[np.cumsum(end - start) - 1]
            taken = np.diff(last, prepend=0)
            cells = np.repeat(np.arange(len(texts)) * _GATES, taken) + self.code.gates[steps]
            total = sum(own[cells] * values for own, values in zip(weights, known))
            wrong = np.exp(np.minimum(-total, 60))
            scores[texts] -= np.add.reduceat(np.log1p(wrong), last - taken)
            more = end < bounds[texts + 1]
            if more.any():
                error = wrong / (1 + wrong)
                for own, values in zip(weights, known):
                    change = LEARNING_RATE * np.bincount(cells, error * values, len(own))
                    own += np.clip(change, -0.2, 0.2).astype(np.float32)
                weights = weights.reshape(INPUTS, len(texts), _GATES)[:, more].reshape(INPUTS, -1)
            texts, start, stretch = texts[more], end[more], min(2 * stretch, LONGEST_STRETCH)
        return scores / np.log(10)
