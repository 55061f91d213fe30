"""Packing of tokenised documents into fixed windows with next to no padding.

Documents are placed online by the sum-of-squares rule: of all fill levels
that have room, a document goes to the one after which the sum of the squared
numbers of windows per level is smallest. That keeps levels evenly used, so
that fitting gaps stay available. What is still open at the end is cut anew
into full windows and windows of a power of two.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from lakelane.llm.shipping import ship_package
from lakelane.llm.text_blocks import TextBlock, text_blocks

WINDOW = 4096
END_OF_DOCUMENT = 2
# Open windows are cut anew beyond this number, which bounds memory.
MAX_OPEN_WINDOWS = 1024
# Parts of words whose ids a worker process remembers, about 35 bytes each.
REMEMBERED_PARTS = 2_000_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_WORD_SIGN = np.zeros(256, bool)
_WORD_SIGN[list(string.punctuation.encode())] = True
_ASCII_WORD = np.zeros(256, bool)
_ASCII_WORD[list((string.ascii_letters + string.digits).encode())] = True
_ID_BYTES = 4

Piece = tuple[int | None, int, bytes, int]
"""Document id, ids of the document before the piece, the piece's ids, ids of the document."""


def _word_parts(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """First and last bytes of words, which are cut before signs that follow an ASCII letter or digit."""
    starts, ends = block.word_spans
    marks = np.zeros(len(block.data) + 1, bool)
    marks[1:-1] = _WORD_SIGN[block.data[1:]] & _ASCII_WORD[block.data[:-1]]
    cuts = np.flatnonzero(marks)
    # Where one text ends and the next begins there is a start already.
    cuts = cuts[~np.isin(cuts, starts, assume_unique=True)]
    return np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))


class WordTokenizer:
    """Ids of texts, remembering those of words by hash.

    The tokenizer must lower-case, split at white space, and split where an
    ASCII letter or digit meets a sign, with a mark at every end, so that a
    text's ids are those of these parts in turn. Ids are little-endian unsigned
    32-bit.
    """

    def __init__(self, definition: str) -> None:
        self._full = Tokenizer.from_str(definition)
        # Words of lower-case letters need no rules before their pieces are merged.
        self._plain = Tokenizer.from_str(definition)
        self._plain.normalizer = normalizers.Sequence([])
        self._plain.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        suffix = self._full.model.end_of_word_suffix
        self._ends_word = np.zeros(self._full.get_vocab_size(), bool)
        self._ends_word[[i for piece, i in self._full.get_vocab().items() if piece.endswith(suffix)]] = True
        self._special = [token.content.encode() for token in self._full.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        """Start anew: hashes of parts in order, and where each part's ids lie in the store of ids."""
        self._hashes = np.zeros(0, np.uint64)
        self._starts, self._sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._ids, self._used = np.zeros(1 << 16, "<u4"), 0

    def encode(self, block: TextBlock) -> list[bytes]:
        """The ids of every text of the block, as the tokenizer gives them by default."""
        starts, ends = _word_parts(block)
        hashes = block.span_hashes(starts, ends, fold_case=True)
        distinct, first, place = np.unique(hashes, return_index=True, return_inverse=True)
        at = self._remembered(block, distinct, starts[first], ends[first])[place]
        sizes = self._sizes[at]
        done = np.concatenate([[0], np.cumsum(sizes)])
        ids = self._ids[np.repeat(self._starts[at] - done[:-1], sizes) + np.arange(done[-1])].tobytes()
        cuts = (done[np.searchsorted(starts, block.bounds)] * _ID_BYTES).tolist()
        found = [ids[a:b] for a, b in zip(cuts, cuts[1:])]
        raw = block.data.tobytes()
        if any(name in raw for name in self._special):
            # A special token's name is a token of its own, in its exact case and anywhere in a word.
            for i, (a, b) in enumerate(zip(block.bounds.tolist(), block.bounds[1:].tolist())):
                if any(name in raw[a:b] for name in self._special):
                    text = self._full.encode(raw[a:b].decode(), add_special_tokens=False)
                    found[i] = np.array(text.ids, "<u4").tobytes()
        return found

    def _remembered(self, block: TextBlock, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Places of parts with distinct, sorted hashes; new ones are encoded first."""
        if len(self._hashes) > REMEMBERED_PARTS:
            self._forget()
        at = np.searchsorted(self._hashes, hashes)
        inside = np.minimum(at, max(0, len(self._hashes) - 1))
        new = self._hashes[inside] != hashes if len(self._hashes) else np.ones(len(hashes), bool)
        if new.any():
            raw = _LOWER[block.data].tobytes()
            parts = [raw[a:b] for a, b in zip(starts[new].tolist(), ends[new].tolist())]
            encoded = self._encode_parts(parts)
            fresh = [encoded[part] for part in parts]
            sizes = np.fromiter(map(len, fresh), np.int64, len(fresh)) // _ID_BYTES
            places = self._used + np.cumsum(sizes) - sizes
            self._store(np.frombuffer(b"".join(fresh), "<u4"))
            self._starts = np.insert(self._starts, at[new], places)
            self._sizes = np.insert(self._sizes, at[new], sizes)
            self._hashes = np.insert(self._hashes, at[new], hashes[new])
            at = np.searchsorted(self._hashes, hashes)
        return at

    def _store(self, ids: np.ndarray) -> None:
        end = self._used + len(ids)
        if end > len(self._ids):
            self._ids = np.concatenate([self._ids[: self._used], np.zeros(end, "<u4")])
        self._ids[self._used : end] = ids
        self._used = end

    def _encode_parts(self, parts: list[bytes]) -> dict[bytes, bytes]:
        texts = [part.decode("utf-8", "replace") for part in parts]
        plain = [t.isalpha() and t == t.lower() and is_normalized("NFC", t) for t in texts]
        letters = [t for t, p in zip(texts, plain, strict=True) if p]
        others = [t for t, p in zip(texts, plain, strict=True) if not p]
        result = {}
        for found, text in zip(self._full.encode_batch_fast(others, add_special_tokens=False), others, strict=True):
            result[text.encode()] = np.array(found.ids, "<u4").tobytes()
        joined = [" ".join(letters[i : i + 500]) for i in range(0, len(letters), 500)]
        encoded = self._plain.encode_batch_fast(joined, add_special_tokens=False)
        ids = np.array(list(chain.from_iterable(e.ids for e in encoded)), "<u4")
        raw, ends = ids.tobytes(), (np.flatnonzero(self._ends_word[ids]) + 1) * _ID_BYTES
        for text, start, end in zip(letters, [0, *ends[:-1].tolist()], ends.tolist(), strict=False):
            result[text.encode()] = raw[start:end]
        if len(ends) != len(letters):
            raise ValueError("the tokenizer does not mark the end of every word")
        return result


@lru_cache(maxsize=1)
def shared_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer per worker process, so that tasks profit from the words of earlier ones."""
    return WordTokenizer(definition)


class Packer:
    """Places pieces of documents into windows and returns the windows that are complete."""

    def __init__(self, window: int = WINDOW, max_open: int = MAX_OPEN_WINDOWS) -> None:
        self.window, self.max_open = window, max_open
        self.levels = np.zeros(window + 1, np.int64)
        self.open: list[list[list[Piece]]] = [[] for _ in range(window)]

    def add(self, key: int | None, ids: bytes) -> Iterator[list[Piece]]:
        """Full windows are cut off the document's start; the rest is placed by fill levels."""
        total, step = len(ids) // _ID_BYTES, self.window * _ID_BYTES
        whole = len(ids) // step * step
        for at in range(0, whole, step):
            yield [(key, at // _ID_BYTES, ids[at : at + step], total)]
        size = (len(ids) - whole) // _ID_BYTES
        if not size:
            return
        piece = (key, whole // _ID_BYTES, ids[whole:], total)
        level = self._best_level(size)
        pieces = self.open[level].pop() if level else []
        self.levels[level] -= level > 0
        pieces.append(piece)
        if level + size == self.window:
            yield pieces
            return
        self.open[level + size].append(pieces)
        self.levels[level + size] += 1
        if self.levels.sum() > self.max_open:
            yield from self.close(last=False)

    def _best_level(self, size: int) -> int:
        """The level, 0 for a new window, with the smallest sum of squares; of equals, the fullest."""
        room = self.window - size + 1
        after = 2 * self.levels[size : size + room] + 1
        after[-1] = 0
        change = after - 2 * self.levels[:room] + 1
        change[0] += 2 * self.levels[0] - 1
        change[1:][self.levels[1:room] == 0] = np.iinfo(np.int64).max
        return int(room - 1 - np.argmin(change[::-1]))

    def close(self, last: bool = True) -> Iterator[list[Piece]]:
        """Cut the pieces of all open windows anew.

        They fill windows one after another. The rest stays open, or, if this
        is the last call, makes windows of the powers of two that add up to it.
        """
        rest = [piece for level in reversed(self.open) for pieces in level for piece in pieces]
        left = sum(len(piece[2]) for piece in rest) // _ID_BYTES
        self.open, self.levels[:] = [[] for _ in range(self.window)], 0
        rest.reverse()
        while left >= self.window or (last and left):
            size = self.window if left >= self.window else 1 << (left.bit_length() - 1)
            left -= size
            pieces = []
            while size:
                key, start, ids, total = rest.pop()
                taken = min(size, len(ids) // _ID_BYTES)
                pieces.append((key, start, ids[: taken * _ID_BYTES], total))
                if taken * _ID_BYTES < len(ids):
                    rest.append((key, start + taken, ids[taken * _ID_BYTES :], total))
                size -= taken
            yield pieces
        if left:
            self.open[left].append(rest[::-1])
            self.levels[left] = 1


def pack_documents(documents: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack whole texts into windows of at most WINDOW ids, each document followed by END_OF_DOCUMENT.

    Returns one row per piece: doc_id, start (ids of the document before it),
    length, ids (little-endian unsigned 32-bit), doc_tokens (ids of the whole
    document), sequence_id and offset (its place in the window). Null and empty
    texts are one id. Every partition packs its own windows. The tokenizer
    file is read where the job is defined; it must lower-case and split at
    white space.
    """
    ship_package(documents.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())
    columns = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, packer = shared_tokenizer(definition.value), Packer()
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 36
        rows: list[tuple] = []

        def place(window: list[Piece]) -> None:
            nonlocal sequence
            offset = 0
            for doc, start, ids, total in window:
                length = len(ids) // _ID_BYTES
                rows.append((doc, start, length, ids, total, sequence, offset))
                offset += length
            sequence += 1

        def flush() -> pa.RecordBatch:
            types = [keys, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            arrays = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
            rows.clear()
            return pa.RecordBatch.from_arrays(arrays, columns)

        keys = pa.int64()
        for batch in batches:
            keys = batch.column(0).type
            for block in text_blocks(batch.column(1)):
                ids = tokenizer.encode(block)
                docs = batch.column(0).slice(block.first_row, len(block)).to_pylist()
                for doc, found in zip(docs, ids, strict=True):
                    for window in packer.add(doc, found + end):
                        place(window)
                if rows:
                    yield flush()
        for window in packer.close():
            place(window)
        if rows:
            yield flush()

    kind = documents.schema[key].dataType.simpleString()
    schema = f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return documents.select(key, text).mapInArrow(run, schema)
