"""Token counts of whole texts under a byte-level BPE tokenizer.

Only lengths leave the tokenizer. Texts are cut at places where no token can
begin before and end after the cut, so the pieces' counts add up to the text's
count, however long the text is. Pieces go to the tokenizer in batches of about
equal bytes; a worker remembers the counts of short pieces, which recur.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakelane.llm.text_blocks import TextBlock
from lakelane.llm.text_maps import map_text_blocks, per_text

BATCH_BYTES = 1 << 17
# Pieces up to this length are remembered, longer ones hardly recur.
SHORT_PIECE = 48
# Remembered pieces take 16 bytes each.
REMEMBERED_PIECES = 1 << 21

_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
# Cuts inside long pieces without blanks: where letters and digits meet, and before wide punctuation.
_INNER_CUT = re.compile(r"(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])|(?<=[^\W_])(?=[。，、！？；：])")


def piece_starts(block: TextBlock) -> np.ndarray:
    """First bytes of pieces: every text, and every blank right after a character that is not white space.

    The tokenizer's split pattern never matches across such a blank. White
    space outside ASCII starts with the bytes C2 or E1 to E3, so a character
    of several bytes counts only if it starts with another byte.
    """
    blanks = np.flatnonzero(_BLANK[block.data])
    before = np.concatenate([np.zeros(4, np.uint8), block.data])
    ascii_sign = (before[blanks + 3] > 32) & (before[blanks + 3] < 127)
    wide_sign = (before[blanks + 2] >= 0xC3) | (before[blanks + 1] >= 0xE4) | (before[blanks] >= 0xF0)
    first = np.zeros(len(block.data), bool)
    first[blanks[ascii_sign | wide_sign]] = True
    first[block.bounds[:-1][np.diff(block.bounds) > 0]] = True
    return np.flatnonzero(first)


class PieceCounter:
    """Token counts of pieces, with those of short ones remembered by hash."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._forget()

    def _forget(self) -> None:
        self._hashes, self._counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def text_lengths(self, block: TextBlock) -> np.ndarray:
        """Number of tokens of every text of the block."""
        starts = piece_starts(block)
        ends = np.append(starts[1:], len(block.data))
        counts = np.zeros(len(starts), np.int64)
        short = ends - starts <= SHORT_PIECE
        counts[~short] = self._encode(block, starts[~short], ends[~short])
        hashes = block.span_hashes(starts[short], ends[short], fold_case=False)
        distinct, first, place = np.unique(hashes, return_index=True, return_inverse=True)
        counts[short] = self._remembered(block, distinct, starts[short][first], ends[short][first])[place]
        return per_text(counts, np.searchsorted(starts, block.bounds))

    def _remembered(self, block: TextBlock, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Counts of pieces with distinct, sorted hashes; new ones are encoded and remembered."""
        if len(self._hashes) > REMEMBERED_PIECES:
            self._forget()
        at = np.searchsorted(self._hashes, hashes)
        known = np.zeros(len(hashes), bool)
        inside = at < len(self._hashes)
        known[inside] = self._hashes[at[inside]] == hashes[inside]
        counts = np.zeros(len(hashes), np.int64)
        counts[known] = self._counts[at[known]]
        if not known.all():
            new = ~known
            counts[new] = self._encode(block, starts[new], ends[new])
            self._hashes = np.insert(self._hashes, at[new], hashes[new])
            self._counts = np.insert(self._counts, at[new], counts[new])
        return counts

    def _encode(self, block: TextBlock, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Encode pieces in batches of about BATCH_BYTES."""
        counts = np.zeros(len(starts), np.int64)
        done = np.concatenate([[0], np.cumsum(ends - starts)])
        row = 0
        while row < len(starts):
            last = max(row + 1, int(np.searchsorted(done, done[row] + BATCH_BYTES, side="right")) - 1)
            spans = zip(starts[row:last].tolist(), ends[row:last].tolist())
            counts[row:last] = self._lengths([block.data[a:b].tobytes().decode() for a, b in spans])
            row = last
        return counts

    def _lengths(self, pieces: list[str]) -> list[int]:
        if len(pieces) == 1 and len(pieces[0]) > BATCH_BYTES:
            return [sum(len(e) for part in _parts(pieces[0]) for e in self._batch([part]))]
        return [len(e) for e in self._batch(pieces)]

    def _batch(self, pieces: list[str]) -> list:
        return self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False)


def _parts(piece: str) -> list[str]:
    """Cut a very long piece at safe places, into parts of at least a batch where there are enough."""
    parts, start = [], 0
    for cut in _INNER_CUT.finditer(piece):
        if cut.start() - start >= BATCH_BYTES:
            parts.append(piece[start : cut.start()])
            start = cut.start()
    return [*parts, piece[start:]]


@lru_cache(maxsize=1)
def shared_counter(definition: str) -> PieceCounter:
    """One counter per worker process, so that tasks profit from the pieces of earlier ones."""
    return PieceCounter(definition)


def _read_definition(tokenizer_file: str) -> str:
    """The tokenizer's JSON text, after checking that texts may be cut at blanks."""
    with open(tokenizer_file, encoding="utf-8") as file:
        text = file.read()
    definition = json.loads(text)
    split = definition["pre_tokenizer"] or {}
    plain = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split["add_prefix_space"]
    added = "".join(token["content"] for token in definition["added_tokens"])
    if not plain or definition["normalizer"] or re.search(r"[\s0-9]", added):
        raise ValueError(f"{tokenizer_file} is not a byte-level tokenizer whose texts can be cut at blanks")
    # Whole texts count, whatever the file says about truncation and padding.
    return json.dumps(definition | {"truncation": None, "padding": None})


def count_tokens(documents: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Count the tokens of every whole text, without begin, end or other added tokens.

    Returns doc_id, n_bytes (of the text as UTF-8) and n_tokens, one row per
    row of documents; repeated rows stay. Null and empty texts have no tokens.
    Names of special tokens inside a text are one token each, as the tokenizer
    takes them by default. Other columns are left out, so their names cannot
    clash. The tokenizer file is read where the job is defined; it must be a
    byte-level one that splits texts by its default pattern.
    """
    definition = _read_definition(tokenizer_file)

    def count(block: TextBlock) -> dict[str, np.ndarray]:
        return {"n_bytes": np.diff(block.bounds), "n_tokens": shared_counter(definition).text_lengths(block)}

    rows = documents.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    return map_text_blocks(rows, count, "n_bytes long, n_tokens long")
