"""Fill-in-the-middle training texts: a text's middle part moves to its end.

Texts are cut between lines. Where the k-th line ends is found in a Fenwick
tree over blocks of bytes, which knows how many lines end and how many code
points begin in each block: a descent finds the block, a look into that one
block the place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakelane.llm.shipping import ship_package
from lakelane.llm.text_blocks import TextBlock, text_blocks
from lakelane.llm.text_maps import per_text

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
TREE_BLOCK = 512
_FORM, _FIRST, _SECOND = "form", "first_draw", "second_draw"


class LineTree:
    """Fenwick tree over the blocks of a byte array: [lines that end, code points that begin]."""

    def __init__(self, line_ends: np.ndarray, points: np.ndarray) -> None:
        self._ends, self._points = line_ends, points
        at = np.arange(0, len(line_ends), TREE_BLOCK)
        counts = np.stack([np.add.reduceat(marks, at, dtype=np.int64) for marks in (line_ends, points)], axis=1)
        sums = np.concatenate([np.zeros((1, 2), np.int64), np.cumsum(counts, axis=0)])
        node = np.arange(len(sums))
        self._tree = sums - sums[node - (node & -node)]

    def locate(self, line: int) -> tuple[int, int]:
        """The byte after the end of a line (from 1), and the code points before that byte."""
        tree, block, points = self._tree, 0, 0
        step = 1 << ((len(tree) - 1).bit_length() - 1)
        while step:
            if block + step < len(tree) and tree[block + step, 0] < line:
                block += step
                line -= int(tree[block, 0])
                points += int(tree[block, 1])
            step >>= 1
        start = block * TREE_BLOCK
        end = start + int(np.flatnonzero(self._ends[start : start + TREE_BLOCK])[line - 1]) + 1
        return end, points + int(np.count_nonzero(self._points[start:end]))


def _line_ends(block: TextBlock) -> np.ndarray:
    """Marks the last byte of every line: line breaks, and the ends of texts."""
    ends = block.data == 10
    ends[block.bounds[1:][np.diff(block.bounds) > 0] - 1] = True
    return ends


def rearrange(
    block: TextBlock, forms: list[str], first: np.ndarray, second: np.ndarray
) -> dict[str, np.ndarray | list]:
    """Cut the block's texts after the drawn numbers of lines, and put the parts in their new order."""
    raw, bounds = block.data.tobytes(), block.bounds.tolist()
    columns = {"n_lines": np.zeros(len(block), np.int64), "prefix_chars": [], "middle_chars": [], "output": []}
    ends, points = _line_ends(block), (block.data & 0xC0) != 0x80
    columns["n_lines"] = per_text(ends, block.bounds)
    lines_before = np.concatenate([[0], np.cumsum(columns["n_lines"])]).tolist()
    points_before = np.concatenate([[0], np.cumsum(per_text(points, block.bounds))]).tolist()
    tree = LineTree(ends, points) if raw else None
    cuts = np.sort([first % (columns["n_lines"] + 1), second % (columns["n_lines"] + 1)], axis=0).T.tolist()
    for i, form in enumerate(forms):
        start, end = bounds[i], bounds[i + 1]
        if form == "plain":
            prefix_chars = middle_chars = None
            output = raw[start:end]
        else:
            text_start = (start, points_before[i])
            (a, low), (b, high) = (tree.locate(lines_before[i] + k) if k else text_start for k in cuts[i])
            prefix_chars, middle_chars = low - points_before[i], high - low
            prefix, middle, suffix = raw[start:a], raw[a:b], raw[b:end]
            if form == "psm":
                parts = (PREFIX.encode(), prefix, SUFFIX.encode(), suffix, MIDDLE.encode(), middle)
            else:
                parts = (SUFFIX.encode(), suffix, PREFIX.encode(), prefix, MIDDLE.encode(), middle)
            output = b"".join(parts)
        columns["prefix_chars"].append(prefix_chars)
        columns["middle_chars"].append(middle_chars)
        columns["output"].append(output)
    return columns


def fill_in_middle(
    documents: DataFrame,
    seed: int = 7,
    percent: int = 100,
    suffix_first_percent: int = 50,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Rearrange whole texts as prefix, suffix, middle (psm) or suffix, prefix, middle (spm).

    Returns doc_id, n_lines, form, prefix_chars, middle_chars (code points) and
    output, one row per row of documents. The sha256 of seed and id draws both
    cuts, whether a text is rearranged (percent of all) and its form, so equal
    rows give equal results. A text stays as it is (form plain, no parts) if it
    is null or empty, or holds one of the markers, which could not be told from
    those put in. A null id counts as an empty one. Other columns are left out,
    so their names cannot clash. restored_text undoes the change.
    """
    ship_package(documents.sparkSession)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    content = F.coalesce(F.col(text), F.lit(""))
    marked = F.lit(False)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        marked |= F.contains(content, F.lit(marker))
    form = (
        F.when((content == "") | marked | (draws[2] % 100 >= percent), "plain")
        .when(draws[3] % 100 < suffix_first_percent, "spm")
        .otherwise("psm")
    )
    rows = documents.select(
        F.col(key).alias("doc_id"),
        F.col(text).alias("text"),
        form.alias(_FORM),
        draws[0].alias(_FIRST),
        draws[1].alias(_SECOND),
    )
    kind = rows.schema["doc_id"].dataType.simpleString()
    types = {"n_lines": pa.int64(), "prefix_chars": pa.int64(), "middle_chars": pa.int64(), "output": pa.string()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                part = batch.slice(block.first_row, len(block))
                first, second = (part.column(c).to_numpy() for c in (_FIRST, _SECOND))
                found = rearrange(block, part.column(_FORM).to_pylist(), first, second)
                arrays = [pa.array(found[name], kind) for name, kind in types.items()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column(_FORM), *arrays], ["doc_id", "form", *types]
                )

    schema = f"doc_id {kind}, form string, n_lines long, prefix_chars long, middle_chars long, output string"
    rearranged = rows.mapInArrow(run, schema)
    return rearranged.select("doc_id", "n_lines", "form", "prefix_chars", "middle_chars", "output")


def restored_text(output: Column, form: Column) -> Column:
    """The original text, from a rearranged one and its form."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    first, second, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return (
        F.when(form == "psm", F.concat(first, middle, second))
        .when(form == "spm", F.concat(second, middle, first))
        .otherwise(output)
    )
