"""Sets that link must meet through their differences from a leader, and edited copies must not all meet."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

from lakelane.llm.near_duplicates import differences, least_overlap


def edited_copies(seed: int, copies: int, variants: int) -> list[np.ndarray]:
    """An original of 200 made-up shingles and copies of it, each with a run of them replaced.

    With variants, copies begin from one of several texts that were edited before.
    """
    rng = np.random.default_rng(seed)

    def edited(text: np.ndarray, most: int) -> np.ndarray:
        text, length = text.copy(), int(rng.integers(1, most))
        start = int(rng.integers(0, len(text) - length))
        text[start : start + length] = rng.integers(1, 1 << 62, length)
        return text[int(rng.integers(0, 9)) :]

    original = rng.integers(1, 1 << 62, 200)
    bases = [original, *(edited(original, 60) for _ in range(variants))]
    texts = [original, *(edited(bases[i % len(bases)], 60 if variants == 0 else 25) for i in range(copies))]
    return [np.unique(text).view(np.uint64) for text in texts]


def met(sets: list[np.ndarray]) -> tuple[set[tuple[int, int]], list[bool]]:
    """Pairs that share a brief entry of one set and any entry of another that doesn't link with set 0.

    From the shared entry on, both must have as many differences left as a link needs in common.
    """
    shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
    shared = []
    for one in sets:
        found = counts[np.searchsorted(shingles, one)]
        shared.append((one[found > 1], found[found > 1]))
    compared = [differences(5, len(sets[0]), shared[0], len(s), own) for s, own in zip(sets, shared)]
    far: dict[int, list[tuple[int, int]]] = {}
    for i, found in enumerate(compared):
        for entry, rest in zip(found.entries.tolist(), found.rest.tolist()) if not found.linked else ():
            far.setdefault(entry, []).append((i, rest))
    pairs = set()
    for i, found in enumerate(compared):
        for entry, rest in zip(found.entries[found.brief].tolist(), found.rest[found.brief].tolist()):
            for j, other_rest in far.get(entry, ()):
                needed = (found.distance + compared[j].distance - (len(sets[i]) + len(sets[j])) / 7) / 2
                if i != j and min(rest, other_rest) >= needed - 1e-9:
                    pairs.add((min(i, j), max(i, j)))
    return pairs, [found.linked for found in compared]


@pytest.mark.parametrize("seed", range(8))
def test_links_meet_through_differences(seed):
    sets = edited_copies(seed, 120, variants=5)
    pairs, linked = met(sets)
    missing, beyond_leader = [], 0
    for a, b in combinations(range(len(sets)), 2):
        common = len(np.intersect1d(sets[a], sets[b]))
        if common >= least_overlap(len(sets[a]) + len(sets[b]) - common) and not (linked[a] and linked[b]):
            beyond_leader += 1
            if (a, b) not in pairs and 0 not in (a, b):
                missing.append((a, b))
    assert beyond_leader > 0
    assert missing == []


def test_copies_edited_apart_rarely_meet():
    sets = edited_copies(1, 800, variants=0)
    pairs, linked = met(sets)
    assert linked.count(False) > 200
    assert len(pairs) < len(sets) * (len(sets) - 1) / 2 / 100
