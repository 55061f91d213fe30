"""Near-duplicate documents: a set similarity join on word shingles.

Two texts link when their sets of word runs have a Jaccard similarity of at
least a threshold; the result is each document's group under these links.

1. Find the sets that can link at all. A set needs partners for most of its
   shingles, so shingles are counted across the corpus and sets with too many
   shingles of their own are done. Most texts end here.
2. Index a prefix of each remaining set, rarest shingles first. Rare shingles
   are indexed singly. Frequent ones are dealt into small classes and indexed
   by pairs within a class, for which the prefix is extended.
3. Compare the sets of each index entry with one of them, its leader, exactly.
   Sets that differ much from the leader but link with each other, or with a
   set close to it, must share some of these differences. So differences are
   indexed in turn, again a prefix with the rarest first, and only sets that
   meet there are compared in pairs. Copies that were each edited in their own
   way share hardly any, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakelane.llm.components import connected_components
from lakelane.llm.shipping import ship_package
from lakelane.llm.text_blocks import TextBlock, mix, text_blocks, windows
from lakelane.session import materialize

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 75
# Shingles in more sets than this are indexed by pairs.
RARE_SETS = 64
# Shingles per class of frequent ones, in sets of the size that a scheme is made for.
CLASS_SHARE = 8
# Sets up to this size are indexed by single shingles only.
SMALL_SET = 16
SLOT_BITS = 23
# Sets of a group that sets outside it are compared with before all others.
LEADERS = 16
# Texts whose shingles are counted together before they are sent on.
COUNTED_BYTES = 8 << 20
# Index entries of differences that are sent on together.
SENT_ENTRIES = 1 << 18
_ANYONE = 0xFFFF


def shingle_sets(block: TextBlock) -> list[np.ndarray]:
    """Each text's distinct shingles, as sorted 64-bit hashes.

    A text with fewer words than a shingle has its whole sequence as one.
    """
    hashes, bounds = block.word_hashes(), block.word_bounds
    runs = windows(hashes, SHINGLE_WORDS)
    sets = []
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - start >= SHINGLE_WORDS:
            found = np.sort(runs[start : end - SHINGLE_WORDS + 1])
            sets.append(found[np.append(True, found[1:] != found[:-1])])
        else:
            sets.append(windows(hashes[start:end], end - start) if end > start else runs[:0])
    return sets


def set_name(shingles: np.ndarray) -> int:
    """A 64-bit name of the set: equal sets have equal names."""
    with np.errstate(over="ignore"):
        total = np.add.reduce(mix(shingles)) + np.uint64(len(shingles))
    return int(mix(np.atleast_1d(total)).view(np.int64)[0])


def least_overlap(size: int, percent: int = THRESHOLD_PERCENT) -> int:
    """Shingles that a set of this size must share with any set it links with."""
    return -(-percent * size // 100)


def _count_locally(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingles with their only owner or _ANYONE, and how many shingles of each set others here have."""
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(flat := np.concatenate(sets), kind="stable")
    flat, owners = flat[order], owners[order]
    first = np.flatnonzero(np.append(True, flat[1:] != flat[:-1]))
    repeats = np.diff(np.append(first, len(flat)))
    shared = np.bincount(owners[np.repeat(repeats > 1, repeats)], minlength=len(sets))
    return flat[first], np.where(repeats > 1, _ANYONE, owners[first]).astype(np.uint16), shared


def _scatter(partitions: int):
    """Rows for counting: shingles dealt out by hash, and one row for each document."""
    columns = ["part", "doc_id", "name", "size", "shared", "keys", "owners", "names"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets: dict[int, np.ndarray] = {}
        size = 0

        def send() -> pa.RecordBatch:
            names = np.fromiter(sets, np.int64, len(sets))
            flat, owners, shared = _count_locally(list(sets.values()))
            parts = (flat >> np.uint64(32)) % np.uint64(partitions)
            order = np.argsort(parts.astype(np.uint32), kind="stable")
            bounds = np.searchsorted(parts[order], np.arange(partitions + 1, dtype=np.uint64)).tolist()
            keys, owners = flat[order].astype(np.uint32), owners[order]
            rows = []
            for part, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                if a < b:
                    used, own = np.unique(owners[a:b], return_inverse=True)
                    held = names[used[used != _ANYONE]]
                    own = np.where(owners[a:b] == _ANYONE, _ANYONE, own).astype(np.uint16)
                    rows.append((part, None, None, None, None, keys[a:b].tobytes(), own.tobytes(), held.tobytes()))
            for at, (name, count) in enumerate(zip(names.tolist(), shared.tolist())):
                if count:
                    rows.append((at % partitions, None, name, None, count, None, None, None))
            sets.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)], columns
            )

        types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
        for batch in batches:
            types[1] = batch.column(0).type
            for block in text_blocks(batch.column(1)):
                found = shingle_sets(block)
                names = [set_name(s) for s in found]
                docs = batch.column(0).slice(block.first_row, len(block))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array((np.arange(len(names)) + size) % partitions, pa.int32()),
                        docs,
                        pa.array(names, pa.int64()),
                        pa.array([len(s) for s in found], pa.int64()),
                        *(pa.nulls(len(found), t) for t in types[4:]),
                    ],
                    columns,
                )
                size += len(block.data)
                for start in range(0, len(found), _ANYONE // 2):
                    part = slice(start, start + _ANYONE // 2)
                    sets.update((n, s) for n, s in zip(names[part], found[part]) if len(s))
                    if sets and (size >= COUNTED_BYTES or len(sets) > _ANYONE // 2):
                        yield send()
                        size = 0
        if sets:
            yield send()

    return run


def _count_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pass on the rows of documents; count for each set the shingles that other sets have too.

    Shingles meet by 32 bits here, beside the partition's. A chance match
    only lets a set through that the exact comparison later drops.
    """
    columns = ["doc_id", "name", "size", "shared"]
    keys, owners, names, offset = [], [], [], 0
    kind = pa.int64()
    for batch in batches:
        kind = batch.column("doc_id").type
        plain = batch.filter(batch.column("keys").is_null())
        if len(plain):
            yield plain.select(columns)
        packed = batch.filter(batch.column("keys").is_valid())
        for key, own, held in zip(*(packed.column(c).to_pylist() for c in ("keys", "owners", "names"))):
            own = np.frombuffer(own, np.uint16).astype(np.uint32)
            keys.append(np.frombuffer(key, np.uint32))
            owners.append(np.where(own == _ANYONE, np.uint32(0xFFFFFFFF), own + np.uint32(offset)))
            names.append(np.frombuffer(held, np.int64))
            offset += len(names[-1])
    if not offset:
        return
    distinct, place = np.unique(np.concatenate(names), return_inverse=True)
    own = np.concatenate(owners)
    known = own != 0xFFFFFFFF
    own[known] = place[own[known]]
    # A set found in several texts counts once; _ANYONE stands for other sets.
    rows = np.sort((np.concatenate(keys).astype(np.uint64) << np.uint64(32)) | own)
    rows = rows[np.append(True, rows[1:] != rows[:-1])]
    key = rows >> np.uint64(32)
    again = np.zeros(len(rows), bool)
    again[1:] = key[1:] == key[:-1]
    again[:-1] |= again[1:].copy()
    own = (rows & np.uint64(0xFFFFFFFF))[again]
    counts = np.bincount(own[own != 0xFFFFFFFF].astype(np.int64), minlength=len(distinct))
    found = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays(
        [pa.nulls(len(found), kind), pa.array(distinct[found]), pa.nulls(len(found), pa.int64()), pa.array(counts[found])],
        columns,
    )


def index_keys(shingles: np.ndarray, counts: np.ndarray, size: int, percent: int = THRESHOLD_PERCENT) -> list[int]:
    """Index entries of a set of the given size, from its shared shingles and their numbers of sets.

    For classes of shingles that are indexed by k-combinations, a prefix with
    n shingles of a class keeps a combination unless n - k + 1 of them are
    missing from the partner. The prefix ends when these numbers add up to
    more than can be missing. Shingles that only this set has come first and
    have no entries. Classes of frequent shingles depend on the size, so each
    set is indexed for its own size band and the next one.
    """
    missing = size - least_overlap(size, percent)
    covered = size - len(shingles)
    order = np.lexsort((shingles, counts))
    shingles, frequent = shingles[order], counts[order] > RARE_SETS
    band = int(np.log(size) / np.log(100 / percent) + 1e-9)
    entries: list[int] = []
    rare = shingles[~frequent][: max(0, missing + 1 - covered)]
    entries.extend(rare.view(np.int64).tolist())
    covered += len(rare)
    if covered > missing:
        return entries
    for scheme in (band, band + 1):
        scheme_size = int((100 / percent) ** scheme)
        left, classes = missing + 1 - covered, {}
        for shingle in shingles[frequent].tolist():
            if left <= 0:
                break
            if scheme_size <= SMALL_SET:
                entries.append(_entry(scheme, shingle))
                left -= 1
                continue
            members = classes.setdefault((shingle >> 7) % (scheme_size // CLASS_SHARE), [])
            left -= bool(members)
            members.append(shingle)
        for members in classes.values():
            entries.extend(_entry(scheme, a, b) for a, b in combinations(members, 2))
    return entries


def _entry(*parts: int) -> int:
    return hash(parts)


def _shared_shingles(column: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each row's shingles that other sets have too, and how many sets have them."""
    shingles, sets = (a.to_numpy() for a in column.flatten().flatten())
    bounds = np.cumsum([0, *column.value_lengths().to_pylist()]).tolist()
    for start, end in zip(bounds[:-1], bounds[1:]):
        yield shingles[start:end].view(np.uint64), sets[start:end]


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        entries, repeats, own = [], [], []
        for size, (shingles, counts) in zip(batch.column("size").to_pylist(), _shared_shingles(batch.column("found"))):
            keys = set(index_keys(shingles, counts, size))
            entries.extend(keys)
            repeats.append(len(keys))
            own.append(1 - len(shingles) / size)
        names = np.repeat(batch.column("name").to_numpy(), repeats)
        columns = [pa.array(entries, pa.int64()), pa.array(names), pa.array(np.repeat(own, repeats), pa.float64())]
        yield pa.RecordBatch.from_arrays(columns, ["entry", "name", "own"])


@dataclass
class Differences:
    """How a set differs from a leader, in index entries with the rarest differences first.

    rest counts the differences from an entry's own on. Sets that differ less
    than their partners are found by their brief entries alone.
    """

    distance: int
    linked: bool
    entries: np.ndarray
    rest: np.ndarray
    brief: np.ndarray


def differences(
    leader: int,
    leader_size: int,
    leader_shared: tuple[np.ndarray, np.ndarray],
    size: int,
    shared: tuple[np.ndarray, np.ndarray],
    percent: int = THRESHOLD_PERCENT,
) -> Differences:
    """Compare a set with a leader; both are given by their shared shingles and these shingles' numbers of sets.

    Two sets link if they differ in at most (100 - percent) / (100 + percent)
    of their sizes' sum. What they differ in is what exactly one of them
    differs from the leader in, so they must share the other differences. Of
    two sets that both link with the leader nothing needs to be known. If one
    links, the other's distance has a lower bound, and if none does, the set
    with the smaller distance needs fewer entries; each case ends the prefix.
    Shingles that only this set has come first and have no entries; those that
    only the leader has are missing from all other sets and come last.
    """
    (others, other_counts), (shingles, counts) = leader_shared, shared
    added, removed = ~np.isin(shingles, others), ~np.isin(others, shingles)
    common = len(shingles) - int(added.sum())
    distance = size + leader_size - 2 * common
    linked = 100 * common >= percent * (size + leader_size - common)
    found = np.concatenate([shingles[added], others[removed]])
    rarity = np.concatenate([counts[added], other_counts.max(initial=0) - other_counts[removed]])
    found = found[np.lexsort((found, rarity))]
    found = np.concatenate([found, np.arange(leader_size - len(others), dtype=np.uint64)])
    place = np.arange(len(found)) + size - len(shingles)
    if linked:
        gap = (100 + percent) * distance + (100 - percent) * (leader_size - size)
        prefix = brief = distance - gap // (2 * (100 + percent))
    else:
        prefix = (100 - percent) * size // percent + 1
        brief = (100 - percent) * size // (2 * percent) + 1
    kept = place < prefix
    entries = mix(found[kept] ^ mix(np.array([leader], np.int64).view(np.uint64)))
    return Differences(distance, linked, entries.view(np.int64), distance - place[kept], place[kept] < brief)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index entries of differences; a row without entry for each set that links with its leader."""
    columns = ["entry", "leader", "name", "size", "distance", "linked", "rest", "brief"]

    def send(held: list[tuple]) -> pa.RecordBatch:
        found = [f for *_, f in held]
        repeats = [len(f.entries) + 1 for f in found]
        same = [(leader, name, size, f.distance, f.linked) for leader, name, size, f in held]
        arrays = [
            np.concatenate([np.append(f.entries, 0) for f in found]),
            *(np.repeat(np.array(c), repeats) for c in zip(*same)),
            np.concatenate([np.append(f.rest, 0) for f in found]),
            np.concatenate([np.append(f.brief, False) for f in found]),
        ]
        last = np.zeros(len(arrays[0]), bool)
        last[np.cumsum(repeats) - 1] = True
        rows = pa.RecordBatch.from_arrays([pa.array(arrays[0], mask=last), *map(pa.array, arrays[1:])], columns)
        return rows.filter(pa.array(~last | arrays[5]))

    for batch in batches:
        held, entries = [], 0
        known = zip(*(batch.column(c).to_pylist() for c in ("leader", "leader_size", "name", "size")))
        shared = zip(_shared_shingles(batch.column("leader_found")), _shared_shingles(batch.column("found")))
        for (leader, leader_size, name, size), (others, own) in zip(known, shared):
            held.append((leader, name, size, differences(leader, leader_size, others, size, own)))
            entries += len(held[-1][-1].entries)
            if entries >= SENT_ENTRIES:
                yield send(held)
                held, entries = [], 0
        if held:
            yield send(held)


def _with_partners(documents: DataFrame, counted: DataFrame) -> DataFrame:
    """The distinct sets that can link: name, size and shingles.

    Texts are read again for these. A fixed-size bitmap of their documents'
    hashed ids passes over most others, and a join by name over the rest.
    """
    sets = (
        counted.groupBy("name")
        .agg(F.max("size").alias("size"), F.sum("shared").alias("shared"), F.min("doc_id").alias("doc_id"))
        .where((F.col("size") > 0) & (100 * F.col("shared") >= THRESHOLD_PERCENT * F.col("size")))
    )
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(1 << SLOT_BITS)) + 1
    bitmaps = (
        sets.groupBy(F.bitmap_bucket_number(slot).alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
        .collect()
    )
    held = np.zeros((1 << SLOT_BITS) + 1, bool)
    for row in bitmaps:
        bits = np.unpackbits(np.frombuffer(row.bits, np.uint8), bitorder="little")
        start = (row.bucket - 1) * len(bits) + 1
        held[start : start + len(bits)] = bits[: len(held) - start]
    shared = documents.sparkSession.sparkContext.broadcast(np.packbits(held))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(shared.value).astype(bool)
        for batch in batches:
            chosen = batch.filter(pa.array(wanted[batch.column("slot").to_numpy()]))
            for block in text_blocks(chosen.column("text")):
                found = shingle_sets(block)
                bounds = np.cumsum([0, *map(len, found)])
                flat = np.concatenate(found).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([set_name(s) for s in found], pa.int64()),
                        pa.array(np.diff(bounds)),
                        pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(flat)),
                    ],
                    ["name", "size", "shingles"],
                )

    read = documents.select(slot.alias("slot"), "text").mapInArrow(run, "name long, size long, shingles array<bigint>")
    return (
        read.join(sets.select("name"), "name", "left_semi")
        .groupBy("name", "size")
        .agg(F.first("shingles").alias("shingles"))
    )


def _profiles(sets: DataFrame) -> DataFrame:
    """The sets with the shingles that others have too, each with its number of sets."""
    held = sets.select("name", "size", F.explode("shingles").alias("shingle"))
    counts = held.groupBy("shingle").agg(F.count("*").alias("sets")).where(F.col("sets") > 1)
    return (
        held.join(counts, "shingle")
        .groupBy("name", "size")
        .agg(F.collect_list(F.struct("shingle", "sets")).alias("found"))
    )


def _telling_entries(index: DataFrame) -> DataFrame:
    """The index without entries that yield no pairs of sets of their own.

    Copies share all entries of a long passage, and entries of the same sets
    yield the same pairs, so one of them is enough. Collections of sets are told
    apart by 128 bits.
    """
    marks = [F.bit_xor(F.xxhash64("name", F.lit(seed))).alias(f"names_{seed}") for seed in (0, 1)]
    members = index.groupBy("entry").agg(F.count("*").alias("count"), *marks).where(F.col("count") > 1)
    kept = members.groupBy("count", "names_0", "names_1").agg(F.min("entry").alias("entry"))
    return index.join(kept.select("entry"), "entry", "left_semi")


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs of names a and b whose sets are similar enough."""
    first = sets.select(F.col("name").alias("a"), F.col("shingles").alias("_a"))
    second = sets.select(F.col("name").alias("b"), F.col("shingles").alias("_b"))
    common = F.size(F.array_intersect("_a", "_b"))
    union = F.size("_a") + F.size("_b") - F.col("_common")
    return (
        pairs.join(first, "a")
        .join(second, "b")
        .select("a", "b", "_a", "_b", common.alias("_common"))
        .where(100 * F.col("_common") >= THRESHOLD_PERCENT * union)
        .select("a", "b")
    )


def _sizes_fit(one: str, other: str) -> Column:
    return 100 * F.least(one, other) >= THRESHOLD_PERCENT * F.greatest(one, other)


def _compared_with_leaders(index: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every set compared with the leader of each of its entries; see _compare.

    The leader is the set with the smallest share of shingles that only it has.
    An original has fewer than its edited copies, and leads most of their entries.
    """
    leaders = (
        index.groupBy("entry")
        .agg(F.min(F.struct("own", "name"))["name"].alias("leader"), F.count("*").alias("sets"))
        .where(F.col("sets") > 1)
    )
    pairs = index.join(leaders, "entry").where(F.col("name") != F.col("leader")).select("leader", "name").distinct()
    leading = profiles.select(*[F.col(c).alias(n) for c, n in zip(profiles.columns, ("leader", "leader_size", "leader_found"))])
    return pairs.join(leading, "leader").join(profiles, "name").mapInArrow(
        _compare,
        "entry long, leader long, name long, size long, distance long, linked boolean, rest long, brief boolean",
    )


def _rooted(sets: DataFrame, groups: DataFrame) -> DataFrame:
    """Rows with a name, and the root of its group; a set without links is its own."""
    rooted = sets.join(groups.withColumnRenamed("node", "name"), "name", "left")
    return rooted.withColumn("root", F.coalesce("root", "name"))


def _pairs_with_leaders(index: DataFrame, groups: DataFrame) -> DataFrame:
    """Sets outside an entry's largest group, each with one set of that group, one of LEADERS by entry."""
    draw = F.xxhash64("name", F.pmod("entry", F.lit(LEADERS)))
    grouped = _rooted(index, groups)
    mixed = (
        grouped.groupBy("entry", "root")
        .agg(F.count("*").alias("sets"), F.min(F.struct(draw, "name", "size")).alias("leader"))
        .groupBy("entry")
        .agg(F.max(F.struct("sets", "root", "leader")).alias("largest"), F.count("*").alias("groups"))
        .where(F.col("groups") > 1)
        .select("entry", F.col("largest.root").alias("largest"), "largest.leader")
    )
    others = grouped.join(mixed, "entry").where((F.col("root") != F.col("largest")) & _sizes_fit("size", "leader.size"))
    return others.select(F.least("leader.name", "name").alias("a"), F.greatest("leader.name", "name").alias("b")).distinct()


def _pairs_across(index: DataFrame, groups: DataFrame) -> DataFrame:
    """All pairs of sets whose groups differ and which may share enough of their differences from a leader."""
    rooted = _rooted(index, groups)
    fields = ("name", "size", "root", "distance", "rest")
    far = rooted.where(~F.col("linked")).select("entry", *[F.col(c).alias(f"_{c}") for c in fields])
    least = (100 + THRESHOLD_PERCENT) * (F.col("distance") + F.col("_distance"))
    least -= (100 - THRESHOLD_PERCENT) * (F.col("size") + F.col("_size"))
    enough = 2 * (100 + THRESHOLD_PERCENT) * F.least("rest", "_rest") >= least
    met = rooted.where("brief").join(far, "entry").where((F.col("root") != F.col("_root")) & _sizes_fit("size", "_size") & enough)
    return met.select(F.least("name", "_name").alias("a"), F.greatest("name", "_name").alias("b")).distinct()


def near_duplicate_groups(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's doc_id, n_shingles and component_id, the smallest doc_id that links reach from it.

    Documents link when 100 * common shingles >= 75 * shingles of both. Null
    and empty texts have no shingles and are alone. Equal texts link whatever
    their ids; rows with one id and different texts are linked separately. The
    documents must come from stored tables, as they are read twice.
    """
    spark = documents.sparkSession
    ship_package(spark)
    documents = documents.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    scattered = documents.mapInArrow(
        _scatter(partitions),
        f"part int, doc_id {kind}, name long, size long, shared long, keys binary, owners binary, names binary",
    )
    counted = materialize(
        scattered.repartitionById(partitions, "part").mapInArrow(
            _count_shared, f"doc_id {kind}, name long, size long, shared long"
        ),
        "shingle-counts",
    )
    sets = materialize(_with_partners(documents, counted), "shingle-sets")
    profiles = materialize(_profiles(sets), "shingle-profiles")
    index = materialize(profiles.mapInArrow(_index, "entry long, name long, own double"), "shingle-index")
    compared = materialize(_compared_with_leaders(_telling_entries(index), profiles), "differences")
    groups = connected_components(compared.where(F.col("entry").isNull()).select(F.col("leader").alias("a"), F.col("name").alias("b")))
    index = compared.where(F.col("entry").isNotNull()).drop("leader")
    # Few pairs first: each link that joins two groups spares all pairs between them.
    for across in (False, True):
        pairs = _pairs_across(index, groups) if across else _pairs_with_leaders(index, groups)
        more = materialize(_verified(pairs, sets), "links")
        links = groups.select(F.col("node").alias("a"), F.col("root").alias("b")).union(more)
        groups = connected_components(links)

    texts = counted.where(F.col("size").isNotNull()).select("doc_id", "name", "size")
    names = (
        texts.where(F.col("size") > 0)
        .groupBy("name")
        .agg(F.min("doc_id").alias("first"))
        .join(groups.withColumnRenamed("node", "name"), "name", "left")
        .withColumn("root", F.coalesce("root", "name"))
    )
    smallest = names.groupBy("root").agg(F.min("first").alias("component_id"))
    named = names.join(smallest, "root").select("name", "component_id")
    alone = texts.where(F.col("size") == 0).withColumn("component_id", F.col("doc_id"))
    return (
        texts.where(F.col("size") > 0)
        .join(named, "name")
        .select("doc_id", F.col("size").alias("n_shingles"), "component_id")
        .union(alone.select("doc_id", "size", "component_id"))
    )
