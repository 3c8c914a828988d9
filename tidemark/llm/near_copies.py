"""Near-duplicate documents: an exact Jaccard join over word shingles.

Documents link when their sets of five-word shingles overlap by at least 75 of
100. The join follows prefix filtering: with every set's shingles in one
global order, rare ones first, two sets that are similar enough share one of
the first quarter. Lengths and positions in that order rule out most
pairs, and sketches of whole sets nearly all others that are not similar. Each
pair left is verified once.

What is asked for are groups, so copies are not expanded into all pairs. Equal
sets count as one. Of the sets that share a shingle, the one that leaves the most
room for differences is their centre, and sets are first compared with their
closest centres. Only pairs that are still in different groups after that are
compared with each other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import gather, keep, keep_in_buckets, slices
from tidemark.llm.link_components import components
from tidemark.llm.shingles import HASH_BITS, distinct_by_owner, mixed, shingle_sets

SIMILAR, OUT_OF = 75, 100
COUNTERS = 18  # bits of a shingle's hash that choose its counter
ROWS_PER_PART = 2_000_000
LOW_BITS = HASH_BITS - COUNTERS
HASH_BYTES = 5  # of a shingle's hash that are compared in the end
GUESTS = 500  # sets compared with one other set in a task
PART_TYPE = "part int, sets binary, sizes binary, counts binary, shingles binary, places binary"
PAIR_BLOCK = 1 << 20
LEAST_SKETCH = 64  # bits
CENTRE_ROUNDS = 2


def least_overlap(total: np.ndarray) -> np.ndarray:
    """Shingles that two sets with ``total`` shingles between them must share to link."""
    return -(-SIMILAR * total // (OUT_OF + SIMILAR))


def sets_of(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Owner and hash of all shingles, and each text's set size and set number."""
    owner, hashes = shingle_sets([t or "" for t in texts])
    sizes = np.bincount(owner, minlength=len(texts))
    sums = np.append(np.uint64(0), np.cumsum(mixed(hashes, 99), dtype=np.uint64))
    ends = np.cumsum(sizes)
    return owner, hashes, sizes, mixed(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)


def sketches_of(owner: np.ndarray, hashes: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """For every set one to two bits a shingle: whether an odd number of shingles fall on each bit.

    Two sets' sketches differ in at most as many bits as the sets do in shingles.
    """
    widths = np.maximum(LEAST_SKETCH, 1 << np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64))
    ends = np.cumsum(widths)
    places = (ends - widths)[owner] + (hashes.astype(np.int64) & (widths[owner] - 1))
    bits = np.packbits(np.bincount(places, minlength=int(widths.sum())) & 1, bitorder="little")
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(np.append(0, ends // 8).astype(np.int32)), pa.py_buffer(bits)])


def sketches_differ(a: bytes, b: bytes) -> int:
    """In how many bits two sketches differ, with the longer one folded to the length of the other."""
    short, long = sorted((np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)), key=len)
    return int(np.bitwise_count(short ^ np.bitwise_xor.reduce(long.reshape(-1, len(short)), axis=0)).sum())


def profile(docs: DataFrame) -> DataFrame:
    """(key, size, set_id, sketch) of every document, then rows of (counter, size) with how often shingles occur."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTERS, np.int64)
        names = ["key", "counter", "size", "set_id", "sketch"]
        for part in slices(batches):
            owner, hashes, sizes, ids = sets_of(part.column("text").to_pylist())
            counts += np.bincount((hashes >> np.uint64(LOW_BITS)).astype(np.int64), minlength=len(counts))
            yield pa.RecordBatch.from_arrays([part.column("key"), pa.nulls(len(ids), pa.int32()), pa.array(sizes, pa.int64()), pa.array(ids), sketches_of(owner, hashes, sizes)], names)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.nulls(len(used), pa.int64()), pa.array(used, pa.int32()), pa.array(counts[used]), pa.nulls(len(used), pa.int64()), pa.nulls(len(used), pa.binary())], names)

    return docs.mapInArrow(run, "key long, counter int, size long, set_id long, sketch binary")


def prefixes(docs: DataFrame, frequency: np.ndarray, parts: int) -> DataFrame:
    """The rare-first prefixes of all sets, packed by part of the shingles.

    Exchanging the counter in a shingle's hash for its rank by frequency renames
    all shingles so that their order as numbers is rare-first.

    A row holds many sets' shingles of one part: per set its number, size and
    how many shingles follow, and per shingle its hash and place. A task sends
    equal sets once.
    """
    rank = np.empty(len(frequency), np.uint64)
    rank[np.argsort(frequency, kind="stable")] = np.arange(len(frequency), dtype=np.uint64)
    shared = docs.sparkSession.sparkContext.broadcast(rank)

    def pack(rows: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        sets, sizes, hashes, places = (np.concatenate(x) for x in zip(*rows, strict=True))
        part = (mixed(hashes) % np.uint64(parts)).astype(np.int64)
        order = np.lexsort((sets, part))
        part, sets, sizes, hashes, places = (x[order] for x in (part, sets, sizes, hashes, places))
        for start, end in zip(cuts := np.flatnonzero(np.append(True, part[1:] != part[:-1])), [*cuts[1:], len(part)], strict=True):
            own = sets[start:end]
            first = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
            columns = [own[first], sizes[start:end][first].astype("<u4"), np.diff(np.append(first, len(own))).astype("<u4"), hashes[start:end], places[start:end].astype("<u4")]
            yield pa.RecordBatch.from_arrays([pa.array([part[start]], pa.int32()), *(pa.array([c.tobytes()], pa.binary()) for c in columns)], ["part", "sets", "sizes", "counts", "shingles", "places"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        waiting: list[tuple[np.ndarray, ...]] = []
        for part in slices(batches):
            owner, hashes, sizes, ids = sets_of(part.column("text").to_pylist())
            first = np.zeros(len(ids), bool)
            first[np.unique(ids, return_index=True)[1]] = True
            first &= np.fromiter((i not in seen for i in ids.tolist()), bool, len(ids))
            seen.update(ids.tolist())
            renamed = shared.value[(hashes >> np.uint64(LOW_BITS)).astype(np.int64)] << np.uint64(LOW_BITS) | hashes & np.uint64((1 << LOW_BITS) - 1)
            owner, hashes = distinct_by_owner(owner, renamed)
            place = np.arange(len(owner)) - (np.cumsum(sizes) - sizes)[owner]
            size = sizes[owner]
            used = first[owner] & (place <= size - -(-SIMILAR * size // OUT_OF))
            waiting.append((ids[owner][used], size[used], hashes[used], place[used]))
            if sum(len(w[0]) for w in waiting) >= ROWS_PER_PART:
                yield from pack(waiting)
                waiting = []
        if waiting:
            yield from pack(waiting)

    return docs.select("text").mapInArrow(run, PART_TYPE)


def runs_of(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of equal values start, and each value's run."""
    new = np.append(True, values[1:] != values[:-1])[: len(values)]
    return np.flatnonzero(new), np.cumsum(new) - 1


def shared_prefixes(packed: DataFrame, parts: int) -> DataFrame:
    """Sets that share a prefix shingle with one they may link to, as (shingle, set_id, size, room, centre, near).

    From a shingle's place on, a set has ``size - place`` shingles left, so it can
    only link to sets of up to ``room`` shingles over it. ``centre`` is the set
    with the most room among those that share the shingle, and ``near`` says
    whether lengths and places let the two link.
    """

    names = ["shingle", "set_id", "size", "room", "centre", "near"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for batch in batches:
            for row in batch.to_pylist():
                counts = np.frombuffer(row["counts"], "<u4").astype(np.int64)
                sets, sizes = np.repeat(np.frombuffer(row["sets"], np.int64), counts), np.repeat(np.frombuffer(row["sizes"], "<u4").astype(np.int64), counts)
                places = np.frombuffer(row["places"], "<u4").astype(np.int64)
                room = (OUT_OF + SIMILAR) * (sizes - places) // SIMILAR - sizes
                found.append((np.frombuffer(row["shingles"], np.uint64), sets, sizes, room))
        if not found:
            return
        shingle, sets, sizes, room = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.lexsort((sets, shingle))
        shingle, sets, sizes, room = (x[order] for x in (shingle, sets, sizes, room))
        keep_ = np.append(True, (shingle[1:] != shingle[:-1]) | (sets[1:] != sets[:-1]))
        left = -1
        while left != keep_.sum():
            shingle, sets, sizes, room = (x[keep_] for x in (shingle, sets, sizes, room))
            left = len(shingle)
            if not left:
                return
            start, run_of = runs_of(shingle)
            many = np.diff(np.append(start, left)) > 1
            keep_ = many[run_of] & (np.minimum.reduceat(sizes, start)[run_of] <= room) & (np.maximum.reduceat(room, start)[run_of] >= sizes)
        best = np.lexsort((sets, sizes - room, run_of))
        at = best[start][run_of]
        columns = (shingle.view(np.int64), sets, sizes, room, sets[at], (sizes <= room[at]) & (sizes[at] <= room) & (sets != sets[at]))
        for i in range(0, left, PAIR_BLOCK):
            yield pa.RecordBatch.from_arrays([pa.array(x[i : i + PAIR_BLOCK]) for x in columns], names)

    return packed.repartitionById(parts, F.col("part")).mapInArrow(run, "shingle long, set_id long, size long, room long, centre long, near boolean")


def open_pairs(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs that share a prefix shingle, pass the filters and are in different groups, as (a, b)."""
    named = shared.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    mixed_runs = named.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high").select("shingle")
    rows = named.join(mixed_runs, "shingle").select("shingle", "set_id", "size", "room", "component").repartition("shingle").sortWithinPartitions("shingle", "size", "set_id")

    def pairs(rows: list[np.ndarray]) -> Iterator[np.ndarray]:
        """Each set with the larger ones of its run that its room allows, in blocks."""
        shingle, sets, sizes, room, group = rows
        start, run_of = runs_of(shingle)
        ends = np.append(start[1:], len(shingle))[run_of]
        # Sizes ascend within a run, so the partners of a set are a stretch after it.
        key = np.searchsorted(np.unique(shingle), shingle).astype(np.int64) * (int(sizes.max()) + 2)
        stop = np.minimum(np.searchsorted(key + sizes, key + np.clip(room, 0, sizes.max()), side="right"), ends)
        counts = np.maximum(stop - np.arange(len(sets)) - 1, 0)
        total = np.cumsum(counts)
        at = 0
        while at < len(sets):
            upto = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + PAIR_BLOCK, side="right")))
            a = np.repeat(np.arange(at, upto), counts[at:upto])
            b = gather(np.arange(len(sets)), np.arange(at, upto) + 1, counts[at:upto])
            good = (sizes[a] <= room[b]) & (group[a] != group[b])
            found = np.column_stack([np.minimum(sets[a[good]], sets[b[good]]), np.maximum(sets[a[good]], sets[b[good]])])
            if len(found):
                yield np.unique(found, axis=0)
            at = upto

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] | None = None
        for batch in batches:
            rows = [c.to_numpy() for c in batch.columns]
            rows = rows if held is None else [np.concatenate(x) for x in zip(held, rows, strict=True)]
            cut = np.searchsorted(rows[0], rows[0][-1]) if len(rows[0]) else 0
            held = [x[cut:] for x in rows]
            if cut:
                for found in pairs([x[:cut] for x in rows]):
                    yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])
        if held is not None and len(held[0]):
            for found in pairs(held):
                yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

    return rows.mapInArrow(run, "a long, b long").distinct()


def plausible(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sketches differ in no more bits than similar sets can in shingles."""
    named = pairs.select("a", "b")
    for end in ("a", "b"):
        named = named.join(sketches.select(F.col("set_id").alias(end), F.col("size").alias(f"{end}_size"), F.col("sketch").alias(f"{end}_sketch")), end)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            total = part.column("a_size").to_numpy() + part.column("b_size").to_numpy()
            differ = np.fromiter(map(sketches_differ, part.column("a_sketch").to_pylist(), part.column("b_sketch").to_pylist()), np.int64, part.num_rows)
            yield part.select(["a", "b"]).filter(pa.array(differ <= total - 2 * least_overlap(total)))

    return named.mapInArrow(run, "a long, b long")


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets overlap enough.

    Every ``a`` travels to its ``b``, where the sets arrive sorted: first that of
    ``b``, then those to compare with it.
    """
    # A set with very many to compare is sent to several tasks.
    fans = pairs.groupBy("b").agg(F.ceil(F.count("*") / GUESTS).alias("slots"))
    placed = pairs.join(fans, "b").select("a", F.col("b").alias("at"), F.pmod(F.xxhash64("a"), "slots").alias("slot"))
    guests = placed.withColumnRenamed("a", "set_id").join(sets, "set_id").select("at", "slot", F.lit(1).alias("guest"), "set_id", "hashes")
    hosts = placed.select(F.col("at").alias("set_id"), "slot").distinct().join(sets, "set_id").select(F.col("set_id").alias("at"), "slot", F.lit(0).alias("guest"), "set_id", "hashes")
    dealt = hosts.union(guests).repartition("at", "slot").sortWithinPartitions("at", "slot", "guest", "set_id")

    def unpacked(packed: bytes) -> np.ndarray:
        out = np.zeros((len(packed) // HASH_BYTES, 8), np.uint8)
        out[:, :HASH_BYTES] = np.frombuffer(packed, np.uint8).reshape(-1, HASH_BYTES)
        return out.view("<u8").ravel()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        host, own = None, np.zeros(0, np.uint64)
        for batch in batches:
            links = []
            for at, guest, set_id, hashes in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3, 4)), strict=True):
                theirs = unpacked(hashes)
                if not guest:
                    host, own = at, theirs
                    continue
                if host == at:
                    place = np.minimum(np.searchsorted(own, theirs), len(own) - 1)
                    if (own[place] == theirs).sum() >= least_overlap(len(own) + len(theirs)):
                        links.append((set_id, at))
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])

    return dealt.mapInArrow(run, "a long, b long")


def closest(near: DataFrame) -> DataFrame:
    """For each set the centre that it shares the most prefix shingles with, as (a, b)."""
    return near.groupBy("a").agg(F.max(F.struct("common", "b"))["b"].alias("b"))


def apart(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs (a, b, ...) whose ends are in different groups; a set without a group is its own."""
    named = pairs
    for end in ("a", "b"):
        named = named.join(groups.select(F.col("node").alias(end), F.col("component").alias(f"{end}_group")), end, "left")
    return named.filter(F.coalesce("a_group", "a") != F.coalesce("b_group", "b")).drop("a_group", "b_group")


def both_ways(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def packed_sets(docs: DataFrame) -> DataFrame:
    """(set_id, hashes) of all sets; a task gives equal sets once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for part in slices(batches):
            _, hashes, sizes, ids = sets_of(part.column("text").to_pylist())
            short = np.ascontiguousarray((hashes >> np.uint64(HASH_BITS - 8 * HASH_BYTES)).astype("<u8")).view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES]
            new = {i: at for at, i in enumerate(ids.tolist()) if i not in seen and sizes[at]}
            seen.update(new)
            ends = np.cumsum(sizes)
            yield pa.RecordBatch.from_arrays([pa.array([*new], pa.int64()), pa.array([short[ends[i] - sizes[i] : ends[i]].tobytes() for i in new.values()], pa.binary())], ["set_id", "hashes"])

    return docs.select("text").mapInArrow(run, "set_id long, hashes binary")


def group_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_shingles, component) of every document.

    ``component`` is the smallest key that links lead to, the document's own
    included. Texts without words are empty sets, linked with nothing. Keys are
    whole numbers and should be unique; rows that repeat a key are told apart
    by their texts.
    """
    docs = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    seen = keep(profile(docs), "copies-profile")
    own = seen.filter("counter IS NULL").select("key", "size", "set_id")
    counted = seen.filter("counter IS NOT NULL").groupBy("counter").agg(F.sum("size").alias("size")).toPandas()
    frequency = np.zeros(1 << COUNTERS, np.int64)
    frequency[counted["counter"]] = counted["size"]
    parts = max(1, math.ceil(int(frequency.sum()) * (1 - SIMILAR / OUT_OF) / ROWS_PER_PART))
    shared = keep(shared_prefixes(prefixes(docs, frequency, parts), parts), "copies-shared")
    classes = own.filter("size > 0").groupBy("set_id").agg(F.min("key").alias("key"))
    # Dealt out by set once, so that every comparison finds the sets in place.
    buckets = max(parts, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    sets = keep_in_buckets(packed_sets(docs), "set_id", buckets, "copies_sets")
    sketches = keep_in_buckets(seen.filter("size > 0 AND counter IS NULL").select("set_id", "size", "sketch"), "set_id", buckets, "copies_sketches")

    near = keep(shared.filter("near").groupBy(F.col("set_id").alias("a"), F.col("centre").alias("b")).agg(F.count("*").alias("common")), "copies-near")
    links = compared = None
    for _ in range(CENTRE_ROUNDS):
        groups = None if links is None else components(links)
        pairs = keep(closest(near if groups is None else apart(near.join(compared, ["a", "b"], "left_anti"), groups)), "copies-pairs")
        found = keep(verified(keep(plausible(pairs, sketches), "copies-plausible"), sets), "copies-links")
        links, compared = (found, pairs) if links is None else (links.union(found), compared.union(pairs))
    rest = open_pairs(shared, components(links)).join(both_ways(compared), ["a", "b"], "left_anti")
    groups = components(links.union(keep(verified(keep(plausible(rest, sketches), "copies-pairs"), sets), "copies-links")))

    named = classes.join(groups.withColumnRenamed("node", "set_id"), "set_id").withColumnRenamed("key", "least")
    least = named.groupBy("component").agg(F.min("least").alias("smallest"))
    linked = named.join(least, "component").select("set_id", "smallest")
    alone = F.when(F.col("size") > 0, F.col("least")).otherwise(F.col("key"))
    whole = own.join(classes.withColumnRenamed("key", "least"), "set_id", "left").join(linked, "set_id", "left")
    return whole.select(F.col("key").alias(key), F.col("size").alias("n_shingles"), F.coalesce("smallest", alone).alias("component"))
