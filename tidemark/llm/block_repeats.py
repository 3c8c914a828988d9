"""Passages that a document with a smaller key already has, found by fixed blocks.

A passage of ``WINDOW`` words holds exactly one whole block of ``BLOCK`` words that
starts at a multiple of ``BLOCK``. So only those blocks are indexed, and every run
of ``BLOCK`` words of every document is looked up among them. A hit is then
extended: each way to add words on both sides up to a whole window is compared,
and windows that overlap join to the longest common passage.

Blocks and windows travel as hashes, packed by part of the hash range. What
occurs more than once among the documents of one chunk is settled there, and at
most two of its rows leave the chunk. So a passage that very many documents share
brings a few rows a chunk, not one a document, to the task that compares it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import keep, slices
from tidemark.llm.shingles import BYTE_VALUES, INVERSE, ODD, SPACE, mixed, powers

WINDOW, BLOCK = 13, 7
ROWS_PER_PART = 4_000_000
BYTES_A_WORD = 6
CHUNK = 2 << 20
PACKED = "part int, settled boolean, keys binary, hashes binary"
LAST = np.iinfo(np.int64).max


def utf8(batch: pa.RecordBatch) -> list[bytes]:
    return batch.column("text").cast(pa.binary()).to_pylist()


def sliding(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash for every run of ``width`` hashes, wherever it stands."""
    total = np.cumsum(np.append(np.uint64(0), hashes * powers(ODD, len(hashes))), dtype=np.uint64)
    count = max(len(hashes) - width + 1, 0)
    return mixed((total[width : width + count] - total[:count]) * powers(INVERSE, count)[:count])


class Words:
    """The words of several texts in a row, as hashes."""

    def __init__(self, texts: list[bytes]):
        data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
        edges = np.flatnonzero(np.diff(np.concatenate([[False], ~SPACE[data], [False]]).astype(np.int8)))
        total = np.cumsum(np.append(np.uint64(0), BYTE_VALUES[data] * powers(ODD, len(data))), dtype=np.uint64)
        starts, ends = edges[::2], edges[1::2]
        self.hashes = mixed((total[ends] - total[starts]) * powers(INVERSE, len(data) + 1)[starts])
        stops = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
        self.owner = np.searchsorted(stops, starts, side="right")
        self.counts = np.bincount(self.owner, minlength=len(texts))
        self.first = np.cumsum(self.counts) - self.counts
        self.place = np.arange(len(starts)) - self.first[self.owner]

    def whole(self, width: int) -> np.ndarray:
        """Where runs of ``width`` words start that stay inside their text."""
        return np.flatnonzero(self.place + width <= self.counts[self.owner])


def by_key(keys: np.ndarray, values: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """One packed list of values for each key; ``keys`` must be sorted."""
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    offsets = np.append(first, len(keys)).astype(np.int64) * values.itemsize
    lists = pa.Array.from_buffers(pa.large_binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])
    return pa.array(keys[first]), lists.cast(pa.binary())


def distinct(hashes: np.ndarray, keys: np.ndarray, flags: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Sorted distinct (hash, key) with whether any has its flag set, and where each hash begins."""
    order = np.lexsort((keys, hashes))
    hashes, keys = hashes[order], keys[order]
    first = np.flatnonzero(np.append(True, (hashes[1:] != hashes[:-1]) | (keys[1:] != keys[:-1]))[: len(hashes)])
    flags = np.logical_or.reduceat(flags[order], first) if flags is not None and len(first) else np.zeros(len(first), bool)
    hashes, keys = hashes[first], keys[first]
    return hashes, keys, flags, np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)])


def spread(values: np.ndarray, groups: np.ndarray, count: int) -> np.ndarray:
    """A group's value for each of its ``count`` members in all."""
    return np.repeat(values, np.diff(np.append(groups, count)))


def packed(part: np.ndarray, keys: np.ndarray, hashes: np.ndarray, settled: bool = False) -> pa.RecordBatch:
    """Keys and their hashes, one packed row for each part."""
    order = np.lexsort((keys, part))
    part = part[order]
    parts, own = by_key(part, keys[order])
    _, codes = by_key(part, hashes[order])
    return pa.RecordBatch.from_arrays([parts.cast(pa.int32()), pa.array([settled] * len(parts), pa.bool_()), own, codes], ["part", "settled", "keys", "hashes"])


def part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    """The part in which all hashes of a key meet."""
    return (mixed(keys.view(np.uint64)) % np.uint64(parts)).astype(np.int64)


def unpacked(batches: Iterator[pa.RecordBatch], kind: str) -> tuple[np.ndarray, np.ndarray]:
    keys, hashes = [np.zeros(0, np.int64)], [np.zeros(0, kind)]
    for batch in batches:
        keys += [np.frombuffer(v.as_buffer(), np.int64) for v in batch.column("keys")]
        hashes += [np.frombuffer(v.as_buffer(), kind) for v in batch.column("hashes")]
    return np.concatenate(keys), np.concatenate(hashes)


def compared(rows: DataFrame, parts: int, kind: str, choose: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """(key, hashes) of what ``choose`` takes from each part of the hash range and of what is settled."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = []
        for batch in batches:
            done = batch.filter(batch.column("settled"))
            yield pa.RecordBatch.from_arrays(done.columns, done.schema.names)
            waiting.append(batch.filter(pc.invert(batch.column("settled"))))
        keys, hashes = choose(*unpacked(waiting, kind))
        yield packed(part_of(keys, parts), keys, hashes, settled=True)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, hashes = unpacked(batches, kind)
        order = np.argsort(keys, kind="stable")
        yield pa.RecordBatch.from_arrays(list(by_key(keys[order], hashes[order])), ["key", "hashes"])

    found = rows.repartitionById(parts, F.col("part")).mapInArrow(match, PACKED)
    return found.repartitionById(parts, F.col("part")).mapInArrow(gather, "key long, hashes binary")


def hit_blocks(docs: DataFrame, parts: int) -> DataFrame:
    """(key, hashes): runs of ``BLOCK`` words that are a block of a document with a
    smaller key, and blocks that a document with a larger key has anywhere.

    Only 31 bits of a hash are compared, the lowest bit marks blocks. That may
    name a run too many, which extending it sorts out.
    """
    block = np.uint32(1)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, CHUNK):
            words = Words(utf8(batch))
            start = words.whole(BLOCK)
            start = start[words.counts[words.owner[start]] >= WINDOW]
            if not len(start):
                continue
            own = np.asarray(batch.column("key"))[words.owner[start]]
            hashes, keys, blocks, groups = distinct(sliding(words.hashes, BLOCK)[start], own, words.place[start] % BLOCK == 0)
            part = ((hashes >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)
            codes = hashes.astype(np.uint32) & ~block | blocks
            shared = spread(np.diff(np.append(groups, len(keys))) > 1, groups, len(keys))
            # The first block and the last run of a shared hash are all that other chunks need.
            sent = ~shared
            sent[np.append(groups[1:], len(keys)) - 1] = True
            firsts = np.minimum.reduceat(np.where(blocks, np.arange(len(keys)), LAST), groups)
            sent[firsts[firsts < LAST]] = True
            yield packed(part[sent], keys[sent], codes[sent])
            if shared.any():
                yield packed(part_of(keys[shared], parts), keys[shared], codes[shared] & ~block, settled=True)

    def choose(keys: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes, keys, blocks, groups = distinct(codes & ~block, keys, (codes & block).astype(bool))
        if not len(keys):
            return keys, hashes
        first = spread(np.minimum.reduceat(np.where(blocks, keys, LAST), groups), groups, len(keys))
        last = spread(keys[np.append(groups[1:], len(keys)) - 1], groups, len(keys))
        hit = (keys > first) | blocks & (keys < last)
        return keys[hit], hashes[hit]

    return compared(docs.mapInArrow(pack, PACKED), parts, "<u4", choose)


def repeated_windows(docs: DataFrame, hits: DataFrame, parts: int) -> DataFrame:
    """(key, hashes): windows around hits that start in a document with a smaller key too."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, CHUNK):
            words = Words(utf8(batch))
            runs = sliding(words.hashes, BLOCK).astype(np.uint32) & ~np.uint32(1)
            hit = np.zeros(len(words.hashes) + 1, np.int64)
            for first, count, found in zip(words.first, words.counts, batch.column("hashes").to_pylist(), strict=True):
                last = first + max(count - BLOCK + 1, 0)
                hit[first:last] = np.isin(runs[first:last], np.frombuffer(found, "<u4"))
            before = np.cumsum(hit) - hit
            start = words.whole(WINDOW)
            start = start[before[start + WINDOW - BLOCK + 1] > before[start]]
            if not len(start):
                continue
            own = np.asarray(batch.column("key"))[words.owner[start]]
            hashes, keys, _, groups = distinct(sliding(words.hashes, WINDOW)[start], own)
            sent = np.zeros(len(keys), bool)
            sent[groups] = True
            yield packed((mixed(hashes[sent], 3) % np.uint64(parts)).astype(np.int64), keys[sent], hashes[sent])
            if not sent.all():
                yield packed(part_of(keys[~sent], parts), keys[~sent], hashes[~sent], settled=True)

    def choose(keys: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes, keys, _, groups = distinct(codes, keys)
        later = np.ones(len(keys), bool)
        later[groups] = False
        return keys[later], hashes[later]

    return compared(docs.join(hits, "key").mapInArrow(pack, PACKED), parts, "<u8", choose)


def remove_known_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_words, n_removed, kept) of every document.

    Words are runs of anything but ASCII white space. Removed is every word in a
    run of 13 words that also starts in a document with a smaller key, as the
    texts were given; ``kept`` is the other words, joined by one space.

    Null reads as empty, and texts under 13 words stay whole. Of documents with
    one key none is smaller. A document without a key stays whole, and nothing is
    removed because of it. Other columns are ignored. Windows are compared by 64
    bits of their hash.
    """
    docs = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(size / BYTES_A_WORD / ROWS_PER_PART))
    named = docs.filter("key IS NOT NULL")
    hits = keep(hit_blocks(named, parts), "passages-blocks")
    windows = keep(repeated_windows(named, hits, parts), "passages-windows")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, CHUNK):
            texts = utf8(batch)
            removed = batch.column("hashes").to_pylist()
            cut = [i for i, found in enumerate(removed) if found]
            words = Words([texts[i] for i in cut])
            runs = sliding(words.hashes, WINDOW)
            rows = [[len(own := t.split()), 0, b" ".join(own).decode()] for t in texts]
            for i, first, count in zip(cut, words.first, words.counts, strict=True):
                last = first + max(count - WINDOW + 1, 0)
                starts = np.flatnonzero(np.isin(runs[first:last], np.frombuffer(removed[i], "<u8")))
                edges = np.bincount(starts, minlength=count + 1)[: count + 1] - np.bincount(starts + WINDOW, minlength=count + 1)[: count + 1]
                covered = np.cumsum(edges)[:count] > 0
                left = [w for w, gone in zip(texts[i].split(), covered.tolist(), strict=True) if not gone]
                rows[i][1:] = int(covered.sum()), b" ".join(left).decode()
            yield pa.RecordBatch.from_arrays([batch.column("key"), *(pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.string())))], [key, "n_words", "n_removed", "kept"])

    return docs.join(windows, "key", "left").mapInArrow(run, f"`{key}` long, n_words long, n_removed long, kept string")
