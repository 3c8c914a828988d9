"""Long byte strings that occur more than once in a corpus, found and removed.

Every window of ``LENGTH`` bytes names an anchor: of the ``GRAM``-byte strings in
it, the one with the smallest hash. Equal windows name equal anchors at equal
places, so only texts around an anchor that occurs again need comparing.

The texts around one anchor form an enhanced suffix array: sorted by what
follows the anchor, with the common length of neighbours. A scan with a stack
lists its intervals, groups of places that agree for some length after the
anchor. Within each interval the texts before the anchor are compared: where
some place extends to the left in the same way far enough, the windows
that both cover are repeated, and every place of the group is marked.

Anchors with very many places, as in a passage that half of all texts share or in
a long line of dashes, don't meet in one group. Their windows are hashed and
counted instead, combined in every chunk of texts before they travel.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import keep, slices
from tidemark.llm.block_repeats import PACKED, compared, distinct, packed, part_of, utf8
from tidemark.llm.shingles import BYTE_VALUES, INVERSE, ODD, mixed, powers

LENGTH, GRAM = 400, 128
ROWS_PER_PART = 1_000_000
PLACE_BITS = 26  # a chunk of texts is shorter than 2**26 bytes, or is one text
# Places of an anchor in one chunk of texts, and in all, from which on it is frequent.
OFTEN_IN_CHUNK, OFTEN = 16, 1000


def rolling(data: np.ndarray, width: int) -> np.ndarray:
    """A hash for every string of ``width`` bytes."""
    total = np.cumsum(np.append(np.uint64(0), BYTE_VALUES[data] * powers(ODD, len(data))[: len(data)]), dtype=np.uint64)
    count = max(len(data) - width + 1, 0)
    return mixed((total[width : width + count] - total[:count]) * powers(INVERSE, count)[:count])


def anchors(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Stretches of window starts that name the same anchor.

    Gives the text's number, the anchor's hash, the first and last start in the
    text, and how far the anchor lies behind the first start.
    """
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    data = np.frombuffer(b"".join(texts), np.uint8)
    bits = max(PLACE_BITS, int(len(data)).bit_length())
    if len(data) < LENGTH:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    grams = rolling(data, GRAM)
    # Hash and place in one number: the smallest is the first of the smallest hashes.
    ranked = grams >> np.uint64(bits) << np.uint64(bits) | np.arange(len(grams), dtype=np.uint64)
    width = LENGTH - GRAM + 1
    blocks = np.append(ranked, np.full(-len(ranked) % width, np.uint64(2**64 - 1))).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(data) - LENGTH + 1
    place = (np.minimum(behind[:count], ahead[width - 1 : width - 1 + count]) & np.uint64((1 << bits) - 1)).astype(np.int64)
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(texts)), sizes)[:count]
    whole = np.flatnonzero(np.arange(count) + LENGTH <= ends[owner])
    if not len(whole):
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    first = np.flatnonzero(np.append(True, (np.diff(place[whole]) != 0) | (np.diff(owner[whole]) != 0)))
    start, stop = whole[first], whole[np.append(first[1:], len(whole)) - 1]
    owner, offset = owner[start], (ends - sizes)[owner[start]]
    return owner, grams[place[start]].view(np.int64), start - offset, stop - offset, place[start] - start


def common(a: bytes, b: bytes) -> int:
    """Length of the common beginning."""
    n = min(len(a), len(b))
    return n - ((int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])).bit_length() + 7) // 8


def intervals(lengths: list[int]) -> Iterator[tuple[int, int, int]]:
    """(common length, first, last) of every interval of a sorted list, given its neighbours' common lengths."""
    stack = [(0, 0)]
    for i, length in enumerate([*lengths, 0], 1):
        first = i - 1
        while stack[-1][0] > length:
            shared, first = stack.pop()
            yield shared, first, i - 1
        if stack[-1][0] < length:
            stack.append((length, first))


def repeated_starts(texts: list[bytes], leads: list[int]) -> list[list[tuple[int, int]]]:
    """For each of different texts around an anchor, the ranges of window starts that another text repeats."""
    found: list[list[tuple[int, int]]] = [[] for _ in texts]
    after = [t[lead:] for t, lead in zip(texts, leads, strict=True)]
    before = [t[:lead][::-1] for t, lead in zip(texts, leads, strict=True)]
    order = sorted(range(len(texts)), key=after.__getitem__)
    for right, first, last in intervals([common(after[a], after[b]) for a, b in zip(order, order[1:], strict=False)]):
        members = sorted(order[first : last + 1], key=before.__getitem__)
        shared = [common(before[a], before[b]) for a, b in zip(members, members[1:], strict=False)]
        for i, left in zip(members, map(max, [0, *shared], [*shared, 0]), strict=True):
            if left + right >= LENGTH:
                found[i].append((leads[i] - left, leads[i] + right - LENGTH))
    return found


def repeated_anchors(docs: DataFrame, parts: int) -> DataFrame:
    """(key, segments) of the documents in which an anchor occurs that occurs again somewhere.

    Segments of frequent anchors are marked ``often``; neighbours among them are one.
    """
    columns = [("keys", "<i8"), ("anchors", "<i8"), ("starts", "<u4"), ("stops", "<u4"), ("leads", "<u2"), ("often", "?")]
    names = [c for c, _ in columns]

    def packed_rows(part: np.ndarray, rows: list[np.ndarray], settled: bool) -> Iterator[pa.RecordBatch]:
        for p in np.unique(part):
            mine = part == p
            packs = (pa.array([r[mine].astype(t).tobytes()]) for r, (_, t) in zip(rows, columns, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array([p], pa.int32()), pa.array([settled]), *packs], ["part", "settled", *names])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1 << 20):
            owner, anchor, start, stop, lead = anchors(utf8(batch))
            keys = np.asarray(batch.column("key"))[owner]
            _, first, which, counts = np.unique(anchor, return_index=True, return_inverse=True, return_counts=True)
            often = counts[which] > OFTEN_IN_CHUNK
            # Of an anchor that is frequent here, one place tells the other chunks so.
            sent = ~often
            sent[first] = True
            part = (mixed(anchor.view(np.uint64), 7) % np.uint64(parts)).astype(np.int64)
            yield from packed_rows(part[sent], [r[sent] for r in (keys, anchor, start, stop, lead, often)], False)
            if often.any():
                own, low, high = owner[often], start[often], stop[often]
                begins = np.append(True, (own[1:] != own[:-1]) | (low[1:] != high[:-1] + 1))
                begin, end = np.flatnonzero(begins), np.flatnonzero(np.append(begins[1:], True))
                ranges, none = keys[often][begin], np.zeros(len(begin), np.int64)
                yield from packed_rows(part_of(ranges, parts), [ranges, none, low[begin], high[end], none, none == 0], True)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[list[np.ndarray]]] = [[[] for _ in columns] for _ in range(2)]
        for batch in batches:
            for i, settled in enumerate(batch.column("settled").to_pylist()):
                for into, (name, kind) in zip(held[settled], columns, strict=True):
                    into.append(np.frombuffer(batch.column(name)[i].as_buffer(), kind))
        for settled in range(2):
            if not held[settled][0]:
                continue
            rows = [np.concatenate(h) for h in held[settled]]
            if not settled:
                _, which, counts = np.unique(rows[1], return_inverse=True, return_counts=True)
                often = (np.bincount(which, rows[5]) > 0) | (counts > OFTEN)
                again = (counts > 1)[which]
                rows = [r[again] for r in (*rows[:5], often[which])]
            yield pa.RecordBatch.from_arrays([pa.array(r.astype(t)) for r, t in zip(rows, ("i8", "i8", "i4", "i4", "i4", "?"), strict=True)], ["key", "anchor", "start", "stop", "lead", "often"])

    sent = docs.mapInArrow(pack, "part int, settled boolean, " + ", ".join(f"{c} binary" for c in names)).repartitionById(parts, F.col("part"))
    found = sent.mapInArrow(match, "key long, anchor long, start int, stop int, lead int, often boolean")
    return found.groupBy("key").agg(F.collect_list(F.struct("anchor", "start", "stop", "lead", "often")).alias("segments"))


def frequent_windows(docs: DataFrame, segments: DataFrame, parts: int) -> DataFrame:
    """(key, hashes) of the windows of frequent anchors that occur again."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1 << 20):
            texts, ranges = utf8(batch), batch.column("segments")
            sizes = np.fromiter(map(len, texts), np.int64, len(texts))
            offsets = np.cumsum(sizes) - sizes
            owner, flat = np.repeat(np.arange(len(texts)), np.asarray(ranges.value_lengths())), ranges.flatten()
            edges = np.zeros(sizes.sum() + 2, np.int64)
            np.add.at(edges, offsets[owner] + np.asarray(flat.field("start")), 1)
            np.add.at(edges, offsets[owner] + np.asarray(flat.field("stop")) + 1, -1)
            start = np.flatnonzero(np.cumsum(edges) > 0)
            windows = rolling(np.frombuffer(b"".join(texts), np.uint8), LENGTH)[start]
            keys = np.asarray(batch.column("key"))[np.searchsorted(offsets + sizes, start, side="right")]
            _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
            hashes, keys, again, groups = distinct(windows, keys, counts[which] > 1)
            sent = np.zeros(len(keys), bool)
            sent[groups] = True
            yield packed((mixed(hashes[sent], 3) % np.uint64(parts)).astype(np.int64), keys[sent], hashes[sent])
            if again.any():
                yield packed(part_of(keys[again], parts), keys[again], hashes[again], settled=True)

    def choose(keys: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        _, which, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        return keys[counts[which] > 1], hashes[counts[which] > 1]

    often = segments.select("key", F.filter("segments", lambda s: s["often"]).alias("segments")).filter("size(segments) > 0")
    return compared(docs.join(often, "key").mapInArrow(pack, PACKED), parts, "<u8", choose)


def surroundings(docs: DataFrame, segments: DataFrame) -> DataFrame:
    """A row for each place of a repeated anchor; a task sends equal texts around it once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[tuple[int, bytes]] = set()
        for batch in slices(batches, 1 << 20):
            rows = []
            for key, text, own in zip(*(batch.column(c).to_pylist() for c in ("key", "text", "segments")), strict=True):
                data = text.encode("utf-8", "surrogatepass")
                for s in own:
                    if s["often"]:
                        continue
                    around = data[s["start"] : s["stop"] + LENGTH]
                    name = blake2b(around, digest_size=16).digest()
                    new = (s["anchor"], name) not in sent
                    sent.add((s["anchor"], name))
                    rows.append((s["anchor"], name, key, s["start"], s["lead"], around if new else None))
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.binary(), pa.int64(), pa.int32(), pa.int32(), pa.binary()))], ["anchor", "name", "key", "start", "lead", "around"])

    return docs.join(segments, "key").mapInArrow(run, "anchor long, name binary, key long, start int, lead int, around binary")


def repeated_spans(places: DataFrame) -> DataFrame:
    """Byte spans (key, start, stop) covered by repeated windows."""

    def compare(rows: list[tuple]) -> Iterator[tuple[int, int, int]]:
        groups: dict[bytes, list[tuple]] = {}
        for row in rows:
            groups.setdefault(row[1], []).append(row)
        around = [next(r[5] for r in own if r[5] is not None) for own in groups.values()]
        found = repeated_starts(around, [own[0][4] for own in groups.values()]) if len(groups) > 1 else [[]]
        for own, text, ranges in zip(groups.values(), around, found, strict=True):
            if len(own) > 1:
                ranges = [(0, len(text) - LENGTH)]
            for low, high in joined(ranges):
                yield from ((r[2], r[3] + low, r[3] + high + LENGTH) for r in own)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []

        def spans(last: bool) -> pa.RecordBatch:
            nonlocal waiting
            done, group = [], []
            for row in waiting:
                if group and group[0][0] != row[0]:
                    done += compare(group)
                    group = []
                group.append(row)
            if last and group:
                done += compare(group)
                group = []
            waiting = group
            return pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], pa.int64()) for i in range(3)], ["key", "start", "stop"])

        for batch in batches:
            waiting += zip(*(c.to_pylist() for c in batch.columns), strict=True)
            yield spans(False)
        yield spans(True)

    return places.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, "key long, start long, stop long")


def joined(spans: list[tuple[int, int]], gap: int = 1) -> list[tuple[int, int]]:
    """Sorted spans without overlap; those up to ``gap`` apart become one."""
    out: list[tuple[int, int]] = []
    for low, high in sorted(spans):
        if out and low <= out[-1][1] + gap:
            out[-1] = (out[-1][0], max(out[-1][1], high))
        else:
            out.append((low, high))
    return out


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_bytes, n_removed, n_spans, kept) of every document, in UTF-8 bytes.

    Removed is every byte in a string of ``LENGTH`` bytes that also starts
    elsewhere, in the same text or another, as the texts were given. ``kept`` is
    the rest as bytes; a character may be cut. Null reads as empty, and shorter
    texts stay whole. Keys are whole numbers and must be unique.
    """
    docs = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(2 * size / (LENGTH - GRAM) / ROWS_PER_PART))
    segments = keep(repeated_anchors(docs, parts), "repeats-anchors")
    windows = keep(frequent_windows(docs, segments, parts), "repeats-windows")
    spans = repeated_spans(surroundings(docs, segments)).distinct().groupBy("key").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for data, spans, windows in zip(utf8(batch), batch.column("spans").to_pylist(), batch.column("windows").to_pylist(), strict=True):
                found = [(s["start"], s["stop"]) for s in spans or []]
                if windows:
                    again = np.isin(rolling(np.frombuffer(data, np.uint8), LENGTH), np.frombuffer(windows, "<u8"))
                    edges = np.flatnonzero(np.diff(np.concatenate([[0], again, [0]])))
                    found += zip(edges[::2].tolist(), (edges[1::2] - 1 + LENGTH).tolist(), strict=True)
                cut = joined(found, 0)
                edges = [0, *(x for span in cut for x in span), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                rows.append((len(data), len(data) - len(kept), len(cut), kept))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("key"), *(pa.array([r[i] for r in rows], t) for i, t in enumerate(kinds))], [key, "n_bytes", "n_removed", "n_spans", "kept"])

    cuts = keep(spans.join(windows.withColumnRenamed("hashes", "windows"), "key", "full"), "repeats-spans")
    whole = docs.join(cuts, "key", "left")
    return whole.mapInArrow(run, f"`{key}` long, n_bytes long, n_removed long, n_spans long, kept binary")
