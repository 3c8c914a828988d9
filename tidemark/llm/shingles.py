"""Word shingles of many texts at once, as hashes.

Words are runs of anything but ASCII white space, with A-Z in small letters. A
shingle is ``width`` words in a row; a text with fewer words has one shingle,
all of them.
"""

from __future__ import annotations

import numpy as np

ODD = np.uint64(0x9E3779B97F4A7C15)
BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True


def mixed(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scrambles 64-bit numbers one to one."""
    x = x + np.uint64(salt * int(ODD) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: np.uint64, count: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64."""
    return np.multiply.accumulate(np.append(np.uint64(1), np.full(max(count - 1, 0), base, np.uint64)))


INVERSE = np.uint64(pow(int(ODD), -1, 1 << 64))


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The number of its text and a hash for every word, in order."""
    raw = [t.encode("utf-8", "surrogatepass").lower() for t in texts]
    sizes = np.fromiter(map(len, raw), np.int64, len(raw)) + 1
    data = np.frombuffer(b" ".join([*raw, b""]), np.uint8)
    word = ~SPACE[data]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], word, [False]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    # Sums of byte values times powers of an odd number; dividing by the power at
    # a word's start makes its hash independent of where it stands.
    total = np.cumsum(np.append(np.uint64(0), BYTE_VALUES[data] * powers(ODD, len(data))), dtype=np.uint64)
    hashes = (total[ends] - total[starts]) * powers(INVERSE, len(data) + 1)[starts]
    return np.searchsorted(np.cumsum(sizes), starts, side="right"), mixed(hashes)


HASH_BITS = 48
MOST_TEXTS = 1 << (64 - HASH_BITS)


def shingle_sets(texts: list[str], width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The number of its text and the 48-bit hash of every distinct shingle, in that order."""
    if len(texts) > MOST_TEXTS:
        halves = [shingle_sets(texts[:MOST_TEXTS], width), shingle_sets(texts[MOST_TEXTS:], width)]
        return np.concatenate([halves[0][0], halves[1][0] + MOST_TEXTS]), np.concatenate([halves[0][1], halves[1][1]])
    owner, words = word_hashes(texts)
    counts = np.bincount(owner, minlength=len(texts))
    first = np.cumsum(counts) - counts
    whole = np.flatnonzero(np.arange(len(words)) - first[owner] + np.minimum(counts, width)[owner] <= counts[owner])
    if not len(whole):
        return owner[:0], words[:0]
    hashes = np.zeros(len(whole), np.uint64)
    for i in range(width):
        hashes = mixed(hashes + words[np.minimum(whole + i, len(words) - 1)], i + 1)
    owner = owner[whole]
    for at in np.flatnonzero(counts[owner] < width):
        short = np.zeros(1, np.uint64)
        for i in range(counts[owner[at]]):
            short = mixed(short + words[whole[at] + i], i + 1)
        hashes[at] = short[0]
    return distinct_by_owner(owner, hashes >> np.uint64(64 - HASH_BITS))


def distinct_by_owner(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorts 48-bit hashes within their text and drops repeats, as one sort of 64-bit numbers."""
    both = np.sort(owner.astype(np.uint64) << np.uint64(HASH_BITS) | hashes)
    both = both[np.append(True, both[1:] != both[:-1])[: len(both)]]
    return (both >> np.uint64(HASH_BITS)).astype(np.int64), both & np.uint64((1 << HASH_BITS) - 1)
