"""Byte-pair encoding and decoding of texts by speculation and verification.

A greedy longest match over the vocabulary proposes each word's tokens. The
proposal is the true encoding exactly when no merge would have crossed the
border between any two neighbouring tokens, which a vectorised check replays
for all distinct pairs at once. Only words with a failing pair are merged step
by step. Words are remembered by their text, so frequent words cost a lookup.
"""

from __future__ import annotations

import heapq
import json
from functools import lru_cache

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import gather, map_rows

#: How a byte-level vocabulary's texts are split into words before merging.
WORDS = r" ?\p{L}++|'(?:s|t|re|ve|m|ll|d)| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+"
#: Distinct words a worker remembers before it starts afresh; bounds memory only.
REMEMBERED_WORDS = 150_000
SHORT_WORD = 48
NEVER = np.int64(1 << 40)


def _byte_of_char() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others
    as the characters from U+0100 on, in byte order."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class _WordIndex(dict):
    """Numbers words in order of appearance and lists those not yet encoded."""

    def __init__(self) -> None:
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = at = len(self)
        self.new.append(word)
        return at


class BytePairCodec:
    """Encoder and decoder for a byte-level BPE vocabulary in tokenizer JSON form."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab, byte_of = spec["model"]["vocab"], _byte_of_char()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max([*vocab.values(), *self.special.values()]) + 1
        self.pieces = [b""] * size
        for token, i in vocab.items():
            self.pieces[i] = bytes(map(byte_of.__getitem__, token))
        for token, i in self.special.items():
            self.pieces[i] = token.encode()
        self.piece_len = np.fromiter(map(len, self.pieces), np.int64, size)
        self.piece_at = np.cumsum(self.piece_len) - self.piece_len
        self.piece_bytes = np.frombuffer(b"".join(self.pieces), np.uint8)
        self.single = np.array([vocab[c] for c, _ in sorted(byte_of.items(), key=lambda x: x[1])])
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.left, self.right = np.full(size, -1), np.full(size, -1)
        self.born = np.full(size, -1)
        self.merge = {}
        for rank, (a, b) in enumerate(merges):
            x, y, made = vocab[a], vocab[b], vocab[a + b]
            self.merge.setdefault((x, y), (rank, made))
            if self.born[made] < 0:
                self.left[made], self.right[made], self.born[made] = x, y, rank
        self.made = np.array([vocab[a + b] for a, b in merges])
        keys = np.array([x << 32 | y for x, y in self.merge], np.int64)
        ranks = np.array([r for r, _ in self.merge.values()], np.int64)
        order = np.argsort(keys)
        self.pair_key, self.pair_rank = keys[order], ranks[order]
        self._build_trie(vocab)
        special = "|".join(regex.escape(s) for s in sorted(self.special, key=len, reverse=True))
        self.find_special = regex.compile(f"({special})") if special else None
        self.words = regex.compile(WORDS)
        self._forget()

    def _build_trie(self, vocab: dict[str, int]) -> None:
        """Transitions over the tokens that merging can really produce, sorted by node and byte."""
        made = np.flatnonzero(self.born >= 0)
        own = self.born[made]
        sound = np.ones(len(self.pieces), bool)
        sound[made[~self.compatible(self.left[made], self.right[made], own, own - 1)]] = False
        children: list[dict[int, int]] = [{}]
        token = [-1]
        for i in vocab.values():
            if sound[i]:
                node = 0
                for byte in self.pieces[i]:
                    following = children[node].get(byte)
                    if following is None:
                        following = children[node][byte] = len(children)
                        children.append({})
                        token.append(-1)
                    node = following
                token[node] = i
        moves = np.array([(node << 8 | byte, to) for node, out in enumerate(children) for byte, to in out.items()])
        moves = moves[np.argsort(moves[:, 0])]
        self.step_key, self.step_to = moves[:, 0].copy(), moves[:, 1].copy()
        self.token = np.array(token)

    def _forget(self) -> None:
        self.index = _WordIndex()
        self.ids, self.starts, self.lengths = (np.zeros(0, np.int64) for _ in range(3))

    def rank_of(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        key = x << 32 | y
        at = np.minimum(np.searchsorted(self.pair_key, key), len(self.pair_key) - 1)
        return np.where(self.pair_key[at] == key, self.pair_rank[at], NEVER)

    def compatible(self, x: np.ndarray, y: np.ndarray, x_until=NEVER, y_until=NEVER) -> np.ndarray:
        """Whether each token pair stays apart when its bytes are merged together.

        Goes back through both tokens' merges, latest first. A merge across the
        border wins if its rank is below that of the merge which used up the
        left part, and not above that of the one which used up the right part
        (of equal merges the leftmost comes first).
        """
        good = np.ones(len(x), bool)
        live = np.arange(len(x))
        x, y = x.copy(), y.copy()
        x_until, y_until = np.broadcast_to(x_until, x.shape).copy(), np.broadcast_to(y_until, y.shape).copy()
        while len(live):
            rank = self.rank_of(x, y)
            crossed = (rank < x_until) & (rank <= y_until)
            good[live[crossed]] = False
            bx, by = self.born[x], self.born[y]
            go = ~crossed & ((bx >= 0) | (by >= 0))
            live, x, y, x_until, y_until, bx, by = (a[go] for a in (live, x, y, x_until, y_until, bx, by))
            undo_left = bx > by
            x_until = np.where(undo_left, bx, x_until)
            y_until = np.where(undo_left, y_until, by)
            x, y = np.where(undo_left, self.right[x], x), np.where(undo_left, y, self.left[y])
        return good

    def merge_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token counts and tokens of words, merged exactly.

        Short words take their lowest-ranked merge together, one per round. Long
        ones would make every round long, so each is merged on its own.
        """
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        short = sizes <= SHORT_WORD
        tokens = [np.zeros(0, np.int64)] * 2
        counts = np.zeros(len(words), np.int64)
        order = [np.flatnonzero(short), np.flatnonzero(~short)]
        if len(order[0]):
            text = np.frombuffer(b"".join(words[w] for w in order[0]), np.uint8)
            tokens[0], at = self._merge_in_rounds(self.single[text], np.repeat(order[0], sizes[order[0]]))
            counts += np.bincount(at, minlength=len(words))
        if len(order[1]):
            each = [self.merge_long(words[w]) for w in order[1]]
            counts[order[1]] = list(map(len, each))
            tokens[1] = np.array([i for ids in each for i in ids], np.int64)
        flat, order = np.concatenate(tokens), np.concatenate(order)
        starts = np.zeros(len(words), np.int64)
        starts[order] = np.cumsum(counts[order]) - counts[order]
        return counts, gather(flat, starts, counts)

    def _merge_in_rounds(self, token: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        def ranks(i: np.ndarray) -> np.ndarray:
            j = np.minimum(i + 1, len(token) - 1)
            return np.where((word[i] == word[j]) & (i < j), self.rank_of(token[i], token[j]), NEVER)

        rank, done = ranks(np.arange(len(token))), []
        while len(token):
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            sizes = np.diff(np.append(first, len(word)))
            least = np.repeat(np.minimum.reduceat(rank, first), sizes)
            over = least == NEVER
            done.append((token[over], word[over]))
            at = np.flatnonzero((rank == least) & ~over)
            at = at[np.append(True, word[at[1:]] != word[at[:-1]])] if len(at) else at
            token[at] = self.made[rank[at]]
            keep = ~over
            keep[at + 1] = False
            moved = np.cumsum(keep) - 1
            token, word, rank = token[keep], word[keep], rank[keep]
            at = moved[at]
            rank[at] = ranks(at)
            rank[at[at > 0] - 1] = ranks(at[at > 0] - 1)
        tokens, words = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(words, kind="stable")
        return tokens[order], words[order]

    def merge_long(self, word: bytes) -> list[int]:
        """The word's tokens by merging the lowest-ranked neighbours until none is left."""
        ids = [int(self.single[b]) for b in word]
        after, before = [*range(1, len(ids)), -1], [*range(-1, len(ids) - 1)]
        queue = [(*m, i) for i in range(len(ids) - 1) if (m := self.merge.get((ids[i], ids[i + 1])))]
        queue = [(rank, i, made, ids[i], ids[i + 1]) for rank, made, i in queue]
        heapq.heapify(queue)
        while queue:
            _, i, made, x, y = heapq.heappop(queue)
            j = after[i]
            if ids[i] != x or j < 0 or ids[j] != y:
                continue
            ids[i], ids[j], after[i] = made, -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
                if m := self.merge.get((made, ids[after[i]])):
                    heapq.heappush(queue, (m[0], i, m[1], made, ids[after[i]]))
            if (k := before[i]) >= 0 and (m := self.merge.get((ids[k], made))):
                heapq.heappush(queue, (m[0], k, m[1], ids[k], made))
        return [i for i in ids if i >= 0]

    def propose(self, text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Greedy longest matches of many words in lockstep: word numbers and tokens."""
        word, at, until = np.arange(len(starts)), starts.copy(), ends
        words, tokens = [], []
        while len(word):
            node = np.zeros(len(word), np.int64)
            best, length = np.zeros(len(word), np.int64), np.zeros(len(word), np.int64)
            live, depth = np.arange(len(word)), 0
            while len(live):
                key = node << 8 | text[at[live] + depth]
                step = np.minimum(np.searchsorted(self.step_key, key), len(self.step_key) - 1)
                node = np.where(self.step_key[step] == key, self.step_to[step], 0)
                depth += 1
                live, node = live[node > 0], node[node > 0]
                found = self.token[node]
                hit = found >= 0
                best[live[hit]], length[live[hit]] = found[hit], depth
                more = at[live] + depth < until[live]
                live, node = live[more], node[more]
            words.append(word)
            tokens.append(best)
            at = at + length
            rest = at < until
            word, at, until = word[rest], at[rest], until[rest]
        if not words:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        words, tokens = np.concatenate(words), np.concatenate(tokens)
        order = np.argsort(words, kind="stable")
        return words[order], tokens[order]

    def _learn_new_words(self) -> None:
        """Encode the words listed in the index and append their tokens."""
        raw = [w.encode("utf-8", "surrogatepass") for w in self.index.new]
        self.index.new = []
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        ends = np.cumsum(sizes)
        word, token = self.propose(np.frombuffer(b"".join(raw), np.uint8), ends - sizes, ends)
        same = np.flatnonzero(word[1:] == word[:-1])
        pairs, which = np.unique(token[same] << 32 | token[same + 1], return_inverse=True)
        good = self.compatible(pairs >> 32, pairs & 0xFFFFFFFF)
        counts = np.bincount(word, minlength=len(raw))
        starts = np.cumsum(counts) - counts + len(self.ids)
        wrong = np.unique(word[same[~good[which]]])
        counts[wrong], redone = self.merge_words([raw[w] for w in wrong])
        starts[wrong] = len(self.ids) + len(token) + np.cumsum(counts[wrong]) - counts[wrong]
        self.ids = np.concatenate([self.ids, token, redone])
        self.starts, self.lengths = np.append(self.starts, starts), np.append(self.lengths, counts)

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of each text; a null text has none."""
        if len(self.index) > REMEMBERED_WORDS:
            self._forget()
        found = []
        for text in texts:
            # Odd parts of the split are the vocabulary's special tokens.
            parts = self.find_special.split(text or "") if self.find_special else [text or ""]
            found.append([self.special[p] if i % 2 else [*map(self.index.__getitem__, self.words.findall(p))] for i, p in enumerate(parts)])
        if self.index.new:
            self._learn_new_words()
        return [np.concatenate([np.array([p], np.int64) if isinstance(p, int) else self._tokens(p) for p in parts]) for parts in found]

    def _tokens(self, words: list[int]) -> np.ndarray:
        at = np.array(words, np.int64)
        return gather(self.ids, self.starts[at], self.lengths[at])

    def decode(self, ids: np.ndarray) -> str:
        return gather(self.piece_bytes, self.piece_at[ids], self.piece_len[ids]).tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(path: str) -> BytePairCodec:
    """One codec per worker process and vocabulary."""
    return BytePairCodec(path)


def encode_texts(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every text, as (key, n_tokens, ids).

    ``ids`` packs the ids as little-endian unsigned 32-bit integers.
    ``tokenizer`` is the path of a byte-level BPE tokenizer file that every
    worker can open. Null and empty texts have no tokens; repeated rows are
    each encoded; the order of rows is free.
    """

    def run(rows: dict[str, list]) -> dict[str, list]:
        ids = codec(tokenizer).encode(rows["text"])
        return {key: rows["key"], "n_tokens": [len(i) for i in ids], "ids": [i.astype("<u4").tobytes() for i in ids]}

    kind = docs.schema[key].dataType.simpleString()
    return map_rows(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), run, f"`{key}` {kind}, n_tokens long, ids binary")


def decode_ids(encoded: DataFrame, tokenizer: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """Texts of packed token ids, as (key, ids, text); null ids give an empty text."""

    def run(rows: dict[str, list]) -> dict[str, list]:
        texts = [codec(tokenizer).decode(np.frombuffer(i or b"", "<u4")) for i in rows["ids"]]
        return {key: rows["key"], "ids": rows["ids"], "text": texts}

    kind = encoded.schema[key].dataType.simpleString()
    return map_rows(encoded.select(F.col(key).alias("key"), F.col(ids).alias("ids")), run, f"`{key}` {kind}, ids binary, text string")
