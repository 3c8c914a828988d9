"""Personal data in texts: exact patterns, and a chain model for what they miss.

E-mail and IP addresses, payment cards and international phone numbers follow
fixed patterns. A linear-chain conditional random field over word shapes,
trained from a few labelled sentences, adds spans of the same kinds in other
notations, such as national phone numbers. In the model only words that hold
a digit or @ can belong to a span, so the field runs over the chains of such
words and all other words are outside by definition.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import map_rows, map_text
from tidemark.llm.chain_field import ChainField
from tidemark.llm.private_examples import EXAMPLES

KINDS = ["email", "ip", "card", "phone"]
MAIL_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
MAIL_HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
MARKS = re.compile(r"[0-9@]")
CORE = re.compile(r"(?<![(+])[(+]*[0-9A-Za-z](?:.*[0-9A-Za-z])?\)?", re.S)
RUNS = re.compile(r"([0-9]+)|([a-z]+)|([A-Z]+)|([^0-9a-zA-Z])\4*")
MARKED = re.compile(r"\{(\w+)\|([^}]*)\}")
N_FEATURES = 6
# More runs of letters, digits or equal marks than any word of the examples has.
MANY_RUNS = 64

Span = tuple[int, int, int]  # kind number, start, end


def digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(number: str) -> bool:
    odd, even = number[-1::-2], number[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, by kind and start; each kind is searched alone."""
    found: list[Span] = []
    at, over = text.find("@"), 0
    while at >= 0:
        start = at
        while start > over and text[start - 1] in MAIL_NAME:
            start -= 1
        if start < at and (host := MAIL_HOST.match(text, at + 1)):
            over = host.end()
            found.append((0, start, over))
        else:
            over = at + 1
        at = text.find("@", over)
    found += [(1, *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    found += [(2, *m.span()) for m in CARD.finditer(text) if len(m[0]) >= 16 and 16 <= len(d := digits(m[0])) <= 19 and passes_luhn(d)]
    found += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= len(digits(m[0])) <= 15]
    return found


def marked_words(text: str) -> list[tuple[int, int]]:
    """Start and end of each white-space separated word that holds a digit or @."""
    words, m = [], MARKS.search(text)
    while m:
        start, floor = m.start(), words[-1][1] if words else 0
        while start > floor and not text[start - 1].isspace():
            start -= 1
        end = m.end()
        while end < len(text) and not text[end].isspace():
            end += 1
        words.append((start, end))
        m = MARKS.search(text, end)
    return words


def shape_features(text: str, start: int, end: int, before: int, after: int) -> list[str]:
    """Word-shape features; ``before`` and ``after`` are the neighbouring marked words' borders.

    The shape of a word of ``MANY_RUNS`` runs equals no example's, so its first runs say all.
    """
    word = text[start:end]
    core = m[0] if (m := CORE.search(word)) else word
    kinds = [(m.lastindex, len(m[0]), m[4]) for m in islice(RUNS.finditer(core), MANY_RUNS)]
    exact = "".join(f"d{n}" if k == 1 else "a" if k == 2 else "A" if k == 3 else c for k, n, c in kinds)
    rough = "".join("d" if k == 1 else "a" if k in (2, 3) else c for k, n, c in kinds)
    left = text[max(before, start - 20) : start].split()
    right = text[end : min(after, end + 20)].split()
    cue = re.sub(r"\W", "", left[-1].lower()) if left else "#"
    return [f"e{exact}", f"r{rough}", f"n{min(len(digits(core)), 20)}", f"c{cue}", f"{rough}|{'w' if left else '#'}{'w' if right else '#'}", f"n{len(digits(core))}{rough}"]


def chains(text: str, words: list[tuple[int, int]]) -> list[int]:
    """Lengths of the runs of marked words with only white space between them."""
    lengths = []
    for i, (start, _) in enumerate(words):
        if i and not text[words[i - 1][1] : start].strip():
            lengths[-1] += 1
        else:
            lengths.append(1)
    return lengths


def describe(text: str, words: list[tuple[int, int]]) -> list[list[str]]:
    borders = [0, *(e for _, e in words)], [*(s for s, _ in words), len(text)]
    return [shape_features(text, s, e, borders[0][i], borders[1][i + 1]) for i, (s, e) in enumerate(words)]


class SpanModel:
    """Labels 0: outside; 2k+1: first word of a span of kind k; 2k+2: a further word."""

    def __init__(self, examples: tuple[str, ...]):
        rows, labels, lengths = [], [], []
        for example in examples:
            text, spans, over = "", [], 0
            for m in MARKED.finditer(example):
                text += example[over : m.start()]
                spans.append((KINDS.index(m[1]), len(text), len(text) + len(m[2])))
                text, over = text + m[2], m.end()
            text += example[over:]
            words = marked_words(text)
            rows += describe(text, words)
            lengths += chains(text, words)
            for s, e in words:
                inside = [(k, any(a <= x < s for x, _ in words)) for k, a, b in spans if s < b and e > a]
                labels.append(2 * inside[0][0] + 1 + inside[0][1] if inside else 0)
        self.index = {f: i + 1 for i, f in enumerate(sorted({f for row in rows for f in row}))}
        self.field = ChainField.train(self.ids(rows), np.array(labels), np.array(lengths), len(self.index) + 1, 2 * len(KINDS) + 1)

    def ids(self, rows: list[list[str]]) -> np.ndarray:
        return np.array([[self.index.get(f, 0) for f in row] for row in rows], np.int64).reshape(-1, N_FEATURES)

    def spans(self, texts: list[str]) -> list[list[Span]]:
        """Plausible spans of each text, all texts decoded in one batch."""
        words = [marked_words(t) for t in texts]
        rows = [row for t, w in zip(texts, words, strict=True) for row in describe(t, w)]
        lengths = [n for t, w in zip(texts, words, strict=True) for n in chains(t, w)]
        labels = self.field.decode(self.ids(rows), np.array(lengths, np.int64)).tolist()
        out, at = [], 0
        for text, own in zip(texts, words, strict=True):
            found: list[list[int]] = []
            last = 0
            for (s, e), label in zip(own, labels[at : at + len(own)], strict=True):
                kind = (label - 1) // 2
                if label and label % 2 == 0 and last in (label, label - 1) and not text[found[-1][2] : s].strip():
                    found[-1][2] = e
                elif label:
                    found.append([kind, s, e])
                last = label
            at += len(own)
            out.append([span for k, s, e in found if (span := trimmed(text, k, s, e))])
        return out


def trimmed(text: str, kind: int, start: int, end: int) -> Span | None:
    """The span without surrounding marks, if its content fits its kind."""
    m = CORE.search(text, start, end)
    if not m:
        return None
    number = digits(m[0])
    fits = [
        lambda: bool(re.fullmatch(r"[^@\s]+@[^@\s]+\.[^@\s]+", m[0])),
        lambda: bool(IP.fullmatch(m[0])) and all(int(p) <= 255 for p in m[0].split(".")),
        lambda: 15 <= len(number) <= 19 and passes_luhn(number),
        lambda: 8 <= len(number) <= 15 and not re.search("[A-Za-z@]", m[0]),
    ]
    return (kind, *m.span()) if fits[kind]() else None


@lru_cache(maxsize=2)
def span_model(examples: tuple[str, ...]) -> SpanModel:
    return SpanModel(examples)


def personal_spans(texts: list[str], examples: tuple[str, ...]) -> list[tuple[list[Span], list[Span]]]:
    """Pattern spans, and the model's spans that touch none of them, of each text."""
    out = []
    for text, guessed in zip(texts, span_model(examples).spans(texts), strict=True):
        fixed = pattern_spans(text)
        out.append((fixed, [g for g in guessed if not any(g[1] < e and g[2] > s for _, s, e in fixed)] if guessed else []))
    return out


def listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for k, s, e in sorted(spans))


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text", examples: list[str] = EXAMPLES) -> DataFrame:
    """Personal data of every text, as (key, n_email, n_ip, n_card, n_phone, fixed, spans).

    ``fixed`` lists the spans that follow a fixed pattern and ``spans`` adds the
    model's, both as ``kind:start:end`` in code points, by kind and start,
    comma-joined. The counts are of the fixed ones. Null and empty texts have
    none; repeated rows are each searched.
    """
    labelled = tuple(examples)

    def run(rows: dict[str, list]) -> dict[str, list]:
        found = personal_spans([t or "" for t in rows["text"]], labelled)
        counts = {f"n_{kind}": [sum(s[0] == k for s in fixed) for fixed, _ in found] for k, kind in enumerate(KINDS)}
        return {key: rows["key"]} | counts | {"fixed": [listed(a) for a, _ in found], "spans": [listed(a + b) for a, b in found]}

    kind = docs.schema[key].dataType.simpleString()
    counts = ", ".join(f"n_{k} long" for k in KINDS)
    return map_rows(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), run, f"`{key}` {kind}, {counts}, fixed string, spans string")


def redacted(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    out, over = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= over:
            out += [text[over:start], f"[{KINDS[kind].upper()}]"]
        over = max(over, end)
    return "".join([*out, text[over:]])


def redact_personal_data(docs: DataFrame, text: str = "text", examples: list[str] = EXAMPLES) -> DataFrame:
    """The same rows and columns with personal data replaced by its kind; null texts stay null."""
    labelled = tuple(examples)

    def run(texts: list[str]) -> list[str]:
        return [redacted(t, a + b) for t, (a, b) in zip(texts, personal_spans(texts, labelled), strict=True)]

    return map_text(docs, text, run)
