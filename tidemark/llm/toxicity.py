"""Toxicity scores from a learned lexicon that also matches misspelled terms.

Terms are word beginnings, and short words, that labelled toxic documents use far more often
than others. A Levenshtein automaton runs over the trie of terms, so a word
matches a term it starts with, or one that it equals but for one edit. Every
match counts by its term's weight and by its context: less inside quotation
marks or after words of reporting, more near other matches. A logistic model
turns a document's matches into a score.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import filter_text, keep, map_rows

SAMPLE_ROWS = 10_000
LEAST_EVIDENCE = 20.0
LEAST_WEIGHT = 1.6
SHORTEST_START, LONGEST_START = 4, 12
# Ends the terms that are whole words, not beginnings.
END = " "
SHORTEST_FUZZY = 5
THRESHOLD = 0.3
WORD = re.compile(r"[^\W\d_]+")
REPORTING = {"said", "says", "called", "calls", "word", "words", "term", "quote", "quoted", "wrote", "writes", "means", "dit", "mot", "sagte", "wort", "dijo", "palabra"}
QUOTES = {'"': '"', "“": "”", "„": "“", "«": "»", "‘": "’"}
WINDOW = 8
QUOTED_SHARE, COMPANY_SHARE, MISSPELT_SHARE = 0.3, 0.1, 0.5
REMEMBERED_WORDS = 200_000

Match = tuple[str, float]


class FuzzyTrie:
    """The terms' trie, intersected with the automaton of at most one edit.

    A state is the set of (node, edits) that the word's letters so far can
    lead to. States are numbered and their transitions kept as they come up.
    """

    def __init__(self, terms: dict[str, float], fuzzy: Iterable[str]):
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, str] = {}
        self.weight, self.fuzzy = terms, frozenset(fuzzy)
        for term in terms:
            node = 0
            for c in term:
                if c not in self.children[node]:
                    self.children[node][c] = len(self.children)
                    self.children.append({})
                node = self.children[node][c]
            self.ends[node] = term
        self.restart()

    def restart(self) -> None:
        self.words: dict[str, Match | None] = {}
        self.sets: dict[frozenset, int] = {}
        self.states: list[frozenset] = []
        self.moves: list[dict[str, int]] = []
        self.begins: list[Match | None] = []
        self.equals: list[Match | None] = []
        self._number(frozenset())
        self.first = self._number(self._skips({(0, 0)}))

    def _skips(self, state: set[tuple[int, int]]) -> frozenset:
        """Adds the nodes reached by leaving out one letter of a term."""
        return frozenset(state | {(child, 1) for node, edits in state if not edits for child in self.children[node].values()})

    def _number(self, state: frozenset) -> int:
        if state not in self.sets:
            self.sets[state] = len(self.states)
            self.states.append(state)
            self.moves.append({})
            exact = [self.ends[n] for n, e in state if not e and n in self.ends]
            near = [t for n, e in state if e and (t := self.ends.get(n)) in self.fuzzy]
            self.begins.append(max(((t, self.weight[t]) for t in exact), key=lambda m: m[1], default=None))
            self.equals.append(max(((t, self.weight[t] * MISSPELT_SHARE) for t in near), key=lambda m: m[1], default=None))
        return self.sets[state]

    def _move(self, at: int, letter: str) -> int:
        after = set()
        for node, edits in self.states[at]:
            if letter in self.children[node]:
                after.add((self.children[node][letter], edits))
            if not edits:
                after.add((node, 1))
                after |= {(child, 1) for child in self.children[node].values()}
        self.moves[at][letter] = to = self._number(self._skips(after))
        return to

    def _read(self, word: str) -> tuple[int, Match | None]:
        """The state after the word, and the heaviest term that it begins with or, if short, equals."""
        at, best = self.first, None
        for letter in word:
            to = self.moves[at].get(letter)
            at = self._move(at, letter) if to is None else to
            if not at:
                break
            if (found := self.begins[at]) and (not best or found[1] > best[1]):
                best = found
        if at and not best:
            to = self.moves[at].get(END)
            best = self.begins[self._move(at, END) if to is None else to]
        return at, best

    def match(self, word: str) -> Match | None:
        """The heaviest term that the word begins with, else one within an edit of it."""
        at, best = self._read(word)
        return best or self.equals[at]

    def misspelt(self, word: str) -> set[str]:
        """All terms within an edit of a word that begins with none."""
        at, best = self._read(word)
        return set() if best else {t for n, e in self.states[at] if e and (t := self.ends.get(n)) in self.fuzzy}

    def matches(self, words: Iterable[str]) -> dict[str, Match]:
        if len(self.words) > REMEMBERED_WORDS:
            self.restart()
        out = {}
        for word in words:
            if word in self.words:
                found = self.words[word]
            else:
                found = self.words[word] = self.match(word)
            if found:
                out[word] = found
        return out


def context_shares(text: str, hits: dict[str, Match]) -> dict[str, float]:
    """For each matched word the largest share that one of its places gives it."""
    places = [m for m in WORD.finditer(text)]
    words = [m[0] for m in places]
    at = [i for i, w in enumerate(words) if w in hits]
    shares: dict[str, float] = {}
    for k, i in enumerate(at):
        before, after = text[max(0, places[i].start() - 40) : places[i].start()], text[places[i].end() : places[i].end() + 40]
        open_at = max(before.rfind(q) for q in QUOTES)
        quoted = open_at >= 0 and QUOTES[before[open_at]] not in before[open_at + 1 :] and QUOTES[before[open_at]] in after
        told = not REPORTING.isdisjoint(words[max(0, i - 3) : i])
        near = sum(1 for j in at[max(0, k - WINDOW) : k + WINDOW + 1] if j != i and abs(j - i) <= WINDOW and words[j] != words[i])
        share = QUOTED_SHARE if quoted or told else 1 + COMPANY_SHARE * near
        shares[words[i]] = max(shares.get(words[i], 0), share)
    return shares


def features(text: str, trie: FuzzyTrie) -> list[float]:
    """Weight of all distinct matches, their number, the heaviest, and weight by length."""
    text = text.lower()
    found = WORD.findall(text)
    hits = trie.matches(set(found))
    if not hits:
        return [0.0, 0.0, 0.0, 0.0]
    shares = context_shares(text, hits)
    weights = [hits[w][1] * shares[w] for w in hits]
    total = sum(weights)
    return [math.log1p(total), math.log1p(len(weights)), max(weights) / 5, total / math.log(20 + len(found))]


@dataclass(frozen=True)
class ToxicityModel:
    terms: dict[str, float]
    fuzzy: frozenset[str]
    coefficients: tuple[float, ...]  # the last one stands alone

    def score(self, found: list[list[float]]) -> np.ndarray:
        z = np.array(found, float).reshape(-1, 4) @ np.array(self.coefficients[:-1]) + self.coefficients[-1]
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> tuple[float, ...]:
    """Newton steps for a logistic model with a constant."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (y - p) - ridge * w
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), slope)
    return tuple(map(float, w))


def learn_terms(sample: DataFrame) -> dict[str, float]:
    """Terms that toxic documents of the sample use more often, with log-odds weights.

    Words of fewer than ``SHORTEST_START`` letters are terms as a whole, since many other
    words begin with them. Of longer words beginnings of up to ``LONGEST_START``
    letters are tried, and the word itself.
    """
    counts = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, other = counts.get(1, 0), counts.get(0, 0)
    if not toxic or not other:
        return {}
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))
    length = F.length("word")
    lengths = F.array_union(F.sequence(F.lit(SHORTEST_START), F.least(length, F.lit(LONGEST_START))), F.array(length))
    terms = F.when(length < SHORTEST_START, F.array(F.concat("word", F.lit(END)))).otherwise(F.transform(lengths, lambda n: F.left(F.col("word"), n)))
    starts = sample.select("key", "toxic", F.explode(words).alias("word")).select("key", "toxic", F.explode(terms).alias("term"))
    a, b = F.col("a"), F.col("b")
    expected = (a + b) * toxic / (toxic + other)
    evidence = 2 * (a * F.log(a / expected) + F.when(b > 0, b * F.log(b / (a + b - expected))).otherwise(0.0))
    found = (
        starts.distinct()
        .groupBy("term")
        .agg(F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b"))
        .filter(a > 0)
        .withColumn("weight", F.log((a + 0.5) / (toxic + 1)) - F.log((b + 0.5) / (other + 1)))
        .filter((evidence >= LEAST_EVIDENCE) & (F.col("weight") >= LEAST_WEIGHT))
        .select("term", "a", "weight")
    )
    found = keep(found, "toxicity-terms")
    # A term that nearly always continues in one way is known by its longer form alone.
    longer = found.groupBy(F.expr("left(term, length(term) - 1)").alias("term")).agg(F.max("a").alias("longer"))
    kept = found.join(longer, "term", "left").filter(F.coalesce(F.col("longer") < 0.95 * F.col("a"), F.lit(True)))
    return {r["term"]: r["weight"] for r in kept.orderBy("term").collect()}


def chance_matches(sample: DataFrame, terms: dict[str, float], fuzzy: frozenset[str]) -> set[str]:
    """Terms whose misspelt forms are mostly other words, as harmless documents have them too.

    Misspelt forms count by a share of their term's weight, so they must have
    that share of the least weight. One harmless document alone proves nothing.
    """

    def run(rows: dict[str, list]) -> dict[str, list]:
        trie = FuzzyTrie(terms, fuzzy)
        out: dict[str, list] = {"term": [], "toxic": []}
        for toxic, text in zip(rows["toxic"], rows["text"], strict=True):
            hits = trie.matches({*WORD.findall((text or "").lower())})
            near = {t for word, (term, _) in hits.items() if not word.startswith(term) for t in trie.misspelt(word)}
            out["term"] += near
            out["toxic"] += [toxic] * len(near)
        return out

    size = sample.agg(F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b")).first()
    found = map_rows(sample.select("toxic", "text"), run, "term string, toxic int").groupBy("term").agg(F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b"))
    weight = lambda r: math.log((r["a"] + 1) / (size["a"] + 1)) - math.log(r["b"] / (size["b"] + 1))
    return {r["term"] for r in found.filter("b > 1").collect() if weight(r) < LEAST_WEIGHT * MISSPELT_SHARE}


def learn_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, key: str = "doc_id", text: str = "text", toxic: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit lexicon and score to at most ``sample_rows`` labelled documents.

    The sample is the labelled rows with the smallest hashes of their key, so
    that reruns agree. ``learn_from`` is a condition on ``labels`` that says
    which rows may be used. Without labels of both kinds every score is the
    share of toxic ones, or 0.
    """
    usable = labels.filter(F.col(toxic).isin(0, 1) & F.col(key).isNotNull())
    usable = usable if learn_from is None else usable.filter(learn_from)
    chosen = usable.select(F.col(key).alias("key"), F.col(toxic).cast("int").alias("toxic")).orderBy(F.xxhash64("key"), "key", "toxic").limit(sample_rows)
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    # The sample's size is a parameter, so it may be sent to every executor.
    sample = keep(rows.join(F.broadcast(chosen), "key"), "toxicity-sample")
    terms = learn_terms(sample)
    fuzzy = frozenset(t for t in terms if len(t) >= SHORTEST_FUZZY)
    fuzzy -= chance_matches(sample, terms, fuzzy) if fuzzy else set()

    def run(rows: dict[str, list]) -> dict[str, list]:
        trie = FuzzyTrie(terms, fuzzy)
        return {"toxic": rows["toxic"], "x": [features(t or "", trie) for t in rows["text"]]}

    found = map_rows(sample.select("toxic", "text"), run, "toxic int, x array<double>").collect()
    if not found:
        return ToxicityModel({}, frozenset(), (0.0, 0.0, 0.0, 0.0, -30.0))
    return ToxicityModel(terms, fuzzy, fit_logistic(np.array([r["x"] for r in found], float), np.array([r["toxic"] for r in found], float)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text, as (key, toxicity) with values from 0 to 1; null reads as empty."""
    tries: list[FuzzyTrie] = []

    def run(rows: dict[str, list]) -> dict[str, list]:
        if not tries:
            tries.append(FuzzyTrie(model.terms, model.fuzzy))
        return {key: rows["key"], "toxicity": model.score([features(t or "", tries[0]) for t in rows["text"]])}

    kind = docs.schema[key].dataType.simpleString()
    return map_rows(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), run, f"`{key}` {kind}, toxicity double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""
    tries: list[FuzzyTrie] = []

    def run(texts: list[str]) -> np.ndarray:
        if not tries:
            tries.append(FuzzyTrie(model.terms, model.fuzzy))
        return model.score([features(t, tries[0]) for t in texts]) < threshold

    return filter_text(docs, text, run)
