"""What each of several corpus filters removes, in every order they can run in.

A filter that runs late looks harmless, because earlier ones already removed
what it would reject. The audit judges every document by every filter once,
counts documents by the combination of filters they fail, and derives from those
few counts what each filter removes at each place of each order. No document is
read again for another order.
"""

from __future__ import annotations

import json
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import keep

WHITE_SPACE = r"[\x20\x09-\x0D]+"
REPEATED = "E"
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def text_filters(text: str, words: str) -> dict[str, Column]:
    """When a document fails each of four filters; ``words`` holds its words.

    A: under 100 words. B: under 80% of its words are different. C: over 10% of
    its characters are capitals A-Z. D: it holds one of ``#$%&*|``.
    """
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * capitals > 10 * F.length(text),
        "D": F.col(text).rlike(r"[#$%&*|]"),
    }


def repeated_texts(docs: DataFrame) -> DataFrame:
    """The rows (key, text, hash, ...) whose exact text a row with a smaller key has too.

    Only texts whose hash occurs again are compared. The side compared with holds
    one row for each different text, so a text with very many copies costs one
    look-up a copy, and adaptive execution can split the copies among tasks.
    """
    again = keep(docs.groupBy("hash").agg(F.count(F.lit(1)).alias("copies")).filter("copies > 1").select("hash"), "repeated-hashes")
    shared = docs.join(again, "hash", "left_semi")
    first = shared.groupBy("hash", "text").agg(F.min("key").alias("first"))
    # Written first, the join reads it like any table, and the copies of one text can be split.
    first = keep(first.select(F.col("hash").alias("first_hash"), F.col("text").alias("first_text"), "first"), "repeated-texts")
    same = (F.col("hash") == F.col("first_hash")) & (F.col("text") == F.col("first_text")) & (F.col("first") < F.col("key"))
    return shared.join(first, same, "left_semi")


def failed_filters(docs: DataFrame) -> DataFrame:
    """(key, hash, part, rows, fails) of all documents; ``fails`` has one bit for each filter, A the lowest.

    ``docs`` has key, part and text. Equal rows are counted in ``rows``.
    """
    docs = docs.withColumn("hash", F.xxhash64("text"))
    # No word is lost or won by trimming: an empty text is one empty word, which fails A alone, as no word does.
    words = docs.withColumn("words", F.split(F.btrim("text", F.lit(" \t\n\x0b\f\r")), WHITE_SPACE))
    bits = [F.when(fails, F.lit(1 << i)).otherwise(0) for i, fails in enumerate(text_filters("text", "words").values())]
    judged = words.select("key", "hash", "part", F.lit(1).alias("rows"), sum(bits[1:], bits[0]).alias("fails"))
    repeated = repeated_texts(docs).select("key", "hash", "part", F.lit(0).alias("rows"), F.lit(1 << len(bits)).alias("fails"))
    return judged.union(repeated).groupBy("key", "hash", "part").agg(F.sum("rows").alias("rows"), F.bit_or("fails").alias("fails"))


def all_orders(filters: str) -> Column:
    """A row for each step of each order of the filters: its filter's bit and those of the filters before it."""
    steps = []
    for order in permutations(filters):
        before = 0
        for step, name in enumerate(order, 1):
            bit = 1 << filters.index(name)
            steps.append({"filter_order": "".join(order), "step": step, "own": bit, "before": before})
            before |= bit
    return F.inline(F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order:string,step:int,own:int,before:int>>"))


def audit_filters(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """What five filters remove from each part of a corpus, in all 120 orders.

    The filters are those of ``text_filters`` and E: the text is exactly that of a
    document with a smaller key, wherever that one is. ``labels`` says by ``key``
    which documents have ``quality`` 1 or are ``toxic`` 1.

    One row for each part, order and step, with numbers of documents: ``kept``
    after the step, ``removed`` by it, ``redundant`` (its filter would remove them,
    an earlier one did), ``unique_fails`` (fail this filter alone), ``good_lost`` and
    ``toxic_lost`` among the removed, and ``shapley``, what the filter removes
    summed over all orders.

    A null text reads as empty and a null part as ''. A document without a key is
    never a repeated text or labelled. Repeated rows count as often as they occur;
    repeated labels count if any of them is 1. An empty table has no parts.
    """
    named = docs.select(F.col(key).alias("key"), F.coalesce(F.col(part), F.lit("")).alias("part"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    known = labels.groupBy(F.col(key).alias("key")).agg(*[F.max(F.when(F.col(c) == 1, 1)).alias(c) for c in ("quality", "toxic")])
    judged = failed_filters(named).join(known, "key", "left")
    sums = {"n": F.sum("rows"), **{c: F.sum(F.col("rows") * F.coalesce(F.col(c), F.lit(0))) for c in ("quality", "toxic")}}
    combined = judged.groupBy("part", "fails").agg(*[total.alias(c) for c, total in sums.items()])

    filters = "ABCD" + REPEATED
    own, before = F.col("fails").bitwiseAND(F.col("own")) != 0, F.col("fails").bitwiseAND(F.col("before")) != 0
    removed = own & ~before
    measured = {
        "kept": (~own & ~before, F.col("n")),
        "removed": (removed, F.col("n")),
        "redundant": (own & before, F.col("n")),
        "unique_fails": (F.col("fails") == F.col("own"), F.col("n")),
        "good_lost": (removed, F.col("quality")),
        "toxic_lost": (removed, F.col("toxic")),
        # Of a document's failed filters each comes first in the same number of orders.
        "shapley": (own, F.col("n") * (F.lit(factorial(len(filters))) / F.bit_count("fails")).cast("long")),
    }
    steps = combined.select("*", all_orders(filters))
    return steps.groupBy("part", "filter_order", "step").agg(*[F.sum(F.when(when, value).otherwise(0)).cast("long").alias(c) for c, (when, value) in measured.items()])
