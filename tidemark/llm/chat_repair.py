"""Cheapest repair of conversations whose turns are missing, repeated or out of order.

A repaired conversation is empty, or has an optional system turn and then pairs of a
user and an assistant turn. Which edits lead there is found by interval parsing
with a weighted grammar. Its symbols are pairs of states, "this span leads from p
to q", and its rules are binary: p to q is p to r and r to q. Each span of turns keeps
its cheapest edits for every symbol, turns may be inserted anywhere, and spans are
combined bottom-up, always two neighbours of one length. Any way to halve a span
gives the same cheapest edits, so one is enough, and a conversation of n turns
takes n combinations.

For the same reason a very long conversation need not be parsed in one task: its
turns are dealt in spans of ``SPAN`` turn numbers, and only what these spans need to
be combined comes together.
"""

from __future__ import annotations

from functools import lru_cache
from hashlib import sha256

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.batches import keep, map_rows

SPAN = 1000
WHITE_SPACE = " \t\n\x0b\f\r"
RETYPE, DELETE, INSERT, CUT_SHORT = 2, 3, 2, 1
ROLES = {"u": "user", "a": "assistant"}
# States by the last turn: none yet, system, user, assistant. What a turn of each role leads to.
START, SYSTEM, USER, ASSISTANT = range(4)
STEPS = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
COMPLETE = (START, ASSISTANT)

# For (from, to) the cost, the edits' initials and the initials of the roles they leave ("-" for none).
Cells = dict[tuple[int, int], tuple[int, str, str]]


def cheapest(cells: list[tuple[tuple[int, int], tuple[int, str, str]]]) -> Cells:
    """Of several edits for a symbol the cheapest, and of those the first in ASCII order."""
    best: Cells = {}
    for symbol, edits in cells:
        if symbol not in best or edits < best[symbol]:
            best[symbol] = edits
    return best


def combined(left: Cells, right: Cells) -> Cells:
    """The cells of two neighbouring spans taken together."""
    return cheapest([((p, q), (a[0] + b[0], a[1] + b[1], a[2] + b[2])) for (p, r), a in left.items() for (s, q), b in right.items() if r == s])


def with_role(role: str, cost: int, edit: str) -> list[tuple[tuple[int, int], tuple[int, str, str]]]:
    return [((p, q), (cost, edit, role)) for p, q in STEPS.get(role, {}).items()]


def insertions() -> Cells:
    """Cells of an empty span: what inserted turns alone lead to."""
    nothing = [((p, p), (0, "", "")) for p in range(4)]
    one = cheapest(nothing + [cell for role in ROLES for cell in with_role(role, INSERT, "I")])
    found = one
    while (more := combined(found, one)) != found:
        found = more
    return found


INSERTED = insertions()


@lru_cache(maxsize=100)
def turn_cells(code: str) -> Cells:
    """Cells of one turn and what may be inserted before it.

    The code is "-" for a turn that must go, else its role's initial, as a capital
    if the text is cut short.
    """
    edits = [((p, p), (DELETE, "D", "-")) for p in range(4)]
    if code != "-":
        extra = CUT_SHORT if code.isupper() else 0
        edits += with_role(code.lower(), extra, "K")
        edits += [cell for role in ROLES for cell in with_role(role, RETYPE + extra, "R")]
    return combined(INSERTED, cheapest(edits))


def whole_span(spans: list[Cells]) -> Cells:
    """Combine neighbouring spans by two until one is left."""
    while len(spans) > 1:
        spans = [combined(*spans[i : i + 2]) if i + 1 < len(spans) else spans[i] for i in range(0, len(spans), 2)]
    return spans[0]


@lru_cache(maxsize=10_000)
def span_cells(codes: str) -> Cells:
    return whole_span([turn_cells(c) for c in codes])


def digest(role: str, text: str) -> bytes:
    return sha256(f"{len(role)}:{role}{text}".encode()).digest()


def read_span(turns: list[dict], earlier: list[bytes]) -> dict:
    """Faults of the turns of one span and its cells; ``earlier`` has digests of turns before it."""
    seen, codes, faults = set(earlier), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for turn in turns:
        name, end = digest(turn["role"], turn["text"]), turn["text"].rstrip(WHITE_SPACE)[-1:]
        fault = "blank" if not end else "duplicate" if name in seen else "truncated" if end not in ".!?" else None
        seen.add(name)
        if fault:
            faults[fault] += 1
        code = turn["role"][:1] if turn["role"][:1] in STEPS else "x"
        codes.append("-" if fault in ("blank", "duplicate") else code.upper() if fault else code)
    initials = [t["role"][:1] for t in turns]
    numbers = {t["turn"] for t in turns} - {None}
    cells = [{"p": p, "q": q, "cost": c, "audit": a, "roles": r} for (p, q), (c, a, r) in span_cells("".join(codes)).items()]
    found = {"size": len(turns), "numbers": len(numbers), "low": min(numbers, default=None), "high": max(numbers, default=None)}
    return faults | found | {"illegal": illegal_pairs(initials), "first": initials[0], "last": initials[-1], "cells": cells}


def illegal_pairs(initials: list[str]) -> int:
    return sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))


SPAN_TYPE = (
    "blank:long,duplicate:long,truncated:long,size:long,numbers:long,low:long,high:long,illegal:long,first:string,last:string,"
    "cells:array<struct<p:int,q:int,cost:long,audit:string,roles:string>>"
)
REPORT = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def read_conversation(spans: list[dict]) -> dict:
    """The report on a conversation from its spans in order, and the edits of each span."""
    cells = whole_span([{(c["p"], c["q"]): (c["cost"], c["audit"], c["roles"]) for c in s["cells"]} for s in spans])
    cost, audit, roles = min(edits for (p, q), edits in combined(cells, INSERTED).items() if p == START and q in COMPLETE)
    lows, highs = ([s[c] for s in spans if s[c] is not None] for c in ("low", "high"))
    out = {c: sum(s[c] for s in spans) for c in ("blank", "duplicate", "truncated", "illegal")}
    out["illegal"] += sum(illegal_pairs([a["last"], b["first"]]) for a, b in zip(spans, spans[1:], strict=False))
    out["gaps"] = max(highs) - min(lows) + 1 - sum(s["numbers"] for s in spans) if lows else 0
    edits, at = [], 0
    for i, span in enumerate(spans):
        end, left = at, span["size"]
        while left or (i == len(spans) - 1 and end < len(audit)):
            left -= audit[end] != "I"
            end += 1
        edits.append({"span": span["span"], "audit": audit[at:end], "roles": roles[at:end]})
        at = end
    return out | {"cost": cost, "audit": audit, "edits": edits}


def edited(turns: list[dict], audit: str, roles: str) -> list[dict]:
    """The turns that a span's edits leave."""
    rest, out = iter(turns), []
    for edit, role in zip(audit, roles, strict=True):
        turn = {"role": ROLES[role], "text": ""} if edit == "I" else next(rest)
        if edit != "D":
            out.append({"role": ROLES[role] if edit == "R" else turn["role"], "text": turn["text"]})
    return out


def repair_conversations(turns: DataFrame, key: str = "conv_id") -> tuple[DataFrame, DataFrame]:
    """A report on every conversation, and the repaired turns.

    ``turns`` has ``key``, ``turn``, ``role`` and ``text``. Turns are taken by number,
    those without one first, equal numbers by role and text. A turn's first fault
    counts: ``blank``; ``duplicate`` (an earlier turn has its role and text); ``truncated``
    (does not end in one of ``.!?``). Edits are Keep, for nothing; Rerole to user or
    assistant, 2; Delete, 3, which blank and duplicate turns need; and Insert an
    empty turn, 2. A truncated turn that stays adds 1.

    The report has (key, gaps, blank, duplicate, truncated, illegal, cost, audit):
    missing turn numbers, faults, neighbours whose roles may not follow each other,
    and the cheapest edits' initials. The repaired turns are (key, span, turns), in
    order of ``span``; conversations of which nothing is left have none.

    Null roles and texts read as empty. Rows without a key are one conversation.
    Repeated rows are duplicates. Other columns are ignored.
    """
    none = -(1 << 63)
    number = F.col("turn").cast("long")
    rows = turns.select(
        F.col(key).alias("key"),
        F.coalesce(number - F.pmod(number, F.lit(SPAN)), F.lit(none)).alias("span"),
        F.struct(F.coalesce(number, F.lit(none)).alias("place"), *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")], number.alias("turn")).alias("row"),
    )
    # A turn may repeat one of an earlier span; only digests travel to find that out.
    role, text = F.col("row.role"), F.col("row.text")
    name = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    names = rows.select("key", "span", name.alias("name")).distinct()
    before = F.min("span").over(Window.partitionBy("key", "name")) < F.col("span")
    earlier = names.withColumn("before", before).filter("before").groupBy("key", "span").agg(F.collect_list("name").alias("earlier"))
    spans = rows.groupBy("key", "span").agg(F.sort_array(F.collect_list("row")).alias("turns"))

    def same(other: DataFrame, left: DataFrame):
        return left["key"].eqNullSafe(other["key"]) & (left["span"] == other["span"])

    spans = keep(spans.join(earlier, same(earlier, spans), "left").select(spans["key"], spans["span"], "turns", "earlier"), "chat-spans")
    kind = spans.schema["key"].dataType.simpleString()

    def read(batch: dict[str, list]) -> dict[str, list]:
        found = [read_span(t, e or []) for t, e in zip(batch["turns"], batch["earlier"], strict=True)]
        return {"key": batch["key"], "found": [{"span": s} | f for s, f in zip(batch["span"], found, strict=True)]}

    def report(batch: dict[str, list]) -> dict[str, list]:
        found = [read_conversation(s) for s in batch["spans"]]
        return {"key": batch["key"]} | {c: [f[c] for f in found] for c in (*REPORT, "audit", "edits")}

    def edit(batch: dict[str, list]) -> dict[str, list]:
        return {"key": batch["key"], "span": batch["span"], "turns": [edited(*row) for row in zip(batch["turns"], batch["audit"], batch["roles"], strict=True)]}

    parsed = map_rows(spans, read, f"key {kind}, found struct<span:long,{SPAN_TYPE}>")
    whole = parsed.groupBy("key").agg(F.sort_array(F.collect_list("found")).alias("spans"))
    columns = ", ".join(f"{c} long" for c in REPORT)
    reports = keep(map_rows(whole, report, f"key {kind}, {columns}, audit string, edits array<struct<span:long,audit:string,roles:string>>"), "chat-reports")
    edits = reports.select("key", F.inline("edits"))
    joined = spans.join(edits, same(edits, spans)).select(spans["key"], spans["span"], "turns", "audit", "roles")
    repaired = map_rows(joined, edit, f"key {kind}, span long, turns array<struct<role:string,text:string>>").filter("size(turns) > 0")
    return reports.select(F.col("key").alias(key), *REPORT, "audit"), repaired.withColumnRenamed("key", key)
