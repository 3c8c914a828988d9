"""Repair of conversations against trying all edits. All turns are made up."""

import random
import re
from itertools import product

from tidemark.llm import chat_repair

ROLES = ("system", "user", "assistant", "tool", "")
TEXTS = ("Hi.", "Yes?", "No", " \t", "", "Done!\n", "é", "Go. ")


def plain_report(turns):
    """Faults counted one by one, and the cheapest of all sequences of edits."""
    ordered = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", t[2] or ""))
    ordered = [(n, r or "", t or "") for n, r, t in ordered]
    faults = []
    for i, (_, role, text) in enumerate(ordered):
        words = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not words else "duplicate" if (role, text) in [o[1:] for o in ordered[:i]] else "truncated" if words[-1] not in ".!?" else "")
    inserts = ["", "u", "a", "ua", "au"]
    best = None
    for gaps in product(inserts, repeat=len(ordered) + 1):
        for edits in product("KDua", repeat=len(ordered)):
            cost, audit, left = 0, "", []
            for i, gap in enumerate(gaps):
                cost, audit = cost + 2 * len(gap), audit + "I" * len(gap)
                left += [({"u": "user", "a": "assistant"}[g], "") for g in gap]
                if i == len(ordered):
                    break
                _, role, text = ordered[i]
                if edits[i] != "D" and faults[i] in ("blank", "duplicate"):
                    cost = 99
                cost += {"K": 0, "D": 3}.get(edits[i], 2) + (edits[i] != "D" and faults[i] == "truncated")
                audit += edits[i] if edits[i] in "KD" else "R"
                left += [] if edits[i] == "D" else [({"u": "user", "a": "assistant"}.get(edits[i], role), text)]
            if (best is None or (cost, audit) < best[:2]) and re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in left)):
                best = cost, audit, left
    numbers = {t[0] for t in turns} - {None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(ordered, ordered[1:], strict=False))
    return (gaps, *[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, *best)


def made_conversations(seed, count, longest):
    rng = random.Random(seed)
    return {i: [(rng.choice((None, 0, 1, 2, 5000, -3)), rng.choice((*ROLES, None)), rng.choice((*TEXTS, None))) for _ in range(rng.randrange(1, longest + 1))] for i in range(count)}


def repaired(spark, conversations):
    rows = [(key, *turn, "clash") for key, turns in conversations.items() for turn in turns]
    reports, left = chat_repair.repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, span string"))
    texts = {}
    for row in sorted(left.collect(), key=lambda r: r["span"]):
        texts.setdefault(row["conv_id"], []).extend((t["role"], t["text"]) for t in row["turns"])
    return {r["conv_id"]: (*r[1:], texts.get(r["conv_id"], [])) for r in reports.collect()}


def test_repair_is_the_cheapest_of_all(spark):
    made = made_conversations(1, 150, 3) | {None: [(1, "user", "Hi."), (2, "assistant", "Yes?")]}
    assert repaired(spark, made) == {key: plain_report(turns) for key, turns in made.items()}


def test_spans_dealt_to_tasks_give_the_same_repair(spark, monkeypatch):
    made = made_conversations(2, 40, 12) | {99: [(i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(5000)]}
    dealt = repaired(spark, made)
    assert dealt[99][5:7] == (0, "K" * 5000) and len(dealt[99][7]) == 5000
    monkeypatch.setattr(chat_repair, "SPAN", 1_000_000)
    assert repaired(spark, made) == dealt


def test_nothing_to_repair(spark):
    assert repaired(spark, {}) == {}
