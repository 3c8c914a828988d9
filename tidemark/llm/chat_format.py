"""Chat records of different layouts, written in one template with a loss mask.

A record's layout is recognised by a fingerprint: a hash of the nested field
paths it holds, as far as any known layout uses them. The fingerprint selects
a declarative mapping to canonical turns. The template marks turns with
control strings; control strings inside texts, those of other common templates
included, get a backslash that reading back removes.
"""

from __future__ import annotations

import hashlib
import json
import re
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import map_rows

START, END = "<|turn|>", "<|end|>\n"
# A bracket that begins a control string: <|...|>, <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>, <start_of_turn>, <end_of_turn>.
CONTROL = r"(?=\||/?s>|/?INST\]|</?SYS>>|start_of_turn>|end_of_turn>)"
TO_ESCAPE, TO_RESTORE = re.compile(rf"([<\[]\\*){CONTROL}"), re.compile(rf"([<\[]\\*)\\{CONTROL}")
TURN = re.compile(re.escape(START) + r"(.*)\n((?s:.*?))" + re.escape(END))
TURNS_TYPE = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class Layout:
    """How records of one layout become turns.

    ``each`` names a list of messages with the fields ``role`` and ``text``;
    without it, ``parts`` lists (role, fields), whose texts are joined by a blank line.
    """

    name: str
    each: str = ""
    role: str = ""
    text: str = ""
    parts: tuple[tuple[str, tuple[str, ...]], ...] = ()
    roles: dict[str, str] = field(default_factory=dict, hash=False)

    def paths(self) -> set[str]:
        if self.each:
            return {f"{self.each}[].{self.role}", f"{self.each}[].{self.text}"}
        return {name for _, names in self.parts for name in names}

    def turns(self, record: dict[str, Any]) -> list[tuple[str, str]]:
        if self.each:
            found = [(m.get(self.role) or "", m.get(self.text) or "") for m in record[self.each] or []]
            return [(self.roles.get(role, role), text) for role, text in found]
        joined = [(role, "\n\n".join(record[n] for n in names if record.get(n))) for role, names in self.parts]
        return [(role, text) for role, text in joined if text or role != "system"]


SPEAKERS = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}
LAYOUTS = (
    Layout("turns", each="turns", role="role", text="text"),
    Layout("messages", each="messages", role="role", text="content"),
    Layout("speakers", each="conversations", role="from", text="value", roles=SPEAKERS),
    Layout("instruction", parts=(("user", ("instruction", "input")), ("assistant", ("output",)))),
    Layout("bare instruction", parts=(("user", ("instruction",)), ("assistant", ("output",)))),
    Layout("prompt", parts=(("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout("prompt and response", parts=(("user", ("prompt",)), ("assistant", ("response",)))),
    Layout("system prompt", parts=(("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",)))),
    Layout("question", parts=(("system", ("context",)), ("user", ("question",)), ("assistant", ("answer",)))),
)


def field_paths(value: Any, at: str = "") -> set[str]:
    """Paths of all leaves; list items share the path of their list followed by []."""
    if isinstance(value, dict) and value:
        return {p for k, v in value.items() for p in field_paths(v, f"{at}.{k}" if at else k)}
    if isinstance(value, list):
        return {p for v in value for p in field_paths(v, f"{at}[]")} or {f"{at}[]"}
    return {at}


def fingerprint(paths: set[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


def registry(layouts: tuple[Layout, ...]) -> tuple[dict[str, Layout], set[str]]:
    """Layouts by fingerprint, empty lists of messages included, and the paths that count."""
    known = {fingerprint(x.paths()): x for x in layouts} | {fingerprint({f"{x.each}[]"}): x for x in layouts if x.each}
    return known, {p for x in layouts for p in x.paths()} | {f"{x.each}[]" for x in layouts if x.each}


def escape(text: str) -> str:
    return TO_ESCAPE.sub(r"\1\\", text)


def restore(text: str) -> str:
    return TO_RESTORE.sub(r"\1", text)


def write_turns(turns: list[tuple[str, str]]) -> tuple[str, list[dict[str, int]]]:
    """The formatted conversation and where its assistant texts lie, in code points."""
    out, spans, at = [], [], 0
    for role, text in turns:
        head = START + escape(role).replace("\n", " ") + "\n"
        body = escape(text)
        if role == "assistant":
            spans.append({"start": at + len(head), "end": at + len(head) + len(body)})
        out += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(out), spans


def format_chats(records: DataFrame, key: str = "conv_id", record: str = "record", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Format JSON records as (key, layout, formatted, loss).

    ``loss`` lists the spans of the assistant's texts in ``formatted``. Fields
    that no layout uses are ignored. A record that is null, is not a JSON
    object or has an unknown layout keeps its row with null results. Null
    texts and roles read as empty; a line break in a role becomes a space.
    """
    known, paths = registry(layouts)

    def one(text: str | None) -> tuple[str | None, str | None, list | None]:
        try:
            value = json.loads(text or "null")
        except ValueError:
            value = None
        layout = known.get(fingerprint(field_paths(value) & paths)) if isinstance(value, dict) else None
        return (layout.name, *write_turns(layout.turns(value))) if layout else (None, None, None)

    def run(rows: dict[str, list]) -> dict[str, list]:
        found = [one(r) for r in rows["record"]]
        return {key: rows["key"], "layout": [f[0] for f in found], "formatted": [f[1] for f in found], "loss": [f[2] for f in found]}

    kind = records.schema[key].dataType.simpleString()
    return map_rows(
        records.select(F.col(key).alias("key"), F.col(record).alias("record")),
        run,
        f"`{key}` {kind}, layout string, formatted string, loss array<struct<start:int,end:int>>",
    )


def read_chats(chats: DataFrame, key: str = "conv_id") -> DataFrame:
    """Read formatted conversations back, as (key, formatted, turns, loss_text).

    ``loss_text`` is what lies under the loss mask, with control strings restored.
    """

    def run(rows: dict[str, list]) -> dict[str, list]:
        turns = [[{"role": restore(m[1]), "text": restore(m[2])} for m in TURN.finditer(f or "")] for f in rows["formatted"]]
        loss = ["".join(restore(f[s["start"] : s["end"]]) for s in spans or []) for f, spans in zip(rows["formatted"], rows["loss"], strict=True)]
        return {key: rows["key"], "formatted": rows["formatted"], "turns": turns, "loss_text": loss}

    kind = chats.schema[key].dataType.simpleString()
    chosen = chats.select(F.col(key).alias("key"), "formatted", "loss")
    return map_rows(chosen, run, f"`{key}` {kind}, formatted string, turns {TURNS_TYPE}, loss_text string")


def gather_turns(rows: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One JSON record per conversation from a table with a row per turn.

    Turns are in order of ``turn``, null first, then role and text; repeated
    rows stay.
    """
    turns = F.sort_array(F.collect_list(F.struct(F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))))
    return rows.groupBy(key).agg(F.to_json(F.struct(turns.alias("turns")), {"ignoreNullFields": "false"}).alias("record"))


def turns_digest(turns: Column) -> Column:
    """SHA-256 over role and text of each turn, each ended by a line break."""
    return F.sha2(F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256)
