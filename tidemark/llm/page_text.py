"""Main texts of web pages by wrappers induced from the pages of each host.

Every page becomes a skeleton of block elements and a text for each block. The
skeletons of a host are aligned with its most frequent one by simple tree
matching. A slot is template if it holds the same text on pages whose main
texts differ; any other slot may be content, also one that a single page has.
Copies of an article, near ones included, say nothing about its host: their
main texts are told apart by sketches, the least hashes of their shingles.

What is gathered per host are counts, hashes and sketches per slot, never
pages, so a host with a third of all pages is no larger a task than any other.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import keep, map_rows
from tidemark.llm.page_tree import align, content_slots, read_page
from tidemark.llm.shingles import mixed, shingle_sets

BLOCKS_TYPE = "array<struct<slot:int,text:string>>"
SLOTS_TYPE = "array<struct<slot:int,size:int,text:long,sketch:array<long>>>"
SKETCH = 8  # least hashes of a text; most of them are the same in near copies


def with_hosts(pages: DataFrame, key: str, url: str, html: str) -> DataFrame:
    """(key, url, host, html) of every page; a page without a host has ''."""
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]+)", 1)), F.lit(""))
    return pages.select(F.col(key).alias("key"), F.col(url).alias("url"), host.alias("host"), F.col(html).alias("html"))


def read_blocks(pages: DataFrame, key: str) -> DataFrame:
    """(key, url, host, skeleton, blocks) of every page of ``with_hosts``."""

    def run(rows: dict[str, list]) -> dict[str, list]:
        read = [read_page(h or "") for h in rows["html"]]
        return {key: rows["key"], "url": rows["url"], "host": rows["host"], "skeleton": [s for s, _ in read], "blocks": [[b._asdict() for b in blocks] for _, blocks in read]}

    kind = pages.schema["key"].dataType.simpleString()
    return map_rows(pages, run, f"`{key}` {kind}, url string, host string, skeleton string, blocks {BLOCKS_TYPE}")


def sketches(texts: list[str]) -> list[list[int]]:
    """``SKETCH`` least hashes of every text's shingles, each in an order of its own."""
    owner, hashes = shingle_sets(texts)
    out = np.full((len(texts), SKETCH), np.iinfo(np.int64).max)
    if len(owner):
        first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        for i in range(SKETCH):
            out[owner[first], i] = np.minimum.reduceat(mixed(hashes, i + 1), first) >> np.uint64(1)
    return out.tolist()


def summarize_slots(pages: DataFrame) -> DataFrame:
    """(host, skeleton, slots) of every page of ``with_hosts``, with size, hash and sketch of each slot's text."""

    def run(rows: dict[str, list]) -> dict[str, list]:
        skeletons, slots, texts = [], [], []
        for html in rows["html"]:
            skeleton, blocks = read_page(html or "")
            own: dict[int, list[str]] = {}
            for slot, text in blocks:
                own.setdefault(slot, []).append(text)
            skeletons.append(skeleton)
            slots.append([{"slot": slot} for slot in own])
            texts += ["\n".join(found) for found in own.values()]
        for slot, text, sketch in zip((s for own in slots for s in own), texts, sketches(texts), strict=True):
            digest = blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest()
            slot |= {"size": len(text), "text": int.from_bytes(digest, "little", signed=True), "sketch": sketch}
        return {"host": rows["host"], "skeleton": skeletons, "slots": slots}

    return map_rows(pages.select("host", "html"), run, f"host string, skeleton string, slots {SLOTS_TYPE}")


def place_slots(pages: DataFrame) -> DataFrame:
    """The slots with text of every layout, as (host, skeleton, slot, size, place, same).

    Slots of a host's layouts that match have the same ``place``; ``same`` says
    whether it holds only one text on all pages.
    """
    usual = pages.groupBy("host", "skeleton").count().groupBy("host").agg(F.max(F.struct("count", "skeleton"))["skeleton"].alias("usual"))
    each = pages.select("host", "skeleton", F.explode("slots").alias("s")).groupBy("host", "skeleton", F.col("s.slot").alias("slot"))
    seen = each.agg(F.sum("s.size").alias("size"), F.min("s.text").alias("least"), F.max("s.text").alias("most"))

    def matched(rows: dict[str, list]) -> dict[str, list]:
        to = [align(s, u).get(slot) for s, u, slot in zip(rows["skeleton"], rows["usual"], rows["slot"], strict=True)]
        return {k: v for k, v in rows.items() if k != "usual"} | {"to": to}

    found = map_rows(seen.join(usual, "host"), matched, "host string, skeleton string, slot int, size long, least long, most long, to long")
    found = keep(found.withColumn("place", F.coalesce("to", F.xxhash64("skeleton", "slot"))), "page-places")
    same = found.groupBy("host", "place").agg((F.min("least") == F.max("most")).alias("same"))
    return found.join(same, ["host", "place"]).select("host", "skeleton", "slot", "size", "place", "same")


def choose_slots(places: DataFrame, template: str) -> DataFrame:
    """(host, skeleton, content) of every layout, where the column ``template`` tells which slots are the host's."""
    layouts = places.groupBy("host", "skeleton").agg(F.collect_list(F.struct("slot", "size", F.col(template).alias("template"))).alias("slots"))

    def decide(rows: dict[str, list]) -> dict[str, list]:
        content = [content_slots(s, {x["slot"]: x["size"] for x in own}, {x["slot"] for x in own if x["template"]}) for s, own in zip(rows["skeleton"], rows["slots"], strict=True)]
        return {"host": rows["host"], "skeleton": rows["skeleton"], "content": content}

    return map_rows(layouts, decide, "host string, skeleton string, content array<int>")


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """Content slots of every layout, as (host, skeleton, content), from the pages' slots."""
    places = keep(place_slots(pages), "page-slots")
    # A page's main text is first taken to be what varies; constant slots then need two pages whose main texts differ.
    constant = places.filter("same").groupBy("host", "skeleton").agg(F.collect_list(F.struct("slot", "place")).alias("constant"))
    first = keep(choose_slots(places, "same").join(constant, ["host", "skeleton"]), "page-guesses")
    varying = F.filter("slots", lambda s: F.array_contains("content", s["slot"]) & ~F.exists("constant", lambda c: c["slot"] == s["slot"]))
    here = F.filter("constant", lambda c: F.exists("slots", lambda s: s["slot"] == c["slot"]))
    main = pages.join(first, ["host", "skeleton"]).select("host", varying.alias("main"), F.explode(here).alias("at"))
    # The sketch of several slots together has the least of their hashes.
    sketched = main.select("host", F.col("at.place").alias("place"), *(F.expr(f"array_min(transform(main, s -> s.sketch[{i}]))").alias(f"s{i}") for i in range(SKETCH)))
    differ = sum((F.coalesce(F.min(f"s{i}") < F.max(f"s{i}"), F.lit(False)).cast("int") for i in range(SKETCH)), F.lit(0))
    template = sketched.groupBy("host", "place").agg((differ > SKETCH // 2).alias("template"))
    return keep(choose_slots(places.join(template, ["host", "place"], "left"), "template"), "page-wrappers")


def extract_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Main text of every page, as (key, url, text).

    White space inside a block becomes one space and blocks are joined by a
    line break, in page order. Pages without text, and null ones, give an empty
    text; repeated rows each give theirs.
    """
    pages = with_hosts(pages, key, url, html)
    wrappers = induce_wrappers(keep(summarize_slots(pages), "page-summaries"))
    blocks = read_blocks(pages, key)
    kept = F.filter("blocks", lambda b: F.array_contains(F.col("content"), b["slot"]))
    text = F.array_join(F.transform(kept, lambda b: b["text"]), "\n")
    return blocks.join(wrappers, ["host", "skeleton"], "left").select(key, "url", F.coalesce(text, F.lit("")).alias("text"))
