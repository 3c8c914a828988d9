"""Passages that earlier documents have, against a plain search. All texts are made up."""

import random
import re

from tidemark.llm import block_repeats


def plain_removal(rows):
    """Every window of every document compared with those of all documents with smaller keys."""
    split = {i: re.findall(r"[^\x20\x09-\x0D]+", text or "") for i, (_, text) in enumerate(rows)}
    first = {}
    for i, words in split.items():
        for at in range(len(words) - 12):
            if rows[i][0] is not None:
                window = tuple(words[at : at + 13])
                first[window] = min(first.get(window, rows[i][0]), rows[i][0])
    out = []
    for i, words in split.items():
        gone = set()
        for at in range(len(words) - 12):
            if rows[i][0] is not None and first[tuple(words[at : at + 13])] < rows[i][0]:
                gone |= set(range(at, at + 13))
        out.append((rows[i][0], len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone)))
    return sorted(out, key=repr)


def removal(spark, rows, **options):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return sorted((tuple(r) for r in block_repeats.remove_known_passages(docs, **options).collect()), key=repr)


def made_documents(seed, count):
    """Documents cut from a few passages at random places, with single words between."""
    rng = random.Random(seed)
    base = [[rng.choice(("so", "So", "é", "then", "x1", "we")) + str(rng.randrange(9)) for _ in range(80)] for _ in range(4)]
    rows = []
    for i in range(count):
        words = []
        for _ in range(rng.randrange(5)):
            own = rng.choice(base)
            start = rng.randrange(70)
            words += own[start : start + rng.randrange(40)] + ["w%d" % rng.randrange(5)]
        rows.append((rng.randrange(1000) if rng.random() < 0.9 else i, "".join(w + rng.choice((" ", "\n", " \t ")) for w in words)))
    return rows


def test_removal_equals_plain_search(spark, monkeypatch):
    odd = [(None, "a b c d e f g h i j k l m n"), (5, "a b c d e f g h i j k l m n"), (None, None), (9, "a b c d e f g h i j k l m"), (3, ""), (4, None), (6, "\x0b\f "), (7, "one two")]
    rows = odd + made_documents(1, 150)
    rows += rows[20:40]
    assert removal(spark, rows) == plain_removal(rows)
    monkeypatch.setattr(block_repeats, "ROWS_PER_PART", 300)
    monkeypatch.setattr(block_repeats, "CHUNK", 2000)
    assert removal(spark, rows) == plain_removal(rows)


def test_one_passage_in_every_document_and_one_long_text(spark):
    passage = " ".join(f"p{i}" for i in range(30))
    rows = [(i, f"{i} a {passage} b{i}") for i in range(200)] + [(-1, "again " * 50_000), (1000, "again " * 20 + "end")]
    assert removal(spark, rows) == plain_removal(rows)


def test_parts_without_any_repeat(spark, monkeypatch):
    monkeypatch.setattr(block_repeats, "ROWS_PER_PART", 20)
    rows = [(i, " ".join(f"{i}-{j}" for j in range(20))) for i in range(10)] + [(10, " ".join(f"3-{j}" for j in range(14)))]
    assert removal(spark, rows) == plain_removal(rows)


def test_empty_table_and_clashing_columns(spark):
    assert removal(spark, []) == []
    docs = spark.createDataFrame([(1, "a", "b", 2)], "id long, body string, text string, key int")
    assert [tuple(r) for r in block_repeats.remove_known_passages(docs, "id", "body").collect()] == [(1, 1, 0, "a")]
