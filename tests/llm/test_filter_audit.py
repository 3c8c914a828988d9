"""The audit of filters, against its SQL on whole tables and a plain count on odd rows."""

from itertools import permutations
from pathlib import Path

import duckdb

from tests.conftest import data_dir
from tidemark.llm import filter_audit, queries

SQL = Path(filter_audit.__file__).parent / "sql" / "filter_audit.sql"


def by_sql(folder):
    con = duckdb.connect()
    for name in ("documents", "labels"):
        con.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return sorted(con.execute(SQL.read_text()).fetchall())


def test_audit_equals_sql_on_whole_tables(spark):
    for scale in ("sf0.001", "sf0.01"):
        folder = data_dir(scale)
        found = queries.filter_interactions(spark, folder).collect()
        assert sorted(tuple(r) for r in found) == by_sql(folder)


def plain_audit(rows, labels):
    """Every order run step by step over the rows (doc_id, lang, text)."""
    judged = []
    for key, lang, text in rows:
        words = (text or "").replace(" ", "_").split()
        fails = {f for f, failed in zip("ABCDE", (
            len(words) < 100,
            100 * len(set(words)) < 80 * len(words),
            100 * sum("A" <= c <= "Z" for c in text or "") > 10 * len(text or ""),
            any(c in "#$%&*|" for c in text or ""),
            key is not None and any(k is not None and k < key and (t or "") == (text or "") for k, _, t in rows),
        ), strict=True) if failed}
        judged.append((lang or "", fails, labels.get(key, (0, 0))))
    out = []
    for part in {j[0] for j in judged}:
        removed_by = {}
        steps = []
        for order in permutations("ABCDE"):
            left = [j for j in judged if j[0] == part]
            gone = []
            for step, own in enumerate(order, 1):
                removed = [j for j in left if own in j[1]]
                redundant = sum(own in j[1] for j in gone)
                left = [j for j in left if own not in j[1]]
                gone += removed
                removed_by[own] = removed_by.get(own, 0) + len(removed)
                alone = sum(j[1] == {own} for j in judged if j[0] == part)
                steps.append(("".join(order), step, own, len(left), len(removed), redundant, alone, sum(j[2][0] for j in removed), sum(j[2][1] for j in removed)))
        out += [(part, *s[:2], *s[3:], removed_by[s[2]]) for s in steps]
    return sorted(out)


def test_audit_of_odd_rows_equals_running_every_order(spark):
    # Made-up texts: repeats, nulls, an empty text, one very long one and one with a key twice.
    long = " ".join(f"w{i}" for i in range(30_000))
    rows = [(1, "en", "A B"), (2, None, "A B"), (2, "", "A B"), (2, "", "A B"), (3, "en", None), (4, "de", ""), (None, "de", "A B"), (None, "de", "A B"),
            (5, "en", long), (6, "en", long), (7, "en", long + " $"), (8, "de", "no " * 200), (9, "de", " \n" + " ".join(f"x{i}" for i in range(100)) + "\t")]
    labels = {1: (1, 0), 6: (1, 1), 8: (0, 1), 77: (1, 1)}
    docs = spark.createDataFrame([(*r, "clash", 5) for r in rows], "doc_id long, lang string, text string, hash string, part int")
    known = spark.createDataFrame([(k, q, t) for k, (q, t) in labels.items()] * 2 + [(None, 1, 1), (5, None, None)], "doc_id long, quality int, toxic int")
    assert sorted(tuple(r) for r in filter_audit.audit_filters(docs, known).collect()) == plain_audit(rows, labels)
    assert filter_audit.audit_filters(docs.limit(0), known).collect() == []
