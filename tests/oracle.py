"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
from datetime import date, datetime, timezone
from decimal import Decimal
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "tidemark" / "plans" / "sql"
TABLES = ["trip_events", "silver_trips", "batch_files", "batch_audit", "run_attempts", "gold_snapshot"]


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return ("ts", int(v.timestamp() * 1_000_000))
    if isinstance(v, date):
        return ("d", v.isoformat())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (float, Decimal)):
        f = float(v)
        if math.isnan(f):
            return ("n", "nan")
        return ("n", round(f, 6))
    if isinstance(v, int):
        return ("n", float(v))
    return ("s", v)


def normalize(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=repr)


def diff(spark_cols, spark_rows, ref_cols, ref_rows, limit: int = 5) -> str | None:
    """None when equal as multisets (timestamps as instants, floats to 6 places)."""
    if list(spark_cols) != list(ref_cols):
        return f"columns differ: {list(spark_cols)} vs {list(ref_cols)}"
    a, b = normalize(spark_rows), normalize(ref_rows)
    if a == b:
        return None
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"{len(a)} vs {len(b)} rows; only in spark: {only_a}; only in reference: {only_b}"
