"""Append-only logs: the audit log and the attempt ledger.

Every append adds a small file, and opening thousands of them takes far longer than
reading their rows. So once enough files have come together, their rows are also
written as a snapshot. A reader then opens the newest snapshot and the files that
came after it. The log's own files stay as they are: they remain the truth, and SQL
users of the folder see each row once, as Spark passes over the hidden snapshots.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark.sources import files
from tidemark.sources.parquet import scan_partitioned_parquet

# Files after the newest snapshot that make a new one worth writing.
SNAPSHOT_AFTER = 100


def _newest(spark: SparkSession, path: str) -> tuple[str | None, set[str]]:
    """Folder of the newest snapshot and the names of the log's files that it holds.

    Where the record of it was cut off, there is none, and all files are read.
    """
    text = files.read_text(spark, f"{path}/_snapshots/newest.json")
    try:
        found = json.loads(text) if text else {"folder": None, "files": []}
    except ValueError:
        return None, set()
    return found["folder"], set(found["files"])


def _names(spark: SparkSession, path: str) -> set[str]:
    """The log's own files, by name."""
    names = (f.rsplit("/", 1)[-1] for f in files.children(spark, path))
    return {n for n in names if not n.startswith(("_", "."))}


def read_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows of a log, or an empty table when it is absent."""
    folder, held = _newest(spark, path)
    if folder is None:
        return scan_partitioned_parquet(spark, path, schema)
    later = sorted(_names(spark, path) - held)
    return spark.read.schema(schema).parquet(f"{path}/_snapshots/{folder}", *[f"{path}/{n}" for n in later])


def snapshot_when_due(spark: SparkSession, path: str, schema: T.StructType) -> bool:
    """Write a snapshot if enough files came after the newest one.

    Its record is written last, so a stop leaves the earlier snapshot in use. Rows
    appended meanwhile lie in files that the record doesn't name.
    """
    folder, held = _newest(spark, path)
    names = _names(spark, path)
    later = sorted(names - held)
    if len(later) <= SNAPSHOT_AFTER:
        return False
    earlier = [f"{path}/_snapshots/{folder}"] if folder else []
    rows = spark.read.schema(schema).parquet(*earlier, *[f"{path}/{n}" for n in later])
    made = uuid.uuid4().hex
    rows.hint("rebalance").write.parquet(f"{path}/_snapshots/{made}")
    files.write_text(spark, f"{path}/_snapshots/newest.json", json.dumps({"folder": made, "files": sorted(names)}))
    return True
