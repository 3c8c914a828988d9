"""Withdrawn batches, corrected events and log snapshots, also after a stop."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from tests.oracle import normalize
from tidemark.model import AUDIT_SCHEMA
from tidemark.plans import gold
from tidemark.sources import catalog, files, logs

NOW = datetime(2026, 4, 1, tzinfo=timezone.utc)
LATER = NOW + timedelta(days=1)


class Stopped(Exception):
    """Stands for a process that ended."""


def largest_batch(landing):
    lines = landing.lines(landing.listing()).groupBy("source_file").count()
    return lines.orderBy(F.desc("count")).first().source_file.rsplit("/", 1)[-1].removesuffix(".jsonl")


def test_a_log_of_many_appends_is_read_from_few_files(spark, scratch, monkeypatch):
    monkeypatch.setattr(logs, "SNAPSHOT_AFTER", 3)
    path, table = f"{scratch}/log", f"log{abs(hash(scratch))}"
    for i in range(14):
        row = spark.createDataFrame([(f"batch {i % 5}", i, i, 0, i, "SUCCESS", NOW)], AUDIT_SCHEMA)
        catalog.append_audit(row.coalesce(1), path, table)
    found = logs.read_log(spark, path, AUDIT_SCHEMA)
    assert sorted(r.bronze_records for r in found.collect()) == list(range(14))
    assert len(found.inputFiles()) <= 5
    assert sorted(r.bronze_records for r in spark.table(table).collect()) == list(range(14))
    # A record that was cut off while it was written: all files are read.
    files.write_text(spark, f"{path}/_snapshots/newest.json", '{"folder": "a')
    assert logs.read_log(spark, path, AUDIT_SCHEMA).count() == 14
