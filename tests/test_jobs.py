"""Ingest reruns and restarts, bulk backfill, and recorded batch runs."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.model import ATTEMPT_SCHEMA, RAW_LINE_SCHEMA, Lake
from tidemark.plans import attempts as attempt_log
from tidemark.plans import ingest, process
from tidemark.plans.landing import TableLanding
from tidemark.sources import catalog
from tidemark.tables import Tables

UTC = timezone.utc
NOW = datetime(2026, 4, 1, tzinfo=UTC)


def newest(t):
    return t.trip_events.agg(F.max("source_file")).first()[0]


def stem(path):
    return path.rsplit("/", 1)[-1][: -len(".jsonl")]


def test_backfill_keeps_no_lines_in_memory(spark, scratch, monkeypatch):
    t = Tables(spark, data_dir("sf0.001"))

    def refuse(*_):
        raise AssertionError("the lines of all batches do not fit in memory")

    for name in ("persist", "cache"):
        monkeypatch.setattr(type(t.trip_events), name, refuse)
    new = ingest.backfill_batches(spark, Lake.at(scratch, "stored_"), TableLanding(t.batch_files, t.trip_events), NOW)
    assert new.count() > 0


class BrokenLanding(TableLanding):
    """A landing whose storage fails; the error is made up for the test."""

    def lines(self, paths):
        raise RuntimeError("landing storage is unreachable " + "!" * 5000)

BATCH_TIMES = ("20260301_000000", "20260302_000000", "20260303_000000", "20260304_000000", "20260305_000000")


def small_landing(spark, fares):
    """Batches of made-up trips: one event that all of them hold, and one of its own with the given fare."""
    paths = [f"lake/bronze/trip_events/batch_{b}.jsonl" for b in BATCH_TIMES]
    trip = ("2026-03-01T00:00:00Z", "Z", "Y", "1", "5")
    rows = [(p, n, event, *trip, fare, "1", None, None, None, None, None) for i, p in enumerate(paths) for n, event, fare in ((1, "shared", str(i + 1)), (2, f"own {i}", fares[i]))]
    listing = spark.createDataFrame([(p, 1, NOW) for p in paths], "path string, size_bytes long, modified_at timestamp")
    return TableLanding(listing, spark.createDataFrame(rows, RAW_LINE_SCHEMA))


def test_processing_stops_at_the_first_batch_that_fails(spark, scratch):
    lake = Lake.at(scratch, "stopsat_")
    # The second oldest batch has a fare that Gold cannot sum.
    done = process.process_until_idle(spark, lake, small_landing(spark, ["9", "1e30", "9", "9", "9"]), NOW).collect()
    assert [(r.batch_id[6:], r.status) for r in done] == [(b, "SUCCESS") for b in BATCH_TIMES[:1:-1]] + [(BATCH_TIMES[1], "FAILED")]
    attempts = attempt_log.current_attempts(spark, lake).collect()
    assert sorted((r.batch_id, r.status) for r in attempts) == sorted((r.batch_id, r.status) for r in done)


def test_a_failure_dated_later_does_not_run_its_batch_twice(spark, scratch):
    lake = Lake.at(scratch, "datedlater_")
    batch = f"batch_{BATCH_TIMES[4]}"
    failed = [("a", batch, "FAILED", NOW + timedelta(days=1), NOW + timedelta(days=1), "made up")]
    attempt_log.seed_attempts(spark.createDataFrame(failed, ATTEMPT_SCHEMA), lake)
    done = process.process_until_idle(spark, lake, small_landing(spark, ["9"] * 5), NOW).collect()
    assert [r.batch_id for r in done] == [f"batch_{b}" for b in reversed(BATCH_TIMES)]
