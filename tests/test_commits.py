"""Ingests stopped between writes, the id index, and Gold kept current by dates."""

from datetime import datetime, timedelta, timezone

import pytest

from tests.conftest import data_dir
from tests.oracle import normalize
from tidemark.operators import gates, ledger
from tidemark.plans import gold, process
from tidemark.plans.landing import TableLanding
from tidemark.sources import catalog, files
from tidemark.tables import Tables

NOW = datetime(2026, 4, 1, tzinfo=timezone.utc)
LATER = NOW + timedelta(hours=1)


class Stopped(Exception):
    """Stands for a process that ended."""


@pytest.fixture
def tables(spark):
    return Tables(spark, data_dir("sf0.001"))


def batches(tables):
    """The lines of the landed batches that have any, oldest first."""
    landing = TableLanding(tables.batch_files, tables.trip_events)
    found = [(landing.lines([r.path]), r.batch_id) for r in ledger.discover_batches(tables.batch_files).orderBy("batch_id").collect()]
    return [(lines, batch) for lines, batch in found if not lines.isEmpty()]


def test_gates_fail(spark, scratch, tables):
    counts = spark.createDataFrame([("b", 3, 1, 1), ("c", None, 1, 1), ("d", 2, 1, 1)], "batch_id string, bronze_records long, valid_records long, invalid_records long")
    assert [r.passed for r in gates.check_classification(counts).collect()] == [False, False, True]
    with pytest.raises(gates.GateFailedError):
        gates.require(gates.check_classification(counts), "check_classification")
    twice = tables.silver_trips.limit(3).union(tables.silver_trips.limit(3))
    assert not gates.check_silver_unique(twice).first().passed
    with pytest.raises(gold.EmptySilverError):
        gold.verify_gold(spark, silver=tables.silver_trips.limit(0), published=tables.gold_snapshot)
    with pytest.raises(gates.GateFailedError):
        gold.verify_gold(spark, silver=tables.silver_trips, published=tables.gold_snapshot)
