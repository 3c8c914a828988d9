"""Compaction of Silver and recovery of interrupted attempts."""

from datetime import datetime, timezone

import pytest
from tests.oracle import normalize
from tidemark.model import Lake
from tidemark.plans import attempts, compaction
from tidemark.sources.catalog import append_audit

NOW = datetime(2026, 4, 1, tzinfo=timezone.utc)


@pytest.fixture
def lake(scratch):
    return Lake.at(scratch, table_prefix=f"m{abs(hash(scratch))}_")


def test_compaction_of_an_empty_lake(spark, lake):
    assert compaction.compact_silver(spark, lake).count() == 0
