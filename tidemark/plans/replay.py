"""Release quarantined events after a validity rule was relaxed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import lit_timestamp
from tidemark.model import SILVER_COLUMNS, Lake
from tidemark.operators.dedup import first_copy_per_event
from tidemark.operators.quality import Rule, is_valid
from tidemark.plans.commits import change_silver
from tidemark.plans.gold import refresh_gold
from tidemark.sources.catalog import materialize
from tidemark.sources.parquet import append_silver, scan_partitioned_parquet, scan_quarantine, write_quarantine_batches


def replay_quarantine(spark: SparkSession, lake: Lake, rules: Sequence[Rule], now: datetime) -> DataFrame:
    """Store the quarantined events that pass ``rules``; returns them as Silver rows.

    Every row that passes leaves the quarantine. Of rows with one event id that
    Silver lacks, the one of the smallest batch is stored, then the earliest, then
    the first in its file. What Silver holds already never changes.

    Silver is written first. A run that stops before the quarantine is rewritten
    finds its rows again, stores none of them twice, and then removes them.
    """
    change_silver(spark, lake)
    held = scan_quarantine(spark, lake.quarantine, diagnostics=True)
    passing = held.filter(is_valid(rules))
    stored = scan_partitioned_parquet(spark, lake.silver).select("event_id")
    first = first_copy_per_event(passing.join(stored, "event_id", "left_anti"), ("quarantine_batch", "event_timestamp", "line_no"))
    new_rows = materialize(first.withColumn("ingestion_timestamp", lit_timestamp(now)).select(*SILVER_COLUMNS))
    released = materialize(passing.select("quarantine_batch").distinct())
    if released.isEmpty():
        return new_rows
    append_silver(new_rows, lake.silver)
    rest = held.filter(~is_valid(rules)).join(released, "quarantine_batch", "left_semi")
    write_quarantine_batches(rest, lake.quarantine, emptied=released)
    refresh_gold(spark, lake)
    return new_rows
