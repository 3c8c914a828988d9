"""Monitoring reports and maintenance jobs run over a folder of the lake's tables.

Like ``table_runs``, every function takes ``(spark, tables_dir)``.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import batch_id_of
from tidemark.model import SILVER_COLUMNS
from tidemark.operators import dedup, quality, reports
from tidemark.operators.ledger import discover_batches
from tidemark.plans import corrections, ingest, replay
from tidemark.plans.compaction import compact_silver
from tidemark.plans.table_runs import CLOCK, _lake, _landing, _seed, backfill_batches
from tidemark.sources import parquet
from tidemark.tables import Tables


def zone_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Origin-destination matrix of all stored trips."""
    return reports.zone_flows(Tables(spark, tables_dir).silver_trips)


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily report of the attempt ledger."""
    return reports.run_summary(Tables(spark, tables_dir).run_attempts)


def data_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age of the newest landed file, stored trip and published date."""
    t = Tables(spark, tables_dir)
    return reports.data_freshness(t.batch_files, t.silver_trips, t.gold_snapshot, CLOCK)


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines of every file, counted from the quarantine folders."""
    t = Tables(spark, tables_dir)
    lake = _lake(spark, "quarantine_summary")
    rejected = quality.filter_invalid(quality.enforce_types(t.trip_events))
    parquet.write_quarantine_batches(rejected.withColumn("quarantine_batch", batch_id_of("source_file")), lake.quarantine)
    return reports.quarantine_summary(parquet.scan_quarantine(spark, lake.quarantine))


def zone_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variant spellings of pickup zones in Silver after a bulk backfill."""
    stored = Tables(spark, tables_dir).silver_trips.select("pickup_zone")
    return reports.zone_spellings(stored.union(backfill_batches(spark, tables_dir).select("pickup_zone")))


def reconcile_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed file recounted against the audit log and Silver."""
    t = Tables(spark, tables_dir)
    classified = quality.classify(quality.enforce_types(t.trip_events))
    return reports.reconcile_batches(t.batch_files, classified, t.silver_trips, t.batch_audit, t.run_attempts)


def silver_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver stored by two appends that both reach every date, then compacted."""
    t = Tables(spark, tables_dir)
    lake = _lake(spark, "compaction")
    place = F.row_number().over(Window.partitionBy("event_date").orderBy("event_id"))
    halves = t.silver_trips.withColumn("half", place % 2)
    for half in (0, 1):
        parquet.append_silver(halves.filter(F.col("half") == half), lake.silver)
    compact_silver(spark, lake)
    return parquet.scan_partitioned_parquet(spark, lake.silver).select(*SILVER_COLUMNS)


# The passenger rule of ``replay_quarantine``: up to six instead of four.
RELAXED_RULES = [(name, (lambda c: c.between(1, 6)) if name == "passenger_count" else rule) for name, rule in quality.TRIP_RULES]


def replay_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events released after a bulk backfill, once trips may have six passengers."""
    t = Tables(spark, tables_dir)
    lake = _lake(spark, "replay")
    _seed(t, lake)
    ingest.backfill_batches(spark, lake, _landing(t), CLOCK)
    return replay.replay_quarantine(spark, lake, RELAXED_RULES, CLOCK + timedelta(days=14))


def trace_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of every line of the discovered files in a bulk backfill."""
    t = Tables(spark, tables_dir)
    landing = _landing(t)
    lines = landing.lines(discover_batches(landing.listing(), landing.prefix))
    return dedup.trace_lines(quality.classify(quality.enforce_types(lines)), t.silver_trips)


def withdraw_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch with the most lines withdrawn after a bulk backfill."""
    t = Tables(spark, tables_dir)
    lake = _lake(spark, "withdraw")
    _seed(t, lake)
    ingest.backfill_batches(spark, lake, _landing(t), CLOCK)
    lines = t.trip_events.groupBy(F.col("source_file").alias("path")).count()
    largest = discover_batches(t.batch_files).join(lines, "path").orderBy(F.desc("count"), F.desc("batch_id")).first()
    return corrections.withdraw_batch(spark, lake, _landing(t), largest.batch_id, CLOCK + timedelta(days=14))


def apply_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored events replaced by later corrected copies after a bulk backfill."""
    t = Tables(spark, tables_dir)
    lake = _lake(spark, "corrections")
    _seed(t, lake)
    ingest.backfill_batches(spark, lake, _landing(t), CLOCK)
    return corrections.apply_corrections(spark, lake, _landing(t), CLOCK + timedelta(days=14))
