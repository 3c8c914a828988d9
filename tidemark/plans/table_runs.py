"""Each operator and job run over a folder of the lake's tables.

Every function takes ``(spark, tables_dir)``, reads the whole tables it needs
from ``tables_dir`` (see ``tidemark.tables``) and returns a DataFrame. Jobs
that write run against a fresh lake under the cluster's shared folder, seeded
from the tables, and return what the job leaves behind. Runs use a pinned
clock, ``CLOCK``, so that repeated runs give identical results; the library
functions themselves take the time as an argument.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import batch_id_of
from tidemark.model import (
    AUDIT_SCHEMA,
    EVENT_FIELDS,
    QUARANTINE_COLUMNS,
    SILVER_COLUMNS,
    SILVER_SCHEMA,
    Lake,
)
from tidemark.operators import dedup as dd
from tidemark.operators import gates, ledger, metrics, quality, reconcile
from tidemark.plans import attempts as attempt_log
from tidemark.plans import gold as gold_jobs
from tidemark.plans import ingest as ingest_jobs
from tidemark.plans import process as process_jobs
from tidemark.plans.landing import TableLanding
from tidemark.session import delete_at_exit, new_run_folder
from tidemark.sources import catalog, files, jsonl, logs, parquet
from tidemark.tables import Tables

# Pinned clock of table runs: the end of the tables' period.
CLOCK = datetime(2026, 4, 1, 0, 0, 0, tzinfo=timezone.utc)

_TYPED_KEYED = ["source_file", "line_no"] + EVENT_FIELDS


# -- shared pieces ---------------------------------------------------------


def _typed(t: Tables) -> DataFrame:
    return quality.enforce_types(t.trip_events)


def _classified(t: Tables) -> DataFrame:
    return quality.classify(_typed(t))


def _dedup(t: Tables) -> DataFrame:
    return dd.dedup_batch(quality.filter_valid(_typed(t)))


def _gold(t: Tables) -> DataFrame:
    return metrics.daily_zone_metrics(t.silver_trips)


def _lake(spark: SparkSession, label: str) -> Lake:
    folder = new_run_folder(spark, label)
    files.mkdirs(spark, folder)
    delete_at_exit(spark, folder)
    return Lake.at(folder, table_prefix=f"{label}_{folder.rsplit('-', 1)[-1]}_")


def _seed(t: Tables, lake: Lake, silver: bool = True, audit: bool = False, attempts: bool = False) -> None:
    if silver:
        parquet.append_silver(t.silver_trips, lake.silver)
    if audit:
        catalog.append_audit(t.batch_audit, lake.audit, lake.audit_table)
    if attempts:
        attempt_log.seed_attempts(t.run_attempts, lake)


def _landing(t: Tables) -> TableLanding:
    return TableLanding(t.batch_files, t.trip_events)


def _newest_file(t: Tables) -> str:
    return t.trip_events.agg(F.max("source_file")).first()[0]


def _largest_file(t: Tables) -> str:
    row = (
        t.trip_events.groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("source_file").desc())
        .first()
    )
    return row["source_file"]


def _file_lines(t: Tables, path: str) -> DataFrame:
    return _landing(t).lines([path])


def _stem(path: str) -> str:
    name = path.rsplit("/", 1)[-1]
    return name[: -len(".jsonl")] if name.endswith(".jsonl") else name


# -- typing, validation, quarantine split ----------------------------------


def enforce_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed fields of every landed line."""
    return _typed(Tables(spark, tables_dir)).select(*_TYPED_KEYED, "raw_line")


def derive_event_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC event date of every landed line."""
    return quality.derive_event_date(_typed(Tables(spark, tables_dir))).select("source_file", "line_no", "event_date")


def stamp_ingestion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ingestion time on every landed line."""
    t = Tables(spark, tables_dir)
    return quality.stamp_ingestion(t.trip_events, CLOCK).select("source_file", "line_no", "ingestion_timestamp")


def filter_valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines passing all eight rules."""
    return quality.filter_valid(_typed(Tables(spark, tables_dir)))


def filter_invalid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines failing a rule, as quarantine rows."""
    return quality.filter_invalid(_typed(Tables(spark, tables_dir)))


def rejection_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines per file and broken rule."""
    return quality.rejection_counts(_typed(Tables(spark, tables_dir)))


# -- dedup ------------------------------------------------------------------


def dedup_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One valid row per file and event id."""
    return _dedup(Tables(spark, tables_dir))


def known_event_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct event ids stored in Silver."""
    return dd.known_event_ids(Tables(spark, tables_dir).silver_trips)


def new_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated landed events not yet in Silver, as Silver rows."""
    t = Tables(spark, tables_dir)
    return dd.new_events(_dedup(t), t.silver_trips, CLOCK)


def duplicate_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event ids repeated among valid landed lines or against Silver."""
    t = Tables(spark, tables_dir)
    return dd.duplicate_events(quality.filter_valid(_typed(t)), t.silver_trips)


# -- counts and audit -------------------------------------------------------


def batch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read, valid, invalid, deduplicated and new lines per file."""
    t = Tables(spark, tables_dir)
    return metrics.file_batch_counts(_classified(t), t.silver_trips)


def approx_batch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-file counts with an approximate distinct count of valid ids."""
    return metrics.approx_batch_counts(_classified(Tables(spark, tables_dir)))


def audit_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit row of every landed file."""
    t = Tables(spark, tables_dir)
    return metrics.audit_record(metrics.file_batch_counts(_classified(t)), CLOCK)


def check_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: every line classified exactly once."""
    t = Tables(spark, tables_dir)
    return gates.check_classification(metrics.file_batch_counts(_classified(t)))


def late_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated events dated before their file, per file."""
    return metrics.late_events(_dedup(Tables(spark, tables_dir)))


# -- Gold and reconciliation ------------------------------------------------


def daily_zone_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold of all of Silver."""
    return _gold(Tables(spark, tables_dir))


def gold_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First 20 Gold rows by date and trip count."""
    return metrics.gold_preview(_gold(Tables(spark, tables_dir)))


def gold_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and revenue of the published Gold."""
    return metrics.gold_totals(Tables(spark, tables_dir).gold_snapshot)


def check_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sanity gate on the published Gold's totals."""
    return gates.check_gold(metrics.gold_totals(Tables(spark, tables_dir).gold_snapshot))


def reconcile_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recomputed Gold aligned with the published Gold."""
    t = Tables(spark, tables_dir)
    return reconcile.reconcile_join(_gold(t), t.gold_snapshot)


def reconcile_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups that do not reconcile, with the reason."""
    t = Tables(spark, tables_dir)
    return reconcile.reconcile_mismatches(_gold(t), t.gold_snapshot)


def reconcile_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected groups, published groups and mismatches."""
    t = Tables(spark, tables_dir)
    return reconcile.reconcile_summary(_gold(t), t.gold_snapshot)


def mismatch_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to 20 mismatched groups."""
    t = Tables(spark, tables_dir)
    return reconcile.mismatch_sample(reconcile.reconcile_mismatches(_gold(t), t.gold_snapshot))


def check_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gate: Silver yields groups and none mismatches."""
    t = Tables(spark, tables_dir)
    return gates.check_reconciliation(reconcile.reconcile_summary(_gold(t), t.gold_snapshot))


def verify_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconciliation job over Silver and the published Gold, reporting only."""
    t = Tables(spark, tables_dir)
    return gold_jobs.verify_gold(spark, silver=t.silver_trips, published=t.gold_snapshot, raise_on_failure=False)


# -- ledger -----------------------------------------------------------------


def parse_batch_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landing path judged as a batch file name."""
    return ledger.parse_batch_path(Tables(spark, tables_dir).batch_files)


def discover_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files with valid batch names."""
    return ledger.discover_batches(Tables(spark, tables_dir).batch_files)


def latest_attempt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest attempt of every batch."""
    return ledger.latest_attempt(Tables(spark, tables_dir).run_attempts)


def latest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest audit row of every batch."""
    return ledger.latest_audit(Tables(spark, tables_dir).batch_audit)


def audited_without_attempt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches audited successfully that never had an attempt."""
    t = Tables(spark, tables_dir)
    return ledger.audited_without_attempt(t.batch_audit, t.run_attempts)


def completed_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches to skip."""
    t = Tables(spark, tables_dir)
    return ledger.completed_batches(t.run_attempts, t.batch_audit)


def _pending(t: Tables) -> DataFrame:
    return ledger.pending_batches(
        ledger.discover_batches(t.batch_files), ledger.completed_batches(t.run_attempts, t.batch_audit)
    )


def pending_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discovered batches not yet completed."""
    return _pending(Tables(spark, tables_dir))


def next_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest pending batch."""
    return ledger.next_batch(_pending(Tables(spark, tables_dir)))


def batch_audit_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest audit row of the newest audited batch."""
    t = Tables(spark, tables_dir)
    newest = t.batch_audit.agg(F.max("batch_id")).first()[0]
    return ledger.batch_audit_lookup(t.batch_audit, newest)


def stale_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest attempts still RUNNING after more than 120 minutes."""
    return ledger.stale_attempts(Tables(spark, tables_dir).run_attempts, CLOCK)


def check_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the latest audit row of every attempted batch."""
    t = Tables(spark, tables_dir)
    return ledger.check_audit(t.run_attempts, t.batch_audit)


def ledger_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-batch report across ledgers and the landing listing."""
    t = Tables(spark, tables_dir)
    return ledger.ledger_health(t.batch_files, t.run_attempts, t.batch_audit, CLOCK)


def open_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A new RUNNING attempt for every pending batch, appended to the ledger."""
    t = Tables(spark, tables_dir)
    lake = _lake(spark, "open_attempts")
    _seed(t, lake, silver=False, attempts=True)
    return attempt_log.open_attempts(_pending(t), lake, CLOCK)


# -- storage ----------------------------------------------------------------


def scan_partitioned_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver written partitioned by date and read back."""
    t = Tables(spark, tables_dir)
    lake = _lake(spark, "scan_parquet")
    parquet.append_silver(t.silver_trips, lake.silver)
    return parquet.scan_partitioned_parquet(spark, lake.silver, SILVER_SCHEMA).select(*SILVER_COLUMNS)


def append_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver appended in two date ranges and one empty write, read back."""
    t = Tables(spark, tables_dir)
    lake = _lake(spark, "append_silver")
    cut = F.col("event_date") < F.lit("2026-01-10").cast("date")
    parquet.append_silver(t.silver_trips.filter(cut), lake.silver)
    parquet.append_silver(t.silver_trips.filter(~cut | F.col("event_date").isNull()), lake.silver)
    parquet.append_silver(spark.createDataFrame([], SILVER_SCHEMA), lake.silver)
    return parquet.scan_partitioned_parquet(spark, lake.silver, SILVER_SCHEMA).select(*SILVER_COLUMNS)


def scan_serving_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published Gold registered as a catalog table and read by name."""
    t = Tables(spark, tables_dir)
    lake = _lake(spark, "serving")
    catalog.publish_table(t.gold_snapshot, lake.serving_gold, lake.gold_table)
    return catalog.scan_serving_table(spark, lake.gold_table)


def append_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit rows appended in two runs, the second with a catalog that has
    forgotten the table; every row survives."""
    t = Tables(spark, tables_dir)
    lake = _lake(spark, "append_audit")
    early = F.col("processed_at") < F.lit("2026-02-01T00:00:00Z").cast("timestamp")
    catalog.append_audit(t.batch_audit.filter(early), lake.audit, lake.audit_table)
    spark.sql(f"DROP TABLE IF EXISTS `{lake.audit_table}`")
    catalog.append_audit(t.batch_audit.filter(~early | F.col("processed_at").isNull()), lake.audit, lake.audit_table)
    return catalog.scan_serving_table(spark, lake.audit_table)


def overwrite_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published Gold written to the Gold folder, then replaced by a
    fresh Gold; no partition of the first survives."""
    t = Tables(spark, tables_dir)
    lake = _lake(spark, "overwrite_gold")
    parquet.overwrite_gold(t.gold_snapshot, lake.gold)
    parquet.overwrite_gold(_gold(t), lake.gold)
    return gold_jobs.read_gold(spark, lake)


def publish_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The serving table published twice; readers see the second Gold."""
    t = Tables(spark, tables_dir)
    lake = _lake(spark, "publish_gold")
    catalog.publish_gold(t.gold_snapshot, lake.serving_gold, lake.gold_table)
    cached = catalog.scan_serving_table(spark, lake.gold_table)
    cached.cache().count()
    catalog.publish_gold(_gold(t), lake.serving_gold, lake.gold_table)
    cached.unpersist()
    return catalog.scan_serving_table(spark, lake.gold_table)


def register_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partitions of an external Silver table created before the data arrived."""
    t = Tables(spark, tables_dir)
    lake = _lake(spark, "partitions")
    catalog.register_table(spark, lake.silver_table, lake.silver, SILVER_SCHEMA, ["event_date"])
    parquet.append_silver(t.silver_trips, lake.silver)
    return catalog.register_partitions(spark, lake.silver_table, lake.silver, SILVER_SCHEMA)


def _quarantine_all(t: Tables, lake: Lake) -> DataFrame:
    rejected = quality.filter_invalid(_typed(t)).withColumn("quarantine_batch", batch_id_of("source_file"))
    parquet.write_quarantine_batches(rejected, lake.quarantine)
    return rejected


def replace_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of every file, then the newest batch's replaced by itself."""
    t = Tables(spark, tables_dir)
    lake = _lake(spark, "replace_quarantine")
    rejected = _quarantine_all(t, lake)
    newest = _newest_file(t)
    parquet.replace_quarantine(rejected.filter(F.col("source_file") == newest), lake.quarantine, _stem(newest))
    return parquet.scan_quarantine(spark, lake.quarantine).select(*QUARANTINE_COLUMNS)


def clear_stale_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of every file, then the newest batch cleared as a clean
    retry clears it."""
    t = Tables(spark, tables_dir)
    lake = _lake(spark, "clear_quarantine")
    _quarantine_all(t, lake)
    parquet.clear_stale_quarantine(spark, lake.quarantine, _stem(_newest_file(t)))
    return parquet.scan_quarantine(spark, lake.quarantine).select(*QUARANTINE_COLUMNS)


def land_jsonl_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed file written back as one JSONL file."""
    t = Tables(spark, tables_dir)
    lake = _lake(spark, "land")
    return jsonl.land_jsonl_batches(t.trip_events, lake.landing)


def scan_jsonl_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files written as JSONL and read back with the text schema."""
    t = Tables(spark, tables_dir)
    lake = _lake(spark, "scan_jsonl")
    jsonl.land_jsonl_batches(t.trip_events, lake.landing)
    return jsonl.scan_jsonl_batch(spark, lake.landing, root=lake.root)


# -- jobs -------------------------------------------------------------------


def ingest_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest landed file ingested into a lake seeded with Silver."""
    t = Tables(spark, tables_dir)
    lake = _lake(spark, "ingest")
    _seed(t, lake)
    path = _newest_file(t)
    return ingest_jobs.ingest_batch(spark, lake, _file_lines(t, path), _stem(path), CLOCK)


def rerun_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest landed file ingested twice; returns both audit rows."""
    t = Tables(spark, tables_dir)
    lake = _lake(spark, "rerun")
    _seed(t, lake)
    path = _newest_file(t)
    later = CLOCK + timedelta(hours=1)
    for now in (CLOCK, later):
        ingest_jobs.ingest_batch(spark, lake, _file_lines(t, path), _stem(path), now)
    return logs.read_log(spark, lake.audit, AUDIT_SCHEMA)


def resume_after_failure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The largest file ingested, stopped after the Silver append and rerun;
    returns the Silver rows both runs added."""
    t = Tables(spark, tables_dir)
    lake = _lake(spark, "resume")
    _seed(t, lake)
    path = _largest_file(t)
    first = ingest_jobs.IngestRun(spark, lake, _file_lines(t, path), _stem(path), CLOCK)
    first.prepare()
    first.write("silver")
    later = CLOCK + timedelta(hours=1)
    ingest_jobs.ingest_batch(spark, lake, _file_lines(t, path), _stem(path), later)
    stored = parquet.scan_partitioned_parquet(spark, lake.silver, SILVER_SCHEMA)
    return stored.join(t.silver_trips.select("event_id"), "event_id", "left_anti").select(*SILVER_COLUMNS)


def backfill_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All discovered files ingested in one bulk job over a seeded Silver."""
    t = Tables(spark, tables_dir)
    lake = _lake(spark, "backfill")
    _seed(t, lake)
    return ingest_jobs.backfill_batches(spark, lake, _landing(t), CLOCK).select(*SILVER_COLUMNS)


def check_silver_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uniqueness gate over Silver after a bulk backfill."""
    t = Tables(spark, tables_dir)
    lake = _lake(spark, "unique")
    _seed(t, lake)
    ingest_jobs.backfill_batches(spark, lake, _landing(t), CLOCK)
    return gates.check_silver_unique(parquet.scan_partitioned_parquet(spark, lake.silver, SILVER_SCHEMA))


def refresh_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold rebuilt from Silver, written and published."""
    t = Tables(spark, tables_dir)
    lake = _lake(spark, "refresh_gold")
    _seed(t, lake)
    gold_jobs.refresh_gold(spark, lake)
    return catalog.scan_serving_table(spark, lake.gold_table)


def refresh_gold_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold updated for the dates the newest file's new events touch."""
    t = Tables(spark, tables_dir)
    lake = _lake(spark, "gold_incremental")
    _seed(t, lake)
    gold_jobs.refresh_gold(spark, lake)
    path = _newest_file(t)
    run = ingest_jobs.IngestRun(spark, lake, _file_lines(t, path), _stem(path), CLOCK)
    run.run()
    gold_jobs.refresh_gold_for_rows(spark, lake, run.new_rows)
    return gold_jobs.read_gold(spark, lake)


def process_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest pending batch taken through a full recorded run."""
    t = Tables(spark, tables_dir)
    lake = _lake(spark, "process")
    _seed(t, lake, audit=True, attempts=True)
    return process_jobs.process_batch(spark, lake, _landing(t), CLOCK)


def process_until_idle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pending batch processed, newest first, until none is left."""
    t = Tables(spark, tables_dir)
    lake = _lake(spark, "until_idle")
    _seed(t, lake, audit=True, attempts=True)
    return process_jobs.process_until_idle(spark, lake, _landing(t), CLOCK)


