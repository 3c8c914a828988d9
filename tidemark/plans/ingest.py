"""Bronze to Silver: ingest one batch file, or many at once.

A run types and validates the batch, checks that every line is classified, replaces
the batch's quarantine and stages its new events. Then it writes those to Silver
and to the id index, and its audit row. A record (see ``commits``) lets the next run
finish one that was stopped anywhere, with every row and its one audit row.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import batch_id_of, lit_timestamp, utc_date
from tidemark.model import LANDING_PREFIX, SILVER_COLUMNS, SILVER_SCHEMA, Lake
from tidemark.operators.dedup import dedup_batch, first_copy_per_event, known_among, new_events
from tidemark.operators.gates import GateFailedError
from tidemark.operators.ledger import discover_batches, parse_batch_path
from tidemark.operators.metrics import audit_record, file_batch_counts, file_totals
from tidemark.operators.quality import classify, derive_event_date, enforce_types
from tidemark.plans.commits import Commit, carry_out, change_silver, finish, finish_interrupted, newest_commit
from tidemark.session import at_once, delete_at_exit
from tidemark.sources.catalog import append_audit, materialize
from tidemark.sources.id_index import id_part, index_parts, stored_ids
from tidemark.sources.jsonl import scan_jsonl_lines
from tidemark.sources.parquet import append_silver, clear_stale_quarantine, replace_quarantine, scan_partitioned_parquet, scan_quarantine, write_quarantine_batches


class IngestRun:
    """One ingest of one batch; the steps can also be called one by one.

    ``run_id`` names the run. A run that the lake has recorded under the same name
    is not done again, which makes a replay harmless.
    """

    def __init__(self, spark: SparkSession, lake: Lake, lines: DataFrame, batch_id: str, now: datetime, run_id: str | None = None):
        self.spark = spark
        self.lake = lake
        self.lines = lines
        self.batch_id = batch_id
        self.now = now
        self.run_id = run_id or uuid.uuid4().hex
        self.commit: Commit | None = None

    def prepare(self) -> Commit:
        """Type and classify the batch, replace its quarantine and stage its new
        events; fail before any write if a line is not classified exactly once."""
        spark, lake = self.spark, self.lake
        finish_interrupted(spark, lake)
        before = newest_commit(spark, lake)
        parts = index_parts(spark, lake)
        lines = derive_event_date(classify(enforce_types(self.lines))).persist(StorageLevel.MEMORY_AND_DISK)
        kept = dedup_batch(lines.filter("is_valid"))
        ids = kept.agg(F.count(F.lit(1)).alias("dedup"), F.collect_set(id_part(parts)).alias("parts"))
        found = file_totals(lines).join(ids).first()
        bronze, valid, invalid = found["bronze_records"], found["valid_records"], found["invalid_records"]
        if bronze != valid + invalid:
            raise GateFailedError(f"check_classification failed for {self.batch_id}: bronze {bronze} != valid {valid} + invalid {invalid}")
        # Only the parts of the index that the batch's ids fall in are read.
        staged = f"{lake.commit}/{uuid.uuid4().hex}"
        known = known_among(kept, stored_ids(spark, lake, found["parts"]))
        new = new_events(kept, known, self.now).select(*SILVER_COLUMNS)
        at_once(lambda: new.write.parquet(staged), lambda: self._quarantine(lines.filter("NOT is_valid"), invalid))
        lines.unpersist()
        dates = spark.read.schema(SILVER_SCHEMA).parquet(staged).groupBy("event_date").count().collect()
        self.commit = Commit(
            run=self.run_id,
            batch_id=self.batch_id,
            now=self.now.isoformat(),
            staged=staged,
            bronze=bronze,
            valid=valid,
            invalid=invalid,
            dedup=found["dedup"],
            new=sum(r["count"] for r in dates),
            dates=sorted(r["event_date"].isoformat() for r in dates),
            gold_behind=before is None or not before.in_gold,
        )
        self.commit.save(spark, lake)
        return self.commit

    def _quarantine(self, rejected: DataFrame, count: int) -> None:
        if count:
            replace_quarantine(rejected, self.lake.quarantine, self.batch_id)
        else:
            clear_stale_quarantine(self.spark, self.lake.quarantine, self.batch_id)

    def write(self, name: str) -> None:
        """One of the writes named in ``commits.WRITES``."""
        carry_out(self.spark, self.lake, self.commit, name)

    @property
    def new_rows(self) -> DataFrame:
        return self.commit.new_rows(self.spark)

    def run(self) -> DataFrame:
        """All steps in order; returns the audit row.

        An ingest that was stopped halfway is finished first. If it was of this
        batch, that is all there is to do.
        """
        before = newest_commit(self.spark, self.lake)
        interrupted = finish_interrupted(self.spark, self.lake)
        if interrupted and interrupted.batch_id == self.batch_id:
            self.commit = interrupted
        elif before and before.run == self.run_id:
            self.commit = before
        else:
            self.prepare()
            # Ids come after their rows, since the index may be built anew from Silver.
            at_once(lambda: [self.write("silver"), self.write("ids")], lambda: self.write("audit"))
            finish(self.spark, self.lake, self.commit)
            delete_at_exit(self.spark, self.commit.staged)
        return self.commit.audit_row(self.spark)


def ingest_batch(spark: SparkSession, lake: Lake, lines: DataFrame, batch_id: str, now: datetime) -> DataFrame:
    """Ingest one batch's raw lines into the lake; returns its audit row."""
    return IngestRun(spark, lake, lines, batch_id, now).run()


def ingest_file(spark: SparkSession, lake: Lake, path: str, now: datetime, prefix: str = LANDING_PREFIX) -> DataFrame:
    """Ingest one landed batch file given by its path relative to the lake root.

    The path must be a valid batch name (see ``parse_batch_path``); the batch
    id is taken from the file name, not from the events. Returns the audit row.
    """
    parsed = parse_batch_path(spark.createDataFrame([(path,)], "path string"), prefix).first()
    if not parsed["accepted"]:
        raise ValueError(f"not a batch path: {path!r}: {parsed['error']}")
    lines = scan_jsonl_lines(spark, [lake.location(path)], root=lake.root)
    return ingest_batch(spark, lake, lines, parsed["batch_id"], now)


class BulkIngest:
    """One ingest of many batches, with the result of ingesting them one by one.

    ``batches`` has the path and batch_id of each. They count as ingested in
    ascending batch-id order, or ``newest_first``. ``now`` is the time of all of them,
    or a column of ``batches`` that gives each its own.
    """

    def __init__(self, spark: SparkSession, lake: Lake, landing, batches: DataFrame, now: datetime | Column, newest_first: bool = False):
        self.spark = spark
        self.lake = lake
        self.landing = landing
        self.batches = batches
        self.now = now
        self.newest_first = newest_first

    def prepare(self) -> DataFrame:
        """Type and classify the lines and stage the new events; writes nothing to Silver,
        the quarantine or the audit log. Returns the staged rows."""
        spark, lake = self.spark, self.lake
        change_silver(spark, lake)
        lines = self.landing.lines(self.batches)
        classified = derive_event_date(classify(enforce_types(lines))).withColumn("file_batch_id", batch_id_of("source_file"))
        # Stored, not cached: the lines of many batches would crowd the executors' memory.
        self.classified = materialize(classified)
        self.per_file = materialize(file_batch_counts(self.classified))
        bad = self.per_file.filter(F.col("bronze_records") != F.col("valid_records") + F.col("invalid_records")).limit(20).collect()
        if bad:
            raise GateFailedError(f"check_classification failed: {[r.asDict() for r in bad]}")
        silver = scan_partitioned_parquet(spark, lake.silver, SILVER_SCHEMA)
        fresh = dedup_batch(self.classified.filter("is_valid")).join(silver.select("event_id"), "event_id", "left_anti")
        batch = F.col("file_batch_id")
        order = (batch.desc() if self.newest_first else batch.asc(), "event_timestamp", "line_no")
        first = first_copy_per_event(fresh.withColumn("file_batch_id", batch_id_of("source_file")), order)
        if isinstance(self.now, Column):
            times = self.batches.select(F.col("path").alias("source_file"), self.now.alias("ingestion_timestamp"))
            stamped = first.join(times, "source_file")
        else:
            stamped = first.withColumn("ingestion_timestamp", lit_timestamp(self.now))
        self.new_rows = materialize(stamped.withColumn("event_date", utc_date("event_timestamp")).select(*SILVER_COLUMNS, "file_batch_id"))
        return self.new_rows

    def write(self) -> None:
        """Append the new events, replace the batches' quarantine and add their audit rows."""
        spark, lake = self.spark, self.lake
        # Empty files have no lines to count, but their runs are recorded too.
        counts = self.batches.withColumnRenamed("path", "source_file").join(self.per_file.drop("batch_id"), "source_file", "left").na.fill(0)
        append_silver(self.new_rows, lake.silver)
        rejected = self.classified.filter(~F.col("is_valid")).withColumn("quarantine_batch", F.col("file_batch_id"))
        old = scan_quarantine(spark, lake.quarantine).join(self.batches, F.col("quarantine_batch") == self.batches["batch_id"], "left_semi")
        write_quarantine_batches(rejected, lake.quarantine, emptied=materialize(old.select("quarantine_batch").distinct()))
        append_audit(audit_record(counts, self.now), lake.audit, lake.audit_table)


def backfill_batches(spark: SparkSession, lake: Lake, landing, now: datetime) -> DataFrame:
    """Ingest every discovered batch in one bulk job, as if one by one in
    ascending batch-id order.

    Each event id new to Silver is stored once, from the file with the
    smallest batch id, then the earliest time, then the lowest line. Every
    file gets its audit row and its quarantine. Rerunning after a stop adds
    no duplicates: ids already in Silver are skipped. Returns the Silver rows
    this run appended, each with the ``file_batch_id`` that brought it.
    """
    discovered = discover_batches(landing.listing(), landing.prefix)
    run = BulkIngest(spark, lake, landing, discovered.select("path", "batch_id"), now)
    new_rows = run.prepare()
    run.write()
    return new_rows
