"""Run the next batch end to end, recording the attempt in the ledger.

``process_batch`` takes a given batch, or the newest pending one, through an
attempt: ingest, partition registration, Gold and its publication,
reconciliation, and the audit and Gold checks. Gold and its reconciliation cost as
much as the dates that the batch touches, not as all of Silver. It stops at the first failure
and closes the attempt as SUCCESS or FAILED. If nothing is pending it fails
without opening an attempt.
"""

from __future__ import annotations

import logging
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.model import AUDIT_SCHEMA, MAX_REASON_CHARS, SILVER_SCHEMA, Lake
from tidemark.operators.gates import check_gold, require
from tidemark.operators.ledger import (
    NothingPendingError,
    check_audit,
    completed_batches,
    discover_batches,
    parse_batch_path,
    pending_batches,
)
from tidemark.operators.metrics import gold_totals, zone_partials
from tidemark.plans.attempts import close_attempt, close_attempts, current_attempts, open_attempt, open_attempts
from tidemark.plans.gold import refresh_gold, update_gold, verify_gold
from tidemark.plans.ingest import BulkIngest, IngestRun
from tidemark.session import at_once
from tidemark.sources.catalog import register_dates, register_partitions, scan_serving_table
from tidemark.sources.logs import read_log

OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("failure_reason", T.StringType()),
    ]
)


ORDER_SCHEMA = "batch_id string, status string, run_order int"

# Path, batch id and time of a run.
Run = tuple[str, str, datetime]

log = logging.getLogger(__name__)


class LedgerUpdateError(RuntimeError):
    """Recording an attempt's outcome failed."""


def read_audit(spark: SparkSession, lake: Lake) -> DataFrame:
    return read_log(spark, lake.audit, AUDIT_SCHEMA)


def pending_paths(spark: SparkSession, lake: Lake, landing) -> list[tuple[str, str]]:
    """(path, batch id) of every landed batch that still has to run, newest first."""
    listing = landing.listing()
    discovered = discover_batches(listing, landing.prefix, require=False)
    completed = completed_batches(current_attempts(spark, lake), read_audit(spark, lake))
    found = pending_batches(discovered, completed).orderBy(F.col("batch_id").desc(), F.col("path").desc()).collect()
    if not found:
        # Tells an idle lake from an empty landing folder.
        discover_batches(listing, landing.prefix, require=True)
    return [(r["path"], r["batch_id"]) for r in found]


def choose_batch(spark: SparkSession, lake: Lake, landing, path: str | None) -> tuple[str, str]:
    """The (path, batch id) to run: the given path, or the newest pending one."""
    if path is None:
        found = pending_paths(spark, lake, landing)
        if not found:
            raise NothingPendingError("no pending batch")
        return found[0]
    parsed = parse_batch_path(spark.createDataFrame([(path,)], "path string"), landing.prefix).first()
    if not parsed["accepted"]:
        raise ValueError(f"not a batch path: {path!r}: {parsed['error']}")
    return path, parsed["batch_id"]


def _run_steps(spark: SparkSession, lake: Lake, landing, path: str, batch_id: str, now: datetime) -> None:
    run = IngestRun(spark, lake, landing.lines([path]), batch_id, now)
    run.run()
    register_dates(spark, lake.silver_table, lake.silver, SILVER_SCHEMA, run.commit.event_dates)
    dates = update_gold(spark, lake, run.commit)
    attempts = spark.createDataFrame([(batch_id,)], "batch_id string")
    audit = check_audit(attempts, read_audit(spark, lake).filter(F.col("batch_id") == F.lit(batch_id)))
    gold = check_gold(gold_totals(scan_serving_table(spark, lake.gold_table)))
    verdicts = [v.select(F.lit(gate).alias("gate"), "passed", "reason") for gate, v in (("check_audit", audit), ("check_gold", gold))]
    at_once(lambda: verify_gold(spark, lake, dates=dates), lambda: require(verdicts[0].union(verdicts[1]), "the last checks"))


def process_batch(spark: SparkSession, lake: Lake, landing, now: datetime, path: str | None = None) -> DataFrame:
    """Process one batch; returns (batch_id, status, failure_reason).

    With ``path`` the ledger is not consulted, which is how a batch is rerun.
    A failure closes the attempt as FAILED with the error text cut to 4,000
    characters; if recording the outcome fails too, an error is raised whose
    cause is the original failure.
    """
    outcome = _recorded_run(spark, lake, landing, *choose_batch(spark, lake, landing, path), now)
    return spark.createDataFrame([outcome], OUTCOME_SCHEMA)


def _recorded_run(spark: SparkSession, lake: Lake, landing, path: str, batch_id: str, now: datetime) -> tuple[str, str, str | None]:
    attempt = open_attempt(spark, lake, batch_id, now)
    status, reason, failure = "SUCCESS", None, None
    try:
        _run_steps(spark, lake, landing, path, batch_id, now)
    except Exception as e:
        status, reason, failure = "FAILED", f"{type(e).__name__}: {e}"[:MAX_REASON_CHARS], e
    try:
        close_attempt(spark, lake, attempt, status, reason, now)
    except Exception as close_error:
        if failure is not None:
            raise LedgerUpdateError(f"batch {batch_id} failed and recording FAILED also failed: {close_error}") from failure
        raise LedgerUpdateError(f"batch {batch_id} succeeded but recording SUCCESS failed: {close_error}") from close_error
    return batch_id, status, reason


def _recorded_bulk(spark: SparkSession, lake: Lake, landing, runs: list[Run]) -> list[tuple[str, str]]:
    """Take many batches through one ingest and one update of Gold, with an attempt for each.

    Whatever is wrong with a batch shows before anything is written or recorded. The
    runs are then halved until that batch runs alone, and the first failure ends them.
    Returns (batch id, status) of the batches that ran.
    """
    if len(runs) == 1:
        return [_recorded_run(spark, lake, landing, *runs[0])[:2]]
    batches = spark.createDataFrame(runs, "path string, batch_id string, now timestamp")
    ingest = BulkIngest(spark, lake, landing, batches, F.col("now"), newest_first=True)
    try:
        # Gold's sums fail for a value that is too large for them.
        zone_partials(ingest.prepare()).write.format("noop").mode("overwrite").save()
    except Exception as e:
        log.warning("%d batches cannot be ingested together: %s", len(runs), e)
        half = len(runs) // 2
        done = _recorded_bulk(spark, lake, landing, runs[:half])
        return done if done[-1][1] != "SUCCESS" else done + _recorded_bulk(spark, lake, landing, runs[half:])
    attempts = open_attempts(batches, lake, F.col("now"))
    status, reason, failure = "SUCCESS", None, None
    try:
        ingest.write()
        register_partitions(spark, lake.silver_table, lake.silver, SILVER_SCHEMA)
        refresh_gold(spark, lake)
        require(check_audit(batches, read_audit(spark, lake)), "check_audit")
        require(check_gold(gold_totals(scan_serving_table(spark, lake.gold_table))), "check_gold")
        verify_gold(spark, lake)
    except Exception as e:
        status, reason, failure = "FAILED", f"{type(e).__name__}: {e}"[:MAX_REASON_CHARS], e
    outcomes = attempts.select("attempt_id", F.lit(status).alias("status"), F.lit(reason).cast("string").alias("failure_reason"))
    try:
        close_attempts(spark, lake, outcomes, F.col("started_at"))
    except Exception as close_error:
        raise LedgerUpdateError(f"recording {status} of {len(runs)} batches failed: {close_error}") from (failure or close_error)
    return [(batch_id, status) for _, batch_id, _ in runs]


def process_until_idle(spark: SparkSession, lake: Lake, landing, start: datetime, step: timedelta = timedelta(minutes=5)) -> DataFrame:
    """Process all pending batches, as if the newest one again and again until none is pending.

    The newest runs alone, which shows that Gold can be built and checked; the others
    share their Spark jobs, so that the time grows with their lines and not with
    their number. The ledger is asked again after those, for batches that landed
    meanwhile. Each run gets a later clock, later also than every recorded attempt, or a
    failure dated after it would keep its batch pending. Stops at the first failed run
    and reports it. Returns (batch_id, status, run_order).
    """
    start = start if start.tzinfo else start.replace(tzinfo=timezone.utc)
    newest = current_attempts(spark, lake).agg(F.unix_micros(F.max("started_at"))).first()[0]
    if newest is not None:
        start = max(start, datetime.fromtimestamp(0, timezone.utc) + timedelta(microseconds=newest) + step)
    done: list[tuple[str, str]] = []
    while (not done or done[-1][1] == "SUCCESS") and (waiting := pending_paths(spark, lake, landing)):
        runs = [(path, batch_id, start + step * (len(done) + i)) for i, (path, batch_id) in enumerate(waiting)]
        for some in (runs[:1], runs[1:]):
            if some and (not done or done[-1][1] == "SUCCESS"):
                done += _recorded_bulk(spark, lake, landing, some)
    return spark.createDataFrame([(*run, i) for i, run in enumerate(done, 1)], ORDER_SCHEMA)
