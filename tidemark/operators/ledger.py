"""Batch discovery, the audit log and the attempt ledger.

Ledger questions (what ran last, what is pending, what is stale) are answered
with window ranking and anti-joins over the whole ledger, so one call covers
every batch at once.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import lit_timestamp, minutes_between
from tidemark.model import (
    ACCEPTED_AUDIT_STATUSES,
    ATTEMPT_COLUMNS,
    AUDIT_COLUMNS,
    COMPLETED_ATTEMPT_STATUSES,
    LANDING_PREFIX,
    MAX_REASON_CHARS,
    STALE_MINUTES,
)
from tidemark.operators.gates import audit_reason


class NoBatchFilesError(RuntimeError):
    """The landing folder holds no file with a valid batch name."""


class NothingPendingError(RuntimeError):
    """Every discovered batch is already completed."""


class NoRunningAttemptError(RuntimeError):
    """No outcome matched an attempt that is still RUNNING."""


BATCH_STEM_PATTERN = r"^batch_[0-9]{8}_[0-9]{6}\z"

# Checks of a landing path, in order, with the error each one reports.
PATH_ERRORS = {
    "prefix": "path does not start with the landing prefix",
    "nested": "file is in a sub-folder of the landing folder",
    "extension": "file name does not end with '.jsonl'",
    "stem_prefix": "file name does not start with 'batch_'",
    "stem_format": "file name is not batch_YYYYMMDD_HHMMSS",
    "timestamp": "batch time is not a real date and time",
}


def parse_batch_path(listing: DataFrame, prefix: str = LANDING_PREFIX, path_col: str = "path") -> DataFrame:
    """Validate each path as a batch file name; extract id and UTC time.

    Nothing is trimmed or case-folded. The first failed check names the error.
    """
    p = F.col(path_col)
    rest = F.substring(p, len(prefix) + 1, 1 << 30)
    stem = F.regexp_replace(rest, r"\.jsonl\z", "")
    digits = F.substring(stem, len("batch_") + 1, 15)
    ts = F.try_to_timestamp(F.concat(digits, F.lit("Z")), F.lit("yyyyMMdd_HHmmssX"))
    checks: list[tuple[str, Column]] = [
        ("prefix", ~F.coalesce(p.startswith(prefix), F.lit(False))),
        ("nested", rest.contains("/")),
        ("extension", ~rest.endswith(".jsonl")),
        ("stem_prefix", ~stem.startswith("batch_")),
        ("stem_format", ~stem.rlike(BATCH_STEM_PATTERN)),
        ("timestamp", ts.isNull()),
    ]
    error: Column = F.lit(None).cast("string")
    for name, failed in reversed(checks):
        error = F.when(failed, F.lit(f"{name}: {PATH_ERRORS[name]}")).otherwise(error)
    parsed = listing.withColumn("error", error)
    ok = F.col("error").isNull()
    return parsed.select(
        p.alias("path"),
        F.when(ok, stem).alias("batch_id"),
        F.when(ok, ts).alias("batch_ts"),
        ok.alias("accepted"),
        "error",
    )


def discover_batches(listing: DataFrame, prefix: str = LANDING_PREFIX, require: bool = True) -> DataFrame:
    """Landed files with valid batch names, empty files included.

    With ``require`` the call fails when no file qualifies, rather than
    returning an empty result that would look like an idle lake.
    """
    found = parse_batch_path(listing, prefix).filter("accepted").select("path", "batch_id", "batch_ts")
    if require and found.isEmpty():
        raise NoBatchFilesError(f"no batch files under {prefix}")
    return found


def latest_attempt(attempts: DataFrame) -> DataFrame:
    """Newest attempt per batch: latest start, then greatest attempt id."""
    w = Window.partitionBy("batch_id").orderBy(F.col("started_at").desc_nulls_last(), F.col("attempt_id").desc_nulls_last())
    return attempts.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").select(*ATTEMPT_COLUMNS)


def latest_audit(audit: DataFrame) -> DataFrame:
    """Newest audit row per batch; ties broken by status and then the counts."""
    order = ["processed_at", "status", "bronze_records", "valid_records", "invalid_records", "silver_records"]
    w = Window.partitionBy("batch_id").orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return audit.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").select(*AUDIT_COLUMNS)


def _successful_status(c: Column) -> Column:
    return F.upper(c).isin(*ACCEPTED_AUDIT_STATUSES)


def audited_without_attempt(audit: DataFrame, attempts: DataFrame) -> DataFrame:
    """Batches whose latest audit succeeded (any case) and that never ran an attempt."""
    ok = latest_audit(audit).filter(_successful_status(F.col("status"))).select("batch_id")
    return ok.join(attempts.select("batch_id"), "batch_id", "left_anti")


def completed_batches(attempts: DataFrame, audit: DataFrame) -> DataFrame:
    """Batches to skip: latest attempt SUCCESS or RUNNING, or audited without attempt.

    A latest FAILED attempt overrides a successful audit, because such a batch
    has an attempt and so never reaches the audited-without-attempt branch.
    Both ledgers are folded by batch in one aggregation.
    """
    nothing = F.lit(None)
    order = ["processed_at", "status", "bronze_records", "valid_records", "invalid_records", "silver_records"]
    runs = attempts.select("batch_id", F.struct("started_at", "attempt_id", "status").alias("run"))
    audits = audit.select("batch_id", F.struct(*order).alias("audited"))
    both = runs.withColumn("audited", nothing.cast(audits.schema["audited"].dataType)).unionByName(
        audits.withColumn("run", nothing.cast(runs.schema["run"].dataType))
    )
    latest = both.groupBy("batch_id").agg(F.max("run").alias("run"), F.max("audited").alias("audited"))
    audited_only = F.col("run").isNull() & _successful_status(F.col("audited.status"))
    return latest.filter(F.col("run.status").isin(*COMPLETED_ATTEMPT_STATUSES) | audited_only).select("batch_id")


def pending_batches(discovered: DataFrame, completed: DataFrame) -> DataFrame:
    """Discovered batch files whose batch is not completed."""
    return discovered.join(completed.select("batch_id"), "batch_id", "left_anti").select("path", "batch_id", "batch_ts")


def next_batch(pending: DataFrame) -> DataFrame:
    """The newest pending batch; fails when nothing is pending."""
    top = pending.orderBy(F.col("batch_id").desc(), F.col("path").desc()).limit(1)
    if top.isEmpty():
        raise NothingPendingError("no pending batch")
    return top


def batch_audit_lookup(audit: DataFrame, batch_id: str) -> DataFrame:
    """The most recent audit row of one batch; zero rows if it has none."""
    return latest_audit(audit.filter(F.col("batch_id") == F.lit(batch_id)))


def stale_attempts(attempts: DataFrame, as_of: datetime, minutes: int = STALE_MINUTES) -> DataFrame:
    """Batches whose latest attempt is RUNNING and more than ``minutes`` old.

    Age is whole minutes, truncated. Oldest first. Nothing is changed.
    """
    latest = latest_attempt(attempts).filter(F.col("status") == "RUNNING")
    aged = latest.withColumn("age_minutes", minutes_between("started_at", lit_timestamp(as_of)))
    return aged.filter(F.col("age_minutes") > minutes).orderBy("started_at", "batch_id").select(
        "batch_id", "attempt_id", "started_at", "age_minutes"
    )


def check_audit(attempts: DataFrame, audit: DataFrame) -> DataFrame:
    """Verdict per attempted batch on its latest audit row; first failure wins."""
    batches = attempts.select("batch_id").distinct()
    la = latest_audit(audit).withColumn("_present", F.lit(True))
    reason = audit_reason(F.col("_present"))
    return batches.join(la, "batch_id", "left").select(
        "batch_id", reason.isNull().alias("passed"), reason.alias("reason")
    )


def new_attempt_rows(batches: DataFrame, now: datetime | Column) -> DataFrame:
    """A RUNNING ledger row with a fresh UUID for each batch.

    The ids are random: materialize the rows (see ``sources.catalog``) before
    using them more than once.
    """
    return batches.select(
        F.expr("uuid()").alias("attempt_id"),
        "batch_id",
        F.lit("RUNNING").alias("status"),
        lit_timestamp(now).alias("started_at"),
        F.lit(None).cast("timestamp").alias("finished_at"),
        F.lit(None).cast("string").alias("failure_reason"),
    )


TERMINAL_STATUSES = ["SUCCESS", "FAILED"]


def closing_rows(current: DataFrame, outcomes: DataFrame, now: datetime | Column) -> tuple[DataFrame, DataFrame]:
    """Terminal rows for outcomes of RUNNING attempts, and the refused outcomes.

    ``outcomes`` has ``attempt_id``, ``status`` and ``failure_reason``. Only
    attempts still RUNNING are closed; reasons are cut to 4,000 characters.
    """
    running = current.filter(F.col("status") == "RUNNING").select("attempt_id", "batch_id", "started_at")
    valid = outcomes.filter(F.col("status").isin(*TERMINAL_STATUSES))
    closed = valid.join(running, "attempt_id", "inner").select(
        "attempt_id",
        "batch_id",
        "status",
        "started_at",
        lit_timestamp(now).alias("finished_at"),
        F.substring("failure_reason", 1, MAX_REASON_CHARS).alias("failure_reason"),
    )
    refused = outcomes.join(closed.select("attempt_id"), "attempt_id", "left_anti")
    return closed, refused


def attempt_current_state(log: DataFrame) -> DataFrame:
    """Current state per attempt from the append-only ledger log.

    The earliest-recorded terminal row wins; otherwise the RUNNING row.
    """
    order = [
        (F.col("status") == "RUNNING").asc(),
        F.col("recorded_at").asc_nulls_last(),
        F.col("finished_at").asc_nulls_last(),
        F.col("status").asc(),
        F.col("failure_reason").asc_nulls_first(),
    ]
    w = Window.partitionBy("attempt_id").orderBy(*order)
    return log.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").select(*ATTEMPT_COLUMNS)


def ledger_health(
    listing: DataFrame,
    attempts: DataFrame,
    audit: DataFrame,
    as_of: datetime,
    prefix: str = LANDING_PREFIX,
    minutes: int = STALE_MINUTES,
) -> DataFrame:
    """One row per batch known to the ledgers or the landing folder.

    Each source contributes tagged per-batch rows that one aggregation folds
    together, so the report costs a single shuffle on batch id.
    """
    discovered = discover_batches(listing, prefix, require=False)
    pending = pending_batches(discovered, completed_batches(attempts, audit))
    none_s = F.lit(None).cast("string")
    none_b = F.lit(None).cast("boolean")
    none_l = F.lit(None).cast("long")

    def part(df: DataFrame, **cols: Column) -> DataFrame:
        base = {
            "attempts": none_l,
            "latest_attempt_status": none_s,
            "latest_audit_status": none_s,
            "stale": none_b,
            "audit_reason": none_s,
            "landed": none_b,
            "pending": none_b,
        }
        base.update(cols)
        return df.select("batch_id", *[v.alias(k) for k, v in base.items()])

    parts = [
        part(attempts, attempts=F.lit(1).cast("long")),
        part(latest_attempt(attempts), latest_attempt_status=F.col("status")),
        part(latest_audit(audit), latest_audit_status=F.col("status")),
        part(stale_attempts(attempts, as_of, minutes), stale=F.lit(True)),
        part(check_audit(attempts, audit), audit_reason=F.col("reason")),
        part(discovered, landed=F.lit(True)),
        part(pending, pending=F.lit(True)),
    ]
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)
    return allp.groupBy("batch_id").agg(
        F.coalesce(F.sum("attempts"), F.lit(0)).cast("long").alias("attempts"),
        F.max("latest_attempt_status").alias("latest_attempt_status"),
        F.max("latest_audit_status").alias("latest_audit_status"),
        F.coalesce(F.max("stale"), F.lit(False)).alias("stale"),
        F.max("audit_reason").alias("audit_reason"),
        F.coalesce(F.max("landed"), F.lit(False)).alias("landed"),
        F.coalesce(F.max("pending"), F.lit(False)).alias("pending"),
    )
