"""The attempt ledger as an append-only log in the lake.

Opening an attempt appends a RUNNING row; closing it appends a terminal row.
The current state of each attempt is derived from the log, so no table is
ever updated in place and every earlier row stays readable.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.model import ATTEMPT_COLUMNS, ATTEMPT_LOG_SCHEMA, Lake
from tidemark.operators.ledger import NoRunningAttemptError, attempt_current_state, closing_rows, new_attempt_rows
from tidemark.sources.catalog import append_table, materialize
from tidemark.sources.logs import read_log


def read_attempt_log(spark: SparkSession, lake: Lake) -> DataFrame:
    return read_log(spark, lake.attempts, ATTEMPT_LOG_SCHEMA)


def current_attempts(spark: SparkSession, lake: Lake) -> DataFrame:
    """One row per attempt: its latest known state."""
    return attempt_current_state(read_attempt_log(spark, lake))


def seed_attempts(ledger: DataFrame, lake: Lake) -> None:
    """Load existing ledger rows (one per attempt) into an empty log."""
    rows = ledger.select(*ATTEMPT_COLUMNS).withColumn("recorded_at", F.coalesce("finished_at", "started_at"))
    append_table(rows, lake.attempts)


def open_attempts(batches: DataFrame, lake: Lake, now: datetime | Column) -> DataFrame:
    """Append a RUNNING attempt with a new UUID for each batch.

    ``now`` may be a column of ``batches`` that gives each its own time. The rows are checkpointed before they are appended, so the returned ids
    are the stored ones and stay the same on every read.
    """
    rows = materialize(new_attempt_rows(batches, now))
    append_table(rows.withColumn("recorded_at", F.col("started_at")), lake.attempts)
    return rows


def close_attempts(spark: SparkSession, lake: Lake, outcomes: DataFrame, now: datetime | Column) -> DataFrame:
    """Close RUNNING attempts with their outcomes; return refused outcomes.

    ``now`` may be ``started_at``, for attempts that have a time of their own.
    Outcomes for attempts that are not RUNNING change nothing. A call in which
    no outcome matches a RUNNING attempt fails and leaves the ledger as it was.
    The closing rows are checkpointed before the append, so the refused
    outcomes, computed against them, do not change once the ledger grows.
    """
    current = current_attempts(spark, lake)
    closed, refused = closing_rows(current, outcomes, now)
    closed = materialize(closed)
    if closed.isEmpty():
        raise NoRunningAttemptError("no outcome matches a RUNNING attempt")
    append_table(closed.withColumn("recorded_at", F.col("finished_at")), lake.attempts)
    return refused


def open_attempt(spark: SparkSession, lake: Lake, batch_id: str, now: datetime) -> str:
    """Append a RUNNING attempt of one batch; returns its id."""
    attempt = str(uuid.uuid4())
    append_table(spark.createDataFrame([(attempt, batch_id, "RUNNING", now, None, None, now)], ATTEMPT_LOG_SCHEMA), lake.attempts)
    return attempt


def close_attempt(spark: SparkSession, lake: Lake, attempt: str, status: str, reason: str | None, now: datetime) -> None:
    """Close one RUNNING attempt; only its own rows of the log are read."""
    own = attempt_current_state(read_attempt_log(spark, lake).filter(F.col("attempt_id") == attempt)).collect()
    if not own or own[0]["status"] != "RUNNING":
        raise NoRunningAttemptError(f"attempt {attempt} is not RUNNING")
    append_table(spark.createDataFrame([(attempt, own[0]["batch_id"], status, own[0]["started_at"], now, reason, now)], ATTEMPT_LOG_SCHEMA), lake.attempts)
