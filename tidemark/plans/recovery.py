"""Settle attempts that a crash left RUNNING."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.model import ATTEMPT_SCHEMA, AUDIT_SCHEMA, Lake
from tidemark.operators.ledger import check_audit, latest_audit, stale_attempts
from tidemark.plans.attempts import close_attempts, current_attempts
from tidemark.plans.gold import refresh_gold
from tidemark.sources.catalog import materialize
from tidemark.sources.logs import read_log


INTERRUPTED = "interrupted: no sound audit row since the attempt started"


def recover_attempts(spark: SparkSession, lake: Lake, now: datetime) -> DataFrame:
    """Close every stale attempt; returns the settled ones as the ledger has them.

    An attempt ends as SUCCESS when its batch has a sound audit row written
    since the attempt started, else as FAILED, so that the batch is run again.
    Gold is rebuilt before any SUCCESS is recorded, since the crash may have
    come before the batch reached Gold.
    """
    current, audit = current_attempts(spark, lake), read_log(spark, lake.audit, AUDIT_SCHEMA)
    stale = stale_attempts(current, now)
    verdicts = check_audit(stale, audit).join(latest_audit(audit).select("batch_id", "processed_at"), "batch_id", "left")
    done = F.col("passed") & F.coalesce(F.col("processed_at") >= F.col("started_at"), F.lit(False))
    reason = F.when(~done, F.lit(INTERRUPTED))
    outcomes = materialize(
        stale.join(verdicts, "batch_id").select("attempt_id", F.when(done, "SUCCESS").otherwise("FAILED").alias("status"), reason.alias("failure_reason"))
    )
    if outcomes.isEmpty():
        return spark.createDataFrame([], ATTEMPT_SCHEMA)
    if not outcomes.filter("status = 'SUCCESS'").isEmpty():
        refresh_gold(spark, lake)
    close_attempts(spark, lake, outcomes, now)
    return current_attempts(spark, lake).join(outcomes.select("attempt_id"), "attempt_id", "left_semi")
