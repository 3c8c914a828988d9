"""The record of the newest ingest, which lets a stopped one be finished.

An ingest changes Silver, the id index and the audit log, and may stop between any
two of them. So it first stages its new events, then writes this record, and from
then on it will be finished: the next ingest of any batch writes what may be
missing, from the staged rows, and leaves out what is there. Before the record
exists, at most the batch's own quarantine has changed, which every try replaces.

One ingest runs at a time, so only the newest can be unfinished and one small file
is enough.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import lit_timestamp
from tidemark.model import AUDIT_SCHEMA, SILVER_SCHEMA, Lake
from tidemark.plans.rewrites import carry_out_rewrite, unfinished_rewrite
from tidemark.sources import files
from tidemark.sources.catalog import append_audit
from tidemark.sources.id_index import add_ids, mark_stale
from tidemark.sources.logs import read_log
from tidemark.sources.parquet import append_silver, scan_dates

WRITES = ("silver", "ids", "audit")


@dataclass
class Commit:
    """One ingest run of one batch. ``run`` names it, so that a repeated call is recognised."""

    run: str
    batch_id: str
    now: str
    staged: str
    bronze: int
    valid: int
    invalid: int
    dedup: int
    new: int
    dates: list[str]
    finished: bool = False
    # Gold holds this run's events; and, until then, whether it lacks more than those.
    in_gold: bool = False
    gold_behind: bool = True

    @property
    def event_dates(self) -> list[date]:
        return [date.fromisoformat(d) for d in self.dates]

    def save(self, spark: SparkSession, lake: Lake) -> None:
        files.write_text(spark, f"{lake.commit}/newest.json", json.dumps(asdict(self)))

    def new_rows(self, spark: SparkSession) -> DataFrame:
        """The rows that this run adds to Silver."""
        return spark.read.schema(SILVER_SCHEMA).parquet(self.staged)

    def audit_row(self, spark: SparkSession) -> DataFrame:
        status = "SUCCESS" if self.invalid == 0 else "SUCCESS_WITH_REJECTIONS"
        row = (self.batch_id, self.bronze, self.valid, self.invalid, self.dedup, status, datetime.fromisoformat(self.now))
        return spark.createDataFrame([row], AUDIT_SCHEMA)


def newest_commit(spark: SparkSession, lake: Lake) -> Commit | None:
    """The newest record, or None if there is none or its writing was cut off."""
    text = files.read_text(spark, f"{lake.commit}/newest.json")
    try:
        return Commit(**json.loads(text)) if text else None
    except ValueError:
        return None


def carry_out(spark: SparkSession, lake: Lake, commit: Commit, write: str, again: bool = False) -> None:
    """Do one of a commit's writes.

    ``again`` says that a stopped run may have done it, wholly or in part: what it
    stored is then left out. An id that is indexed twice does no harm.
    """
    if write == "silver" and commit.new:
        rows = commit.new_rows(spark)
        if again:
            stored = scan_dates(spark, lake.silver, SILVER_SCHEMA, commit.event_dates)
            rows = rows.join(stored.select("event_id"), "event_id", "left_anti")
        append_silver(rows, lake.silver, rows=None if again else commit.new)
    elif write == "ids" and commit.new:
        add_ids(commit.new_rows(spark), lake)
    elif write == "audit":
        same = (F.col("batch_id") == commit.batch_id) & (F.col("processed_at") == lit_timestamp(datetime.fromisoformat(commit.now)))
        if not again or read_log(spark, lake.audit, AUDIT_SCHEMA).filter(same).isEmpty():
            append_audit(commit.audit_row(spark), lake.audit, lake.audit_table)


def finish(spark: SparkSession, lake: Lake, commit: Commit) -> None:
    commit.finished = True
    commit.save(spark, lake)


def finish_interrupted(spark: SparkSession, lake: Lake) -> Commit | None:
    """Finish the newest ingest if it was stopped halfway; returns it then.

    A change of stored rows that was stopped is finished too.
    """
    rewrite = unfinished_rewrite(spark, lake)
    if rewrite is not None:
        carry_out_rewrite(spark, lake, rewrite)
    commit = newest_commit(spark, lake)
    if commit is None or commit.finished:
        return None
    for write in WRITES:
        carry_out(spark, lake, commit, write, again=True)
    finish(spark, lake, commit)
    return commit


def change_silver(spark: SparkSession, lake: Lake) -> None:
    """Call this before anything but an ingest adds or changes rows of Silver.

    An interrupted ingest is finished. The next one indexes all of Silver again and
    the next update of Gold rebuilds it, also if the change stops halfway.
    """
    finish_interrupted(spark, lake)
    mark_stale(spark, lake)
    files.write_text(spark, f"{lake.commit}/newest.json", "")
