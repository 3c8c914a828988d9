"""Replace rows that Silver already holds, so that a stop loses and doubles none.

A rewrite first stages all that the touched dates shall hold, then writes a record,
and from then on it will be finished: dates are replaced from the staged rows, which
can be repeated any number of times. Whatever changes Silver next does that first.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.model import SILVER_COLUMNS, SILVER_SCHEMA, Lake
from tidemark.session import delete_at_exit
from tidemark.sources import files
from tidemark.sources.parquet import overwrite_partitioned, overwrite_touched_partitions, scan_dates


@dataclass
class Rewrite:
    """One change of stored rows; ``name`` says which, so that its rerun is recognised."""

    name: str
    staged: str
    dates: list[str]
    finished: bool = False

    def save(self, spark: SparkSession, lake: Lake) -> None:
        files.write_text(spark, f"{lake.commit}/rewrite.json", json.dumps(asdict(self)))

    def report(self, spark: SparkSession) -> DataFrame:
        """The rows that describe the change."""
        return spark.read.parquet(f"{self.staged}/report")


def unfinished_rewrite(spark: SparkSession, lake: Lake) -> Rewrite | None:
    """The rewrite that was stopped after it was recorded, if any."""
    text = files.read_text(spark, f"{lake.commit}/rewrite.json")
    try:
        found = Rewrite(**json.loads(text)) if text else None
    except ValueError:
        return None
    return None if found is None or found.finished else found


def carry_out_rewrite(spark: SparkSession, lake: Lake, rewrite: Rewrite) -> None:
    """Give the touched dates their staged rows; a date without any becomes empty."""
    dates = [date.fromisoformat(d) for d in rewrite.dates]
    rows = scan_dates(spark, f"{rewrite.staged}/rows", SILVER_SCHEMA, dates)
    overwrite_touched_partitions(rows.hint("rebalance", "event_date"), lake.silver)
    for day in rewrite.dates:
        if not files.exists(spark, f"{rewrite.staged}/rows/event_date={day}"):
            rows.drop("event_date").filter(F.lit(False)).write.mode("overwrite").parquet(f"{lake.silver}/event_date={day}")
    rewrite.finished = True
    rewrite.save(spark, lake)


def rewrite_silver(spark: SparkSession, lake: Lake, name: str, old: DataFrame, new: DataFrame, report: DataFrame) -> Rewrite:
    """Have ``old`` (event_id, event_date) leave Silver and ``new`` come.

    They are read more than once, so give stored tables. Only the dates that they
    name are read and written. ``report`` is kept for a rerun after a stop.
    """
    dates = sorted(r.event_date for r in old.select("event_date").union(new.select("event_date")).distinct().collect())
    stored = scan_dates(spark, lake.silver, SILVER_SCHEMA, dates)
    rows = stored.join(old.select("event_id"), "event_id", "left_anti").select(*SILVER_COLUMNS).unionByName(new.select(*SILVER_COLUMNS))
    rewrite = Rewrite(name, f"{lake.commit}/{uuid.uuid4().hex}", [d.isoformat() for d in dates])
    overwrite_partitioned(rows, f"{rewrite.staged}/rows")
    report.write.parquet(f"{rewrite.staged}/report")
    rewrite.save(spark, lake)
    carry_out_rewrite(spark, lake, rewrite)
    delete_at_exit(spark, rewrite.staged)
    return rewrite
