"""Monitoring and analysis reports over Silver, the quarantine and the ledgers."""

from __future__ import annotations

import unicodedata
from datetime import datetime

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import lit_timestamp, minutes_between, utc_date
from tidemark.model import AUDIT_COLUMNS, LANDING_PREFIX
from tidemark.operators.ledger import audited_without_attempt, discover_batches, latest_attempt, latest_audit, parse_batch_path
from tidemark.operators.metrics import file_batch_counts
from tidemark.operators.quality import TRIP_RULES

ALLOWED_AGE_MINUTES = 2_880


def zone_flows(silver: DataFrame) -> DataFrame:
    """Trips from each pickup zone to each dropoff zone, their share of the
    pickup zone's trips, and their median duration.

    Trips are counted before the shuffle, per pair and whole minute for the
    median, so a busy pair does not gather its trips in one task.
    """
    flows = silver.groupBy("pickup_zone", "dropoff_zone").agg(
        F.count(F.lit(1)).alias("trip_count"), F.median("duration_min").cast("double").alias("median_duration_min")
    )
    total = F.sum("trip_count").over(Window.partitionBy("pickup_zone"))
    return flows.select("pickup_zone", "dropoff_zone", "trip_count", (F.col("trip_count") / total).alias("share"), "median_duration_min")


def run_summary(attempts: DataFrame) -> DataFrame:
    """Per UTC start date: attempts by outcome, their durations in seconds, and
    the most frequent first line of a failure reason.

    Durations cover finished attempts of any status. Equally frequent reasons
    are ordered by code point.
    """
    status = F.col("status")
    seconds = (F.unix_micros("finished_at") - F.unix_micros("started_at")) / F.lit(1e6)
    line = F.when(status == "FAILED", F.substring_index("failure_reason", "\n", 1))
    per_line = attempts.groupBy(utc_date("started_at").alias("run_date"), line.alias("line")).agg(
        F.count(F.lit(1)).alias("attempts"),
        *[F.count_if(status == s).alias(name) for s, name in (("SUCCESS", "succeeded"), ("FAILED", "failed"), ("RUNNING", "running"))],
        F.count(seconds).alias("timed"),
        F.sum(seconds).alias("seconds"),
        F.max(seconds).alias("max_seconds"),
    )
    top = F.min(F.when(F.col("line").isNotNull(), F.struct((-F.col("attempts")).alias("n"), F.col("line"))))
    return per_line.groupBy("run_date").agg(
        *[F.sum(c).alias(c) for c in ("attempts", "succeeded", "failed", "running")],
        F.try_divide(F.sum("seconds"), F.sum("timed")).alias("avg_seconds"),
        F.max("max_seconds").alias("max_seconds"),
        top["line"].alias("top_failure"),
    )


def data_freshness(
    listing: DataFrame, silver: DataFrame, gold: DataFrame, as_of: datetime, allowed_minutes: int = ALLOWED_AGE_MINUTES, prefix: str = LANDING_PREFIX
) -> DataFrame:
    """Age of the newest data in each layer: one row for bronze, silver and gold.

    Landed files count by the time in their names, Gold by the start of its
    newest date. A layer without data is not fresh.
    """
    landed = parse_batch_path(listing, prefix).filter("accepted").agg(F.max("batch_ts").alias("latest"))
    stored = silver.agg(F.max("event_timestamp").alias("latest"))
    published = gold.agg(F.timestamp_seconds(F.unix_date(F.max("event_date")).cast("long") * 86_400).alias("latest"))
    layers = [df.select(F.lit(name).alias("layer"), "latest") for name, df in (("bronze", landed), ("silver", stored), ("gold", published))]
    aged = layers[0].unionByName(layers[1]).unionByName(layers[2]).withColumn("age_minutes", minutes_between("latest", lit_timestamp(as_of)))
    return aged.withColumn("fresh", F.coalesce(F.col("age_minutes") <= allowed_minutes, F.lit(False)))


def quarantine_summary(quarantine: DataFrame) -> DataFrame:
    """Rejected lines per batch and event date, and how many break each rule."""
    broken = [F.count_if(~F.coalesce(rule(F.col(name)), F.lit(False))).alias(f"bad_{name}") for name, rule in TRIP_RULES]
    return quarantine.groupBy("quarantine_batch", "event_date").agg(F.count(F.lit(1)).alias("rejected_lines"), *broken)


@F.pandas_udf(T.StringType())
def plain_label(labels: pd.Series) -> pd.Series:
    """A label composed (NFC), in lower case, with single spaces."""
    return labels.map(lambda s: None if s is None else " ".join(unicodedata.normalize("NFC", s).lower().split()))


def zone_spellings(silver: DataFrame) -> DataFrame:
    """Pickup zone labels that differ only in case, white space or Unicode form.

    Labels are counted first, so only distinct labels are compared. The usual
    spelling is the one with most trips, then the least by code point.
    """
    labels = silver.groupBy("pickup_zone").agg(F.count(F.lit(1)).alias("trip_count")).withColumn("zone", plain_label("pickup_zone"))
    zone = Window.partitionBy("zone")
    usual = F.min(F.struct((-F.col("trip_count")).alias("n"), F.col("pickup_zone").alias("label"))).over(zone)["label"]
    spelt = labels.withColumns({"spellings": F.count(F.lit(1)).over(zone), "usual_spelling": usual})
    return spelt.filter("spellings > 1").select("pickup_zone", "trip_count", "usual_spelling")


def reconcile_batches(listing: DataFrame, classified: DataFrame, silver: DataFrame, audit: DataFrame, attempts: DataFrame, prefix: str = LANDING_PREFIX) -> DataFrame:
    """Recount every landed file against its audit row and Silver.

    A batch fails when it counts as finished although its latest audit row has
    other counts or is missing, or although events of it are not in Silver.
    """
    names = AUDIT_COLUMNS[1:5]
    recounted = file_batch_counts(classified, silver).drop("batch_id").withColumnsRenamed(
        {"source_file": "path", "dedup_records": "silver_records", "new_records": "missing_events"}
    )
    counts = discover_batches(listing, prefix).select("path", "batch_id").join(recounted, "path", "left").na.fill(0)
    audited = latest_audit(audit).select("batch_id", F.struct(*names).alias("audited"))
    done = latest_attempt(attempts).filter("status = 'SUCCESS'").select("batch_id").union(audited_without_attempt(audit, attempts))
    joined = counts.join(audited, "batch_id", "left").join(done.distinct().withColumn("finished", F.lit(True)), "batch_id", "left")
    same = F.lit(True)
    for name in names:
        same = same & F.col(f"audited.{name}").eqNullSafe(F.col(name))
    judged = joined.select(
        "batch_id", *names, "missing_events", F.when(F.col("audited").isNotNull(), same).alias("audit_matches"), F.coalesce("finished", F.lit(False)).alias("finished")
    )
    lost = ~F.coalesce("audit_matches", F.lit(False)) | (F.col("missing_events") > 0)
    return judged.withColumn("passed", ~(F.col("finished") & lost))


def backfill_report(discovered: DataFrame, audit: DataFrame, stored: DataFrame, quarantine: DataFrame) -> DataFrame:
    """What a backfill left of every landed batch in the audit log, Silver and quarantine.

    ``stored`` has the ``file_batch_id`` of each event that the backfill added. Each
    table is reduced to a row for each batch before the joins.
    """
    values = ("bronze_records", "valid_records", "invalid_records", "silver_records", "status")
    logged = audit.groupBy("batch_id").agg(F.count(F.lit(1)).alias("audit_rows"), *[F.max_by(c, "processed_at").alias(c) for c in values])
    events = stored.groupBy(F.col("file_batch_id").alias("batch_id")).agg(F.count(F.lit(1)).alias("stored_events"))
    held = quarantine.groupBy(F.col("quarantine_batch").alias("batch_id")).agg(F.count(F.lit(1)).alias("quarantined"))
    joined = discovered.select("batch_id").join(logged, "batch_id", "left").join(events, "batch_id", "left").join(held, "batch_id", "left")
    zeros = {c: 0 for c in ("audit_rows", "stored_events", "quarantined")}
    return joined.na.fill(zeros).select("batch_id", "audit_rows", *values, "stored_events", "quarantined")
