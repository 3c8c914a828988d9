"""Deduplication within a batch file and against all of Silver.

Silver is the dedup state: an event id stored once is never stored again, so
the first stored copy wins and later corrections are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import batch_id_of, lit_timestamp, utc_date
from tidemark.model import EVENT_FIELDS, SILVER_COLUMNS

DEDUP_COLUMNS = ["source_file", "event_id", "line_no"] + [f for f in EVENT_FIELDS if f != "event_id"]


def dedup_batch(
    valid: DataFrame,
    keys: Sequence[str] = ("source_file", "event_id"),
    order: Sequence[str] = ("event_timestamp", "line_no"),
) -> DataFrame:
    """One valid row per ``keys``: the first by ``order``, deterministically.

    The ``row_number() == 1`` filter sits directly on the window, so Spark
    plans a group limit that keeps one row per key before the shuffle and a
    hot key cannot pile its copies into one task.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    ranked = valid.withColumn("_rank", F.row_number().over(w))
    cols = [c for c in DEDUP_COLUMNS if c in valid.columns]
    return ranked.filter(F.col("_rank") == 1).select(*cols)


def known_event_ids(silver: DataFrame, keys: Sequence[str] = ("event_id",)) -> DataFrame:
    """Distinct keys already stored in Silver; only the key column is read."""
    return silver.select(*keys).distinct()


def known_among(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Those of the stored ids that ``rows`` carry.

    For one batch: it is sent to the stored ids and not the reverse. ``rows`` are
    read for that, so keep them at hand.
    """
    return stored.select("event_id").join(rows.select("event_id"), "event_id", "left_semi").distinct()


def new_events(dedup: DataFrame, silver: DataFrame, now: datetime) -> DataFrame:
    """Deduplicated rows whose event id occurs nowhere in Silver, as Silver rows.

    Silver is never pruned by date: a repeated id may carry another.
    """
    kept = dedup.join(silver.select("event_id"), "event_id", "left_anti")
    return kept.select(
        "source_file",
        *[c for c in SILVER_COLUMNS if c not in ("ingestion_timestamp", "event_date")],
        lit_timestamp(now).alias("ingestion_timestamp"),
        utc_date("event_timestamp").alias("event_date"),
    )


def first_copy_per_event(
    valid: DataFrame,
    order: Sequence[str | Column] = ("file_batch_id", "event_timestamp", "line_no"),
) -> DataFrame:
    """One row per event id over many files: the smallest file batch id first.

    Equals ingesting the files one by one in batch-id order, because each file
    stores exactly the ids no earlier file stored.
    """
    w = Window.partitionBy("event_id").orderBy(*[F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order])
    return valid.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def last_copy_per_event(
    valid: DataFrame,
    order: Sequence[str] = ("event_timestamp", "file_batch_id", "line_no"),
) -> DataFrame:
    """One row per event id over many files: the latest, then the last to arrive."""
    w = Window.partitionBy("event_id").orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return valid.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def trace_lines(classified: DataFrame, silver: DataFrame) -> DataFrame:
    """What became of every line when its files were ingested in batch-id order.

    ``classified`` holds the lines with ``is_valid``, ``silver`` what was stored
    before. The outcome is ``rejected`` (not valid), ``repeated`` (another line of
    its file was kept for the event), ``known`` (kept, but the event was stored
    already) or ``stored``. stored_file and stored_line name the line stored for the
    event, null where that was none of these lines.

    Copies are first reduced to one row per file and event, and the lines are joined
    with those, so the lines of a frequent event can be split among tasks.
    """
    lines = classified.select("source_file", "line_no", "event_id", "event_timestamp", "is_valid")
    place = F.struct("event_timestamp", "line_no")
    kept = lines.filter("is_valid").groupBy("source_file", "event_id").agg(F.min(place).alias("kept"))
    first = F.min(F.struct(batch_id_of("source_file").alias("batch"), "kept", "source_file"))
    stored = kept.groupBy("event_id").agg(first.alias("first")).join(silver.select("event_id"), "event_id", "left_anti")
    found = kept.join(stored, "event_id", "left").select(
        "source_file",
        "event_id",
        F.col("kept.line_no").alias("kept_line"),
        F.col("first.source_file").alias("stored_file"),
        F.col("first.kept.line_no").alias("stored_line"),
    )
    valid = lines.filter("is_valid").join(found, ["source_file", "event_id"])
    is_stored = (F.col("source_file") == F.col("stored_file")) & (F.col("line_no") == F.col("stored_line"))
    outcome = F.when(F.col("line_no") != F.col("kept_line"), "repeated").when(is_stored, "stored").otherwise("known")
    rejected = lines.filter("NOT is_valid").select(
        "source_file", "line_no", F.lit("rejected").alias("outcome"), F.lit(None).cast("string").alias("stored_file"), F.lit(None).cast("int").alias("stored_line")
    )
    return valid.select("source_file", "line_no", outcome.alias("outcome"), "stored_file", "stored_line").union(rejected)


def duplicate_events(valid: DataFrame, silver: DataFrame) -> DataFrame:
    """Event ids seen in more than one valid row, or in one and in Silver.

    Valid rows and Silver ids are unioned and grouped once by event id, so one
    shuffle answers copies, files, presence in Silver and disagreement.
    Copies disagree when any typed field other than ``batch_id`` differs,
    nulls counting as equal to nulls: then the least and the greatest copy do.
    """
    fields = [f for f in EVENT_FIELDS if f not in ("event_id", "batch_id")]
    landed = valid.select("event_id", "source_file", F.struct(*fields).alias("copy"))
    stored = known_event_ids(silver).select("event_id", *[F.lit(None).cast(landed.schema[c].dataType).alias(c) for c in ("source_file", "copy")])
    grouped = landed.unionByName(stored).groupBy("event_id").agg(
        F.count("copy").alias("copies"),
        F.count_distinct("source_file").alias("files"),
        F.max(F.col("copy").isNull()).alias("in_silver"),
        F.min("copy").alias("least"),
        F.max("copy").alias("most"),
    )
    conflicting = F.col("least") != F.col("most")
    return grouped.filter((F.col("copies") > 1) | ((F.col("copies") == 1) & F.col("in_silver"))).select(
        "event_id", "copies", "files", "in_silver", conflicting.alias("conflicting")
    )
