"""Compaction of Silver: fewer, larger files per event date, the same rows.

Every appended batch adds small files. Compaction writes the rows of dates
with several files to a staging folder, compares them with Silver, and only
then replaces those dates. After a stop in the middle, the next run first puts
back what Silver lacks from the staged copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.model import SILVER_COLUMNS, SILVER_SCHEMA, Lake
from tidemark.operators.gates import GateFailedError
from tidemark.sources.catalog import materialize
from tidemark.sources.parquet import append_silver, overwrite_partitioned, overwrite_touched_partitions, scan_partitioned_parquet

TARGET_FILE_BYTES = 256 << 20


def date_files(silver: DataFrame) -> DataFrame:
    """Files and bytes of every event date."""
    files = silver.select("event_date", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size")).distinct()
    return files.groupBy("event_date").agg(F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes"))


def date_digests(silver: DataFrame) -> DataFrame:
    """Per date the number of rows and the sum of their hashes, nulls told apart."""
    row = F.xxhash64(*SILVER_COLUMNS, *[F.col(c).isNull() for c in SILVER_COLUMNS])
    return silver.groupBy("event_date").agg(F.count(F.lit(1)).alias("rows"), F.sum(row.cast("decimal(38,0)")).alias("digest"))


def compact_silver(spark: SparkSession, lake: Lake, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Give every date with several files fewer ones; no row changes.

    Returns (event_date, files_before, files_after). Run it while nothing else
    writes to Silver. Raises ``GateFailedError``, leaving Silver as it was, if
    the staged rows differ from Silver's.
    """
    staging = f"{lake.silver}_compaction"

    def read(path: str) -> DataFrame:
        return scan_partitioned_parquet(spark, path, SILVER_SCHEMA)

    unfinished = read(staging)
    if not unfinished.isEmpty():
        append_silver(materialize(unfinished.join(read(lake.silver).select("event_id"), "event_id", "left_anti")), lake.silver)
    silver = read(lake.silver)
    if silver.isEmpty():
        return spark.createDataFrame([], "event_date date, files_before long, files_after long")
    before = materialize(date_files(silver))
    slots = F.greatest(F.lit(1), F.least(F.col("files") - 1, F.ceil(F.col("bytes") / target_bytes)))
    several = before.filter("files > 1").select("event_date", slots.alias("slots"))

    def dealt(rows: DataFrame) -> DataFrame:
        """The rows of dates with several files, each date in its number of tasks."""
        slot = F.pmod(F.xxhash64("event_id"), "slots")
        return rows.join(several, "event_date").repartition("event_date", slot).select(*SILVER_COLUMNS)

    overwrite_partitioned(dealt(silver), staging, rebalance=False)
    staged = read(staging)
    old = date_digests(silver.join(several, "event_date", "left_semi"))
    changed = old.join(date_digests(staged), old.columns, "left_anti").count()
    if changed:
        raise GateFailedError(f"compaction would change rows of {changed} dates")
    overwrite_touched_partitions(dealt(staged), lake.silver)
    overwrite_partitioned(spark.createDataFrame([], SILVER_SCHEMA), staging, rebalance=False)
    after = date_files(read(lake.silver)).select("event_date", F.col("files").alias("files_after"))
    return before.select("event_date", F.col("files").alias("files_before")).join(after, "event_date")
