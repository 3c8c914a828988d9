"""An index of the event ids stored in Silver.

To find which events of a batch are new, their ids are looked up among all ids
ever stored. The index keeps those in parts by hash, so a batch reads only the
parts that its own ids fall in, not the id column of all of Silver. Ids of recent
batches wait in one small table, which every look-up reads too, and are merged
into the parts from time to time. An id that is in the index twice does no harm, so
adding and merging can be repeated after a stop.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.model import Lake
from tidemark.sources import files
from tidemark.sources.parquet import scan_partitioned_parquet

ROWS_PER_PART = 1_000_000
# Recent files after which they are merged into the parts.
MERGE_AFTER = 200
STALE = "stale"
BASE_SCHEMA, RECENT_SCHEMA = "event_id string, of int, part int", "event_id string"


def id_part(parts: int, event_id: str | Column = "event_id") -> Column:
    """The part of the index that holds an id."""
    return F.pmod(F.xxhash64(event_id), F.lit(parts)).cast("int")


def _write_parts(ids: DataFrame, lake: Lake, parts: int, mode: str) -> None:
    dealt = ids.select("event_id", F.lit(parts).alias("of"), id_part(parts).alias("part")).repartition("part")
    dealt.write.mode(mode).option("partitionOverwriteMode", "static").partitionBy("of", "part").parquet(f"{lake.silver_ids}/base")


def mark_stale(spark: SparkSession, lake: Lake) -> None:
    """Have the next ingest index Silver anew. Call it before adding rows in any other way."""
    files.write_text(spark, f"{lake.silver_ids}/parts", STALE)


def build_id_index(spark: SparkSession, lake: Lake, rows_per_part: int | None = None) -> int:
    """Index all of Silver; returns the number of parts."""
    mark_stale(spark, lake)
    ids = scan_partitioned_parquet(spark, lake.silver).select("event_id")
    parts = max(1, math.ceil(ids.count() / (rows_per_part or ROWS_PER_PART)))
    _write_parts(ids, lake, parts, "overwrite")
    _empty_recent(spark, lake)
    files.write_text(spark, f"{lake.silver_ids}/parts", str(parts))
    return parts


def _empty_recent(spark: SparkSession, lake: Lake) -> None:
    spark.createDataFrame([], RECENT_SCHEMA).write.mode("overwrite").parquet(f"{lake.silver_ids}/recent")


def index_parts(spark: SparkSession, lake: Lake) -> int:
    """Number of parts of the lake's index, which is built if it is missing or stale."""
    known = files.read_text(spark, f"{lake.silver_ids}/parts")
    return int(known) if known and known != STALE else build_id_index(spark, lake)


def stored_ids(spark: SparkSession, lake: Lake, parts: Iterable[int]) -> DataFrame:
    """The stored ids (event_id) in some parts of the index, and all recent ones."""
    base = spark.read.schema(BASE_SCHEMA).parquet(f"{lake.silver_ids}/base").filter(F.col("part").isin(list(parts)))
    return base.select("event_id").union(spark.read.schema(RECENT_SCHEMA).parquet(f"{lake.silver_ids}/recent"))


def add_ids(rows: DataFrame, lake: Lake) -> None:
    """Add the ids of rows just appended to Silver."""
    spark, recent = rows.sparkSession, f"{lake.silver_ids}/recent"
    rows.select("event_id").write.mode("append").parquet(recent)
    if len(files.children(spark, recent)) > MERGE_AFTER:
        merge_recent(spark, lake)


def merge_recent(spark: SparkSession, lake: Lake) -> None:
    """Move recent ids into the parts; parts that have grown too large are dealt anew."""
    parts = index_parts(spark, lake)
    _write_parts(spark.read.schema(RECENT_SCHEMA).parquet(f"{lake.silver_ids}/recent"), lake, parts, "append")
    _empty_recent(spark, lake)
    if spark.read.schema(BASE_SCHEMA).parquet(f"{lake.silver_ids}/base").count() > 4 * ROWS_PER_PART * parts:
        build_id_index(spark, lake)
