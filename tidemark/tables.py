"""The lake's tables as Parquet files in one folder, one file per table.

``trip_events`` holds the raw lines of the landed batch files (Bronze as a
table), ``batch_files`` the landing folder's listing, and the others the
stored Silver, audit log, attempt ledger and published Gold.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tidemark.model import AUDIT_COLUMNS, ATTEMPT_COLUMNS, GOLD_COLUMNS, SILVER_COLUMNS


class Tables:
    """Lazily read tables of a folder ``{folder}/{name}.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    @cached_property
    def trip_events(self) -> DataFrame:
        return self.read("trip_events")

    @cached_property
    def silver_trips(self) -> DataFrame:
        return self.read("silver_trips").select(*SILVER_COLUMNS)

    @cached_property
    def batch_files(self) -> DataFrame:
        return self.read("batch_files")

    @cached_property
    def batch_audit(self) -> DataFrame:
        return self.read("batch_audit").select(*AUDIT_COLUMNS)

    @cached_property
    def run_attempts(self) -> DataFrame:
        return self.read("run_attempts").select(*ATTEMPT_COLUMNS)

    @cached_property
    def gold_snapshot(self) -> DataFrame:
        return self.read("gold_snapshot").select(*GOLD_COLUMNS)
