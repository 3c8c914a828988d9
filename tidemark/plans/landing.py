"""Where a job finds landed batches: a folder of JSONL files, or tables.

A landing offers a listing (path relative to the lake root, size, modified
time) and the raw lines of chosen files (``source_file``, ``line_no``, the
twelve text fields and ``raw_line``). A folder landing reads the files; a
table landing serves Bronze already stored as a table of raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.model import LANDING_PREFIX, RAW_LINE_SCHEMA, Lake
from tidemark.sources import files
from tidemark.sources.jsonl import scan_jsonl_lines


class FolderLanding:
    """Batch files in ``lake.landing``, read as JSONL."""

    def __init__(self, spark: SparkSession, lake: Lake, prefix: str = LANDING_PREFIX):
        self.spark = spark
        self.lake = lake
        self.prefix = prefix

    def listing(self) -> DataFrame:
        return files.list_files(self.spark, self.lake.landing, self.lake.root)

    def lines(self, paths: DataFrame | list[str]) -> DataFrame:
        if isinstance(paths, DataFrame):
            paths = [r.path for r in paths.select("path").distinct().collect()]
        if not paths:
            return self.spark.createDataFrame([], RAW_LINE_SCHEMA)
        return scan_jsonl_lines(self.spark, [self.lake.location(p) for p in paths], root=self.lake.root)


class TableLanding:
    """Bronze kept as tables: a listing table and a raw-lines table."""

    def __init__(self, listing: DataFrame, raw_lines: DataFrame, prefix: str = LANDING_PREFIX):
        self._listing = listing
        self._lines = raw_lines
        self.prefix = prefix

    def listing(self) -> DataFrame:
        return self._listing.select("path", "size_bytes", "modified_at")

    def lines(self, paths: DataFrame | list[str]) -> DataFrame:
        cols = [f.name for f in RAW_LINE_SCHEMA.fields]
        if isinstance(paths, DataFrame):
            chosen = paths.select(F.col("path").alias("source_file")).distinct()
            return self._lines.join(chosen, "source_file", "left_semi").select(*cols)
        return self._lines.filter(F.col("source_file").isin(list(paths))).select(*cols)
