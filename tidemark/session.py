"""Spark session setup and the shared folders a run may write to."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession


def build_session(
    app_name: str = "tidemark",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session configured for the lake: UTC clock, ANSI casts, adaptive plans.

    Adaptive execution coalesces small shuffles, splits skewed join
    partitions and turns small joins into broadcasts from runtime sizes.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    b = (
        b.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "static")
        .config("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    )
    if master and master.startswith("local"):
        b = b.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        b = b.config(k, v)
    return b.getOrCreate()


def at_once(*steps: Callable[[], object]) -> list:
    """Run independent Spark actions at the same time; the first error is raised once all have ended."""
    with ThreadPoolExecutor(len(steps)) as pool:
        running = [pool.submit(step) for step in steps]
    return [r.result() for r in running]


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    It is ``spark.checkpoint.dir``, or the warehouse folder where that is unset.
    """
    sc = spark.sparkContext
    root = (sc.getConf().get("spark.checkpoint.dir", None) or f"{spark.conf.get('spark.sql.warehouse.dir')}/_shared").rstrip("/")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def new_run_folder(spark: SparkSession, label: str) -> str:
    """The name of a fresh, unique folder under the shared root for one run's tables."""
    return f"{shared_root(spark)}/runs/{label}-{uuid.uuid4().hex[:12]}"


def delete_at_exit(spark: SparkSession, folder: str) -> None:
    """Remove a folder that this run made when its JVM ends; results may read it until then."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(path)
