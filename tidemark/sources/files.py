"""File-system helpers on Spark's Hadoop file systems (any supported URI)."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tidemark.model import LISTING_SCHEMA


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified URI of ``path``, as file scans report it."""
    fs, p = _fs(spark, path)
    return str(fs.makeQualified(p).toString())


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_files(spark: SparkSession, folder: str, relative_to: str) -> DataFrame:
    """Listing of every file under ``folder``, recursively, zero-byte files too.

    Paths are reported relative to ``relative_to``. The listing is metadata
    only; Spark's own file index lists folders the same way.
    """
    fs, p = _fs(spark, folder)
    base = qualified(spark, relative_to).rstrip("/") + "/"
    rows = []
    if fs.exists(p):
        it = fs.listFiles(p, True)
        while it.hasNext():
            st = it.next()
            full = str(st.getPath().toString())
            rel = full[len(base):] if full.startswith(base) else full
            rows.append((rel, int(st.getLen()), datetime.fromtimestamp(st.getModificationTime() / 1000, tz=timezone.utc)))
    return spark.createDataFrame(rows, LISTING_SCHEMA)


def rename_all(spark: SparkSession, moves: list[tuple[str, str]], at_once: int) -> None:
    """Rename files, given as (from, to), some at a time; a file in the new place is replaced.

    All lie on one file system, and the new places in one folder that exists. Each call
    to the JVM takes longer than the rename itself, so what the files share is fetched once.
    """
    if not moves:
        return
    fs, _ = _fs(spark, moves[0][1])
    to_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path

    def rename(move: tuple[str, str]) -> None:
        src, dst = (to_path(p) for p in move)
        if fs.exists(dst):
            fs.delete(dst, False)
        if not fs.rename(src, dst):
            raise OSError(f"could not rename {move[0]} to {move[1]}")

    with ThreadPoolExecutor(at_once) as pool:
        list(pool.map(rename, moves))


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this run created itself (staging output)."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def set_modified(spark: SparkSession, path: str, when: datetime) -> None:
    fs, p = _fs(spark, path)
    fs.setTimes(p, int(when.timestamp() * 1000), -1)


def children(spark: SparkSession, folder: str) -> list[str]:
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return [str(s.getPath().toString()) for s in fs.listStatus(p)]


def mkdirs(spark: SparkSession, folder: str) -> None:
    fs, p = _fs(spark, folder)
    fs.mkdirs(p)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Content of a small text file, or None where there is none."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return str(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or replace a small text file."""
    fs, p = _fs(spark, path)
    stream = fs.create(p, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
