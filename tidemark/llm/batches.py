"""Helpers shared by the operators that work on Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.session import new_run_folder

CHUNK_BYTES = 4 << 20


def slices(batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows of about ``chunk_bytes`` each, so that
    a task's working memory does not depend on how long its texts are."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        step = max(1, int(batch.num_rows * chunk_bytes / max(batch.nbytes, 1)))
        for at in range(0, batch.num_rows, step):
            yield batch.slice(at, step)


def map_rows(df: DataFrame, fn: Callable[[dict[str, list]], dict[str, list]], schema: str) -> DataFrame:
    """Apply ``fn`` to chunks of rows, given and returned as lists by column name."""

    columns = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield pa.RecordBatch.from_pydict(fn(part.to_pydict()), columns)

    return df.mapInArrow(run, schema)


def map_text(df: DataFrame, text: str, fn: Callable[[list[str]], list[str]]) -> DataFrame:
    """Replace the texts of one column, leaving nulls and all other columns as they are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            at = part.schema.get_field_index(text)
            old = part.column(at).to_pylist()
            new = fn([t or "" for t in old])
            yield part.set_column(at, part.schema.field(at), pa.array([None if t is None else n for t, n in zip(old, new, strict=True)], part.schema.types[at]))

    return df.mapInArrow(run, df.schema)


def filter_text(df: DataFrame, text: str, fn: Callable[[list[str]], np.ndarray]) -> DataFrame:
    """The rows for whose text ``fn`` is true, with all their columns; null reads as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            at = part.schema.get_field_index(text)
            yield part.filter(pa.array(fn([t or "" for t in part.column(at).to_pylist()])))

    return df.mapInArrow(run, df.schema)


def keep(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate table to the cluster's shared folder and read it back.

    Later steps then depend on files that outlive executors, and Spark knows
    the table's size when it chooses a join.
    """
    folder = new_run_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the pieces ``flat[start:start + length]`` in the given order."""
    ends = np.cumsum(lengths)
    if not len(ends):
        return flat[:0]
    return flat[np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1])]


def keep_in_buckets(df: DataFrame, column: str, buckets: int, label: str) -> DataFrame:
    """Like ``keep``, in buckets by one column, with one row for each of its values.

    Joins on the column then move only the other side.
    """
    folder = new_run_folder(df.sparkSession, label)
    name = folder.rsplit("/", 1)[-1].replace("-", "_")
    df.repartition(buckets, column).dropDuplicates([column]).write.bucketBy(buckets, column).sortBy(column).option("path", folder).saveAsTable(name)
    return df.sparkSession.table(name)


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, after as many underscores as it takes to be new among the columns."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
