"""Serving tables: written by path, registered in the session catalog.

Tables are always written to their folder and then registered as external
tables over it. Appending through ``saveAsTable`` is avoided on purpose: when
the catalog has no entry for a table (a fresh session with an in-memory
catalog), it would replace the files at the location instead of appending.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark.session import delete_at_exit, new_run_folder
from tidemark.sources.logs import snapshot_when_due


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def register_table(spark: SparkSession, table: str, path: str, schema: T.StructType, partitioned_by: list[str] | None = None) -> None:
    """Create an external Parquet table over ``path`` unless it already exists."""
    parts = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partitioned_by)})" if partitioned_by else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_quote(table)} ({_ddl(schema)}) USING parquet{parts} LOCATION {_literal(path)}"
    )


def scan_serving_table(spark: SparkSession, table: str) -> DataFrame:
    """Read a serving table by catalog name; stored duplicates are kept."""
    return spark.table(table)


def append_table(df: DataFrame, path: str, table: str | None = None) -> None:
    """Append rows by path and register the table when the catalog lacks it.

    Earlier rows always survive: nothing is replaced or removed.
    """
    spark = df.sparkSession
    df.write.mode("append").parquet(path)
    snapshot_when_due(spark, path, df.schema)
    if table is not None:
        register_table(spark, table, path, df.schema)
        spark.catalog.refreshTable(table)


def append_audit(df: DataFrame, path: str, table: str | None = None) -> None:
    """Append audit rows; a rerun adds rows and never overwrites earlier ones."""
    append_table(df, path, table)


def publish_table(df: DataFrame, path: str, table: str) -> None:
    """Replace a serving table's rows and refresh its catalog entry.

    Readers that cached the old table see the new rows after the refresh.
    """
    df.write.mode("overwrite").parquet(path)
    spark = df.sparkSession
    register_table(spark, table, path, df.schema)
    spark.catalog.refreshTable(table)


def publish_gold(df: DataFrame, path: str, table: str) -> None:
    """Replace the serving copy of Gold."""
    publish_table(df, path, table)


def register_partitions(spark: SparkSession, table: str, path: str, schema: T.StructType, partition_col: str = "event_date") -> DataFrame:
    """Make every partition folder under ``path`` visible through ``table``.

    Creates the external partitioned table when absent, recovers partitions
    from the folder names, and returns the partitions the catalog lists.
    """
    register_table(spark, table, path, schema, [partition_col])
    spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)
    return spark.sql(f"SHOW PARTITIONS {_quote(table)}")


def register_dates(spark: SparkSession, table: str, path: str, schema: T.StructType, dates: Iterable[date], partition_col: str = "event_date") -> None:
    """Make the partitions of the dates just written visible through ``table``.

    Only a table that the catalog doesn't know yet has its folders listed.
    """
    if not spark.catalog.tableExists(table):
        register_partitions(spark, table, path, schema, partition_col)
        return
    parts = " ".join(f"PARTITION (`{partition_col}` = DATE '{d.isoformat()}')" for d in dates)
    if parts:
        spark.sql(f"ALTER TABLE {_quote(table)} ADD IF NOT EXISTS {parts}")


def materialize(df: DataFrame) -> DataFrame:
    """Fix a DataFrame's values as a table in the cluster's shared folder.

    Later actions read the table instead of drawing new ids or reading inputs
    that have changed since. It is removed when the application ends.
    """
    spark = df.sparkSession
    folder = new_run_folder(spark, "fixed")
    df.write.parquet(folder)
    delete_at_exit(spark, folder)
    return spark.read.schema(df.schema).parquet(folder)
