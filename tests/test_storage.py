"""JSONL landing and reading, and the partitioned and catalog tables."""

import os

import pytest
from pyspark.errors import AnalysisException

from tests.conftest import data_dir
from tidemark.sources import catalog, files
from tidemark.tables import Tables


def write(path, data: bytes):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def test_audit_appends_survive_a_forgetful_catalog(spark, scratch):
    audit = Tables(spark, data_dir("sf0.01")).batch_audit
    path, table = f"{scratch}/audit", "t_audit_forgetful"
    catalog.append_audit(audit, path, table)
    spark.sql(f"DROP TABLE {table}")
    catalog.append_audit(audit, path, table)
    assert catalog.scan_serving_table(spark, table).count() == 2 * audit.count()


def test_publish_replaces_rows_for_cached_readers(spark, scratch):
    gold = Tables(spark, data_dir("sf0.001")).gold_snapshot
    table = "t_gold_publish"
    catalog.publish_gold(gold, f"{scratch}/g", table)
    cached = spark.table(table)
    cached.cache().count()
    catalog.publish_gold(gold.limit(7), f"{scratch}/g", table)
    assert spark.table(table).count() == 7


def test_missing_path_error_is_specific(spark, scratch):
    with pytest.raises(AnalysisException):
        spark.read.parquet(f"{scratch}/absent")
