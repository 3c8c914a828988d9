"""Silver to Gold: full rebuilds, per-date updates and reconciliation.

Gold is stored twice: the published serving copy that readers query, and a
date-partitioned folder. Next to it, a state folder keeps each group's exact
counts and sums, so a batch that touches a few dates updates those dates from
its own rows without rescanning Silver.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.model import GOLD_COLUMNS, GOLD_SCHEMA, SILVER_SCHEMA, Lake
from tidemark.operators.gates import check_reconciliation, require
from tidemark.operators.metrics import PARTIAL_COLUMNS, finalize_gold, merge_partials, zone_partials
from tidemark.operators.reconcile import mismatch_sample, reconcile_mismatches, reconcile_summary
from tidemark.plans.commits import Commit
from tidemark.sources.catalog import publish_gold, scan_serving_table
from tidemark.sources.parquet import (
    overwrite_gold,
    overwrite_partitioned,
    overwrite_touched_partitions,
    scan_dates,
    scan_partitioned_parquet,
)

log = logging.getLogger(__name__)


class EmptySilverError(RuntimeError):
    """Silver yields no Gold groups, so there is nothing to reconcile."""


def _state_schema() -> T.StructType:
    types = {
        "event_date": T.DateType(),
        "pickup_zone": T.StringType(),
        "trip_count": T.LongType(),
        "fare_n": T.LongType(),
        "fare_sum": T.DecimalType(38, 6),
        "distance_n": T.LongType(),
        "distance_sum": T.DecimalType(38, 6),
        "duration_n": T.LongType(),
        "duration_sum": T.LongType(),
    }
    return T.StructType([T.StructField(c, types[c], True) for c in PARTIAL_COLUMNS])


STATE_SCHEMA = _state_schema()

SUMMARY_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType(), True) for c in ("expected_groups", "actual_groups", "mismatches")]
)


def read_gold(spark: SparkSession, lake: Lake) -> DataFrame:
    return scan_partitioned_parquet(spark, lake.gold, GOLD_SCHEMA).select(*GOLD_COLUMNS)


def refresh_gold(spark: SparkSession, lake: Lake, silver: DataFrame | None = None) -> DataFrame:
    """Rebuild Gold from all of Silver, overwrite the Gold folder, publish it.

    Silver is aggregated once, into the per-group state; Gold is finalized
    from that small state and the serving copy is published from the written
    Gold folder, so both copies hold the same rows. Returns the Gold rows.
    """
    if silver is None:
        silver = scan_partitioned_parquet(spark, lake.silver, SILVER_SCHEMA)
    overwrite_partitioned(zone_partials(silver), lake.gold_state, rebalance=False)
    state = scan_partitioned_parquet(spark, lake.gold_state, STATE_SCHEMA)
    overwrite_gold(finalize_gold(state).select(*GOLD_COLUMNS), lake.gold)
    gold = read_gold(spark, lake)
    publish_gold(gold, lake.serving_gold, lake.gold_table)
    return gold


def refresh_gold_for_rows(spark: SparkSession, lake: Lake, new_rows: DataFrame, dates: list[date] | None = None) -> list[date]:
    """Update Gold for the dates that ``new_rows`` (just added to Silver) touch.

    The rows' partials are merged into the stored state of those dates only;
    Gold and state partitions of other dates are untouched. Late events update
    their own date however old it is. Returns the touched dates. Rows must be given
    once; ``update_gold`` sees to that for an ingest.
    """
    if dates is None:
        dates = sorted(r.event_date for r in new_rows.select("event_date").distinct().collect())
    if not dates:
        return []
    stored = scan_dates(spark, lake.gold_state, STATE_SCHEMA, dates)
    # Partitions are replaced once the job that reads them has ended.
    overwrite_touched_partitions(merge_partials(stored.unionByName(zone_partials(new_rows))), lake.gold_state)
    state = scan_dates(spark, lake.gold_state, STATE_SCHEMA, dates)
    overwrite_touched_partitions(finalize_gold(state).select(*GOLD_COLUMNS), lake.gold)
    publish_gold(read_gold(spark, lake), lake.serving_gold, lake.gold_table)
    return dates


def update_gold(spark: SparkSession, lake: Lake, commit: Commit) -> list[date] | None:
    """Bring Gold up to date with an ingest; returns the touched dates, None for all.

    Only the dates of the new events change, unless Gold lacked earlier events too
    or an update was stopped halfway: then it is rebuilt. Calling this again for
    the same ingest changes nothing.
    """
    if commit.in_gold:
        return []
    dates = None
    if commit.gold_behind:
        refresh_gold(spark, lake)
    else:
        commit.gold_behind = True
        commit.save(spark, lake)
        dates = refresh_gold_for_rows(spark, lake, commit.new_rows(spark), commit.event_dates)
    commit.in_gold, commit.gold_behind = True, False
    commit.save(spark, lake)
    return dates


def expected_gold(spark: SparkSession, lake: Lake, dates: list[date] | None = None) -> DataFrame:
    """Gold as it should be: from Silver, or for all but some dates from the stored state.

    The state of a date was compared with Silver when the date last changed.
    """
    if dates is None:
        return finalize_gold(zone_partials(scan_partitioned_parquet(spark, lake.silver, SILVER_SCHEMA))).select(*GOLD_COLUMNS)
    unchanged = scan_partitioned_parquet(spark, lake.gold_state, STATE_SCHEMA).filter(~F.col("event_date").isin(dates))
    changed = zone_partials(scan_dates(spark, lake.silver, SILVER_SCHEMA, dates)).select(*PARTIAL_COLUMNS)
    return finalize_gold(unchanged.unionByName(changed)).select(*GOLD_COLUMNS)


def verify_gold(
    spark: SparkSession,
    lake: Lake | None = None,
    silver: DataFrame | None = None,
    published: DataFrame | None = None,
    raise_on_failure: bool = True,
    sample_size: int = 20,
    dates: list[date] | None = None,
) -> DataFrame:
    """Recompute Gold from Silver and compare it with the published copy.

    With ``dates``, only those are recomputed from Silver; the others are compared
    with the state stored when they last changed, so that damage anywhere in the
    published copy is found without reading all of Silver. Refuses an empty Silver. On mismatches, logs up to ``sample_size`` of them
    and raises unless ``raise_on_failure`` is off. Returns one row:
    expected_groups, actual_groups, mismatches, passed. Neither input changes.
    """
    if published is None:
        published = scan_serving_table(spark, lake.gold_table)
    expected = expected_gold(spark, lake, dates) if silver is None else finalize_gold(zone_partials(silver)).select(*GOLD_COLUMNS)
    row = reconcile_summary(expected, published).first()
    if row["expected_groups"] == 0:
        raise EmptySilverError("silver yields no gold groups")
    summary = spark.createDataFrame([tuple(row)], SUMMARY_SCHEMA)
    passed = (F.col("expected_groups") > 0) & (F.col("mismatches") == 0)
    result = summary.select("expected_groups", "actual_groups", "mismatches", passed.alias("passed"))
    if row["mismatches"] > 0:
        sample = mismatch_sample(reconcile_mismatches(expected, published), sample_size).collect()
        for r in sample:
            log.warning("gold mismatch: %s", r.asDict())
        if raise_on_failure:
            require(check_reconciliation(summary), "verify_gold")
    return result
