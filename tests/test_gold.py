"""Gold metrics, incremental updates and reconciliation outcomes."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.model import SILVER_SCHEMA
from tidemark.operators import metrics, reconcile
from tidemark.tables import Tables

UTC = timezone.utc


def silver_rows(spark, rows):
    full = []
    for i, (day, zone, fare, dist, dur) in enumerate(rows):
        full.append(
            (f"e{i}", datetime(2026, 1, day, 12, tzinfo=UTC), zone, "X", dist, dur, fare, 1, None, None, None, "b",
             datetime(2026, 2, 1, tzinfo=UTC), date(2026, 1, day))
        )
    return spark.createDataFrame(full, SILVER_SCHEMA)


def test_means_round_half_up_from_exact_values(spark):
    df = silver_rows(
        spark,
        [
            (1, "A", 0.005, 1.0, 1), (1, "A", 0.005, 1.0, 2),
            (1, "B", 10.0, 0.1, 1), (1, "B", 10.0, 0.2, 1), (1, "B", 10.01, 0.2, 1),
            (2, "lantern bay", 1.0, 1.0, 1), (2, "Lantern Bay", 2.0, 1.0, 1), (2, "", 3.0, 1.0, 1),
        ],
    )
    got = {(r.event_date.day, r.pickup_zone): r for r in metrics.daily_zone_metrics(df).collect()}
    assert got[(1, "A")].avg_fare == 0.01 and got[(1, "A")].total_revenue == 0.01
    assert got[(1, "A")].avg_duration_min == 1.5
    assert got[(1, "B")].avg_fare == 10.0 and got[(1, "B")].total_revenue == 30.01
    assert got[(1, "B")].avg_distance_km == 0.17
    assert {k for k in got if k[0] == 2} == {(2, "lantern bay"), (2, "Lantern Bay"), (2, "")}


def test_gold_does_not_depend_on_partitioning(spark):
    silver = Tables(spark, data_dir("sf0.01")).silver_trips
    one = sorted(metrics.daily_zone_metrics(silver.coalesce(1)).collect())
    many = sorted(metrics.daily_zone_metrics(silver.repartition(13, "event_id")).collect())
    assert one == many
    assert sum(r.trip_count for r in one) == silver.count()


def _kinds(spark, expected, actual):
    return {(r.pickup_zone, r.kind) for r in reconcile.reconcile_mismatches(expected, actual).collect()}


def test_damaged_gold_is_caught(spark):
    silver = silver_rows(spark, [(1, z, 100.0, 10.0, 30) for z in "ABCDEFGHIJ"])
    good = metrics.daily_zone_metrics(silver)
    assert reconcile.reconcile_summary(good, good).first().mismatches == 0
    zone = F.col("pickup_zone")
    damaged = (
        good.filter(zone != "A")
        .withColumn("trip_count", F.when(zone == "B", F.col("trip_count") + 1).otherwise(F.col("trip_count")))
        .withColumn("avg_fare", F.when(zone == "C", F.col("avg_fare") + 0.02).when(zone == "D", F.col("avg_fare") + 0.01).otherwise(F.col("avg_fare")))
        .withColumn("avg_distance_km", F.when(zone == "E", F.col("avg_distance_km") + 0.005).otherwise(F.col("avg_distance_km")))
        .withColumn("total_revenue", F.when(zone == "F", F.lit(None)).when(zone == "G", F.lit(float("nan"))).otherwise(F.col("total_revenue")))
    )
    dup = damaged.filter(zone == "H")
    extra = damaged.filter(zone == "I").withColumn("pickup_zone", F.lit("New Zone"))
    actual = damaged.unionByName(dup).unionByName(extra)
    assert _kinds(spark, good, actual) == {
        ("A", "missing"),
        ("B", "different"),
        ("C", "different"),
        ("F", "different"),
        ("G", "different"),
        ("H", "duplicate"),
        ("New Zone", "unexpected"),
    }


def test_gold_totals_and_gate(spark):
    empty = spark.createDataFrame([], metrics.finalize_gold(metrics.zone_partials(silver_rows(spark, [(1, "A", 1.0, 1.0, 1)]))).schema)
    row = metrics.gold_totals(empty).first()
    assert (row.gold_rows, row.total_revenue) == (0, 0.0)
    from tidemark.operators.gates import check_gold

    assert check_gold(metrics.gold_totals(empty)).first().passed is False


def test_large_groups_round_without_overflow(spark):
    from tidemark.functions import half_up_mean

    n = 50_000
    df = spark.range(n).select(F.when(F.col("id") % 2 == 0, F.lit(0.01)).otherwise(F.lit(0.0)).cast("decimal(38,6)").alias("v"))
    row = df.agg(half_up_mean(F.sum("v"), F.count("v")).alias("m")).first()
    assert row.m == 0.01


def test_late_events_count_only_rows_dated_before_their_file(spark):
    from tidemark.operators import dedup as dd
    from tidemark.operators import quality
    from tidemark.model import RAW_LINE_SCHEMA

    def line(n, ts, file="lake/bronze/trip_events/batch_20260110_120000.jsonl"):
        return (file, n, f"e{n}", ts, "A", "B", "1", "5", "9", "1", None, None, None, None, None)

    rows = [
        line(1, "2026-01-10T01:00:00Z"),
        line(2, "2026-01-09T23:59:59Z"),
        line(3, "2026-01-03T12:00:00+05:30"),
        line(4, "2026-01-11T00:30:00Z"),
        line(5, "2026-01-09T10:00:00Z", "lake/bronze/trip_events/batch_20260109_120000.jsonl"),
    ]
    typed = quality.enforce_types(spark.createDataFrame(rows, RAW_LINE_SCHEMA))
    got = {r.batch_id: r for r in metrics.late_events(dd.dedup_batch(quality.filter_valid(typed))).collect()}
    assert set(got) == {"batch_20260110_120000"}
    r = got["batch_20260110_120000"]
    assert (r.late_events, r.max_days_late, r.earliest_event_date) == (2, 7, date(2026, 1, 3))


def test_duplicate_report_compares_fields_null_safely(spark):
    from tidemark.operators import dedup as dd
    from tidemark.operators import quality
    from tidemark.model import RAW_LINE_SCHEMA

    def line(n, eid, fare, driver, batch, file="lake/bronze/trip_events/batch_20260110_120000.jsonl"):
        return (file, n, eid, "2026-01-10T01:00:00Z", "A", "B", "1", "5", fare, "1", None, None, driver, batch, None)

    other = "lake/bronze/trip_events/batch_20260111_120000.jsonl"
    rows = [
        line(1, "same", "9", None, "b1"),
        line(2, "same", "9", None, "b2", other),
        line(3, "fare", "9", "D1", "b1"),
        line(4, "fare", "10", "D1", "b1"),
        line(5, "null", "9", None, "b1"),
        line(6, "null", "9", "D1", "b1"),
        line(7, "stored", "9", None, "b1"),
        line(8, "single", "9", None, "b1"),
    ]
    typed = quality.enforce_types(spark.createDataFrame(rows, RAW_LINE_SCHEMA))
    stored = silver_rows(spark, [(10, "A", 1.0, 1.0, 1)]).withColumn("event_id", F.lit("stored"))
    got = {r.event_id: (r.copies, r.files, r.in_silver, r.conflicting) for r in dd.duplicate_events(quality.filter_valid(typed), stored).collect()}
    assert got == {
        "same": (2, 2, False, False),
        "fare": (2, 1, False, True),
        "null": (2, 1, False, True),
        "stored": (1, 1, True, False),
    }


def test_a_value_too_large_for_exact_sums_is_an_error(spark):
    rows = silver_rows(spark, [(1, "A", 1e300, 1.0, 1)])
    with pytest.raises(Exception, match="fare_inr is too large to be summed exactly"):
        metrics.daily_zone_metrics(rows).collect()
