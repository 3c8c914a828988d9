"""Physical plans: pruning, pushdown, broadcast of small batches, no Python."""

import re
from datetime import datetime, timezone

from tests.conftest import data_dir
from tidemark.operators import dedup as dd
from tidemark.operators import metrics, quality
from tidemark.plans import table_runs
from tidemark.tables import Tables

NOW = datetime(2026, 4, 1, tzinfo=timezone.utc)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_new_events_reads_only_ids_from_silver_and_broadcasts_small_batches(spark):
    t = Tables(spark, data_dir("sf0.001"))
    newest = t.trip_events.agg({"source_file": "max"}).first()[0]
    lines = t.trip_events.filter(t.trip_events.source_file == newest)
    d = dd.dedup_batch(quality.filter_valid(quality.enforce_types(lines)))
    p = plan(dd.new_events(d, t.silver_trips, NOW))
    silver_scans = [line for line in p.splitlines() if "silver_trips" in line and "ReadSchema" in line]
    assert silver_scans and all("ReadSchema: struct<event_id:string>" in line for line in silver_scans)
    assert "BroadcastHashJoin" in p or "BroadcastExchange" in p


def test_landed_lines_are_scanned_once(spark):
    folder = data_dir("sf0.001")
    for run in (table_runs.batch_counts, table_runs.new_events):
        assert sum("FileScan" in line and "trip_events" in line for line in plan(run(spark, folder)).splitlines()) == 1


def test_file_filter_is_pushed_to_the_scan(spark):
    t = Tables(spark, data_dir("sf0.001"))
    df = t.trip_events.filter(t.trip_events.source_file == "x")
    assert "PushedFilters: [IsNotNull(source_file), EqualTo(source_file,x)]" in plan(df)


def test_hot_paths_have_no_python_evaluation(spark):
    folder = data_dir("sf0.001")
    for df in [
        table_runs.daily_zone_metrics(spark, folder),
        table_runs.batch_counts(spark, folder),
        table_runs.reconcile_mismatches(spark, folder),
        table_runs.duplicate_events(spark, folder),
        table_runs.ledger_health(spark, folder),
    ]:
        p = plan(df)
        assert "EvalPython" not in p and "PythonUDF" not in p


def test_gold_aggregates_partially_before_the_shuffle(spark):
    t = Tables(spark, data_dir("sf0.001"))
    p = t.silver_trips.transform(metrics.daily_zone_metrics)._jdf.queryExecution().executedPlan().toString()
    assert p.count("HashAggregate") >= 2
    gold_scan = [line for line in p.splitlines() if "ReadSchema" in line][0]
    assert "payment_method" not in gold_scan and "driver_id" not in gold_scan


def test_dedup_keeps_one_row_per_key_before_the_shuffle(spark):
    t = Tables(spark, data_dir("sf0.001"))
    d = dd.dedup_batch(quality.filter_valid(quality.enforce_types(t.trip_events)))
    d.count()
    p = plan(d)
    exchange = p.index("Exchange")
    assert "WindowGroupLimit" in p[exchange:], "a partial group limit must run below the exchange"


def test_typing_and_filtering_are_short_enough_to_be_compiled(spark, capsys):
    """The JVM interprets methods of 8,000 bytes and more, which is many times slower; a query adds its own part to these."""
    lines = quality.enforce_types(Tables(spark, data_dir("sf0.001")).trip_events)
    for split in (quality.filter_valid(lines), quality.filter_invalid(lines)):
        split.explain("codegen")
        sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
        assert sizes and max(sizes) < 6000
