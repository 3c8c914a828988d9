"""Typing, event dates and the valid/invalid split on hand-built rows."""

from datetime import date, datetime, timezone

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.model import EVENT_FIELDS, RAW_LINE_SCHEMA
from tidemark.operators import quality


def raw_rows(spark, rows):
    """Rows of raw text fields; unspecified fields are a valid trip."""
    base = {
        "event_id": "e1",
        "event_timestamp": "2026-01-05T10:15:30+00:00",
        "pickup_zone": "Lantern Bay",
        "dropoff_zone": "Mill Reach",
        "distance_km": "12.5",
        "duration_min": "35",
        "fare_inr": "250.0",
        "passenger_count": "2",
        "payment_method": "Card",
        "vehicle_type": "Standard Cab",
        "driver_id": "DRV_10001",
        "batch_id": "batch_20260105_101530",
    }
    out = []
    for i, r in enumerate(rows, start=1):
        merged = {**base, **r}
        raw = merged.pop("raw_line", None)
        if raw is not None:
            merged = {f: None for f in EVENT_FIELDS}
        out.append(("lake/bronze/trip_events/batch_20260105_101530.jsonl", i, *[merged[f] for f in EVENT_FIELDS], raw))
    return spark.createDataFrame(out, RAW_LINE_SCHEMA)


def typed_values(spark, field, values):
    df = quality.enforce_types(raw_rows(spark, [{field: v} for v in values]))
    return [r[field] for r in df.orderBy("line_no").collect()]


def test_numbers_truncate_and_reject_junk(spark):
    assert typed_values(spark, "duration_min", ["7.9", "0.5", "2.0", "4294967298", "-3", "12,50", "NaN"]) == [
        7, 0, 2, None, -3, None, None
    ]
    assert typed_values(spark, "fare_inr", ["1.0E7", "NaN", "Infinity", "-Infinity", "unknown", "", "12,50", "1e400"]) == [
        10000000.0, None, None, None, None, None, None, None
    ]


def test_times_use_offsets_and_utc_when_absent(spark):
    utc = timezone.utc
    got = typed_values(
        spark,
        "event_timestamp",
        ["2026-03-02T01:30:00+05:30", "2026-01-15T03:04:21Z", "2026-01-05 10:15:30", "2026-02-30T10:00:00+00:00", "not-a-time", ""],
    )
    want = [datetime(2026, 3, 1, 20, 0, tzinfo=utc), datetime(2026, 1, 15, 3, 4, 21, tzinfo=utc), datetime(2026, 1, 5, 10, 15, 30, tzinfo=utc), None, None, None]
    as_utc = [g.replace(tzinfo=utc) if g is not None else None for g in got]
    assert as_utc == want


def test_event_date_ignores_session_time_zone(spark):
    rows = raw_rows(spark, [{"event_timestamp": "2026-03-02T01:30:00+05:30"}, {"event_timestamp": "2026-01-05 23:59:59"}])
    results = []
    for tz in ["UTC", "America/Los_Angeles", "Asia/Kolkata"]:
        spark.conf.set("spark.sql.session.timeZone", tz)
        try:
            dated = quality.derive_event_date(quality.enforce_types(rows))
            results.append([(r.event_date, r.micros) for r in dated.select("event_date", F.unix_micros("event_timestamp").alias("micros")).orderBy("line_no").collect()])
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert results[0] == results[1] == results[2]
    assert [d for d, _ in results[0]] == [date(2026, 3, 1), date(2026, 1, 5)]


def test_rules_split_rows_and_name_what_broke(spark):
    rows = raw_rows(
        spark,
        [
            {},
            {"distance_km": None},
            {"distance_km": "unknown"},
            {"pickup_zone": ""},
            {"passenger_count": "5"},
            {"passenger_count": None, "distance_km": "0"},
            # A made-up malformed line for the test.
            {"raw_line": '{"event_id": "x" "oops"'},
        ],
    )
    typed = quality.enforce_types(rows)
    valid = [r.line_no for r in quality.filter_valid(typed).collect()]
    invalid = quality.filter_invalid(typed).orderBy("line_no").collect()
    assert sorted(valid) == [1, 4]
    assert [r.line_no for r in invalid] == [2, 3, 5, 6, 7]
    assert invalid[-1].raw_line.startswith('{"event_id"')
    counts = {(r.field): r.rejected for r in quality.rejection_counts(typed).collect()}
    assert counts["distance_km"] == 4
    assert counts["passenger_count"] == 3
    assert counts["event_id"] == 1


text = st.one_of(st.none(), st.sampled_from(["", "0", "1", "2.5", "-1", "4", "5", "NaN", "x", "1e3", "7.9", "12,5"]))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(text, text, text, text), min_size=1, max_size=12))
def test_valid_and_invalid_partition_the_input(spark, values):
    rows = raw_rows(
        spark,
        [{"distance_km": a, "duration_min": b, "fare_inr": c, "passenger_count": d} for a, b, c, d in values],
    )
    typed = quality.enforce_types(rows)
    valid = {r.line_no for r in quality.filter_valid(typed).collect()}
    invalid = {r.line_no for r in quality.filter_invalid(typed).collect()}
    assert valid.isdisjoint(invalid)
    assert valid | invalid == set(range(1, len(values) + 1))
