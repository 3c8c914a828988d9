"""Batch names, batch selection, audit verdicts, staleness and closing attempts."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tidemark.model import ATTEMPT_SCHEMA, AUDIT_SCHEMA, LISTING_SCHEMA, Lake
from tidemark.operators import ledger
from tidemark.plans import attempts as attempt_log

UTC = timezone.utc
P = "lake/bronze/trip_events/"


def listing(spark, paths):
    return spark.createDataFrame([(p, 10, datetime(2026, 1, 1, tzinfo=UTC)) for p in paths], LISTING_SCHEMA)


# One way to break each part of a batch path, in the order in which the parts are checked.
BREAKS = [
    ("prefix", lambda folder, name, end: (folder.upper(), name, end)),
    ("nested", lambda folder, name, end: (folder + "2026/", name, end)),
    ("extension", lambda folder, name, end: (folder, name, end + " ")),
    ("stem_prefix", lambda folder, name, end: (folder, name.replace("_", "-", 1), end)),
    ("stem_format", lambda folder, name, end: (folder, name + "0", end)),
]


def verdicts(spark, paths):
    return {r.path: r for r in ledger.parse_batch_path(listing(spark, paths)).collect()}


def test_the_first_broken_part_of_a_path_is_named(spark):
    expected = {}
    for first in range(len(BREAKS)):
        for last in range(first, len(BREAKS)):
            parts = (P, "batch_20270704_081500", ".jsonl")
            for _, spoil in {first: BREAKS[first], last: BREAKS[last]}.values():
                parts = spoil(*parts)
            expected["".join(parts)] = BREAKS[first][0]
    found = verdicts(spark, list(expected))
    assert {path: r.error.split(":")[0] for path, r in found.items()} == expected
    assert not any(r.accepted or r.batch_id or r.batch_ts for r in found.values())


def test_only_real_dates_and_times_are_accepted(spark):
    """Names for all months, all days of a leap February, and all hours, real ones or not."""
    stamps = [f"2028{m:02}01_000000" for m in range(15)] + [f"202802{d:02}_120000" for d in range(32)] + [f"20280229_{h:02}5959" for h in range(26)]
    found = verdicts(spark, [f"{P}batch_{s}.jsonl" for s in stamps])
    for stamp in stamps:
        try:
            when = datetime.strptime(stamp, "%Y%m%d_%H%M%S").replace(tzinfo=UTC)
        except ValueError:
            when = None
        row = found[f"{P}batch_{stamp}.jsonl"]
        assert row.accepted == (when is not None)
        assert (row.error or "timestamp:").startswith("timestamp:")
        assert row.batch_id == (f"batch_{stamp}" if when else None)
        assert when is None or row.batch_ts.replace(tzinfo=UTC) == when


def attempts_df(spark, rows):
    return spark.createDataFrame(rows, ATTEMPT_SCHEMA)


def audit_df(spark, rows):
    return spark.createDataFrame(rows, AUDIT_SCHEMA)


def t(day, hour=0, minute=0, second=0):
    return datetime(2026, 1, day, hour, minute, second, tzinfo=UTC)


def test_newest_pending_batch_is_chosen(spark):
    found = ledger.discover_batches(
        listing(spark, [P + "batch_20260103_000000.jsonl", P + "batch_20260101_000000.jsonl", P + "batch_20260102_000000.jsonl", P + "bad.csv"])
    )
    att = attempts_df(spark, [("a1", "batch_20260102_000000", "SUCCESS", t(2), t(2, 1), None)])
    aud = audit_df(spark, [], )
    completed = ledger.completed_batches(att, aud)
    nb = ledger.next_batch(ledger.pending_batches(found, completed)).collect()
    assert [r.batch_id for r in nb] == ["batch_20260103_000000"]


def test_nothing_pending_fails(spark):
    found = ledger.discover_batches(listing(spark, [P + "batch_20260101_000000.jsonl"]))
    for status in ["SUCCESS", "RUNNING"]:
        att = attempts_df(spark, [("a1", "batch_20260101_000000", status, t(2), None, None)])
        with pytest.raises(ledger.NothingPendingError):
            ledger.next_batch(ledger.pending_batches(found, ledger.completed_batches(att, audit_df(spark, []))))


def test_no_batch_files_fails(spark):
    with pytest.raises(ledger.NoBatchFilesError):
        ledger.discover_batches(listing(spark, [P + "README.txt", P + "_SUCCESS"]))


def test_failed_latest_attempt_overrides_successful_audit(spark):
    att = attempts_df(
        spark,
        [
            ("a1", "b3", "SUCCESS", t(3), t(3, 1), None),
            ("a2", "b3", "FAILED", t(4), t(4, 1), "boom"),
        ],
    )
    aud = audit_df(spark, [("b3", 1, 1, 0, 1, "SUCCESS", t(3, 2)), ("b6", 1, 1, 0, 1, "success", t(6))])
    assert sorted(r.batch_id for r in ledger.completed_batches(att, aud).collect()) == ["b6"]


def test_audit_verdicts_name_the_first_broken_rule(spark):
    att = attempts_df(spark, [(f"a{i}", f"b{i}", "SUCCESS", t(1), t(1), None) for i in range(6)])
    aud = audit_df(
        spark,
        [
            ("b0", 10, 10, 0, 10, "SUCCESS", t(2)),
            ("b2", 10, 10, 0, 10, "FAILED", t(2)),
            ("b3", -1, 0, 0, 0, "SUCCESS", t(2)),
            ("b4", 10, 8, 1, 8, "SUCCESS", t(2)),
            ("b5", 10, 8, 2, 9, "success_with_rejections", t(2)),
            ("b5", 10, 10, 0, 10, "SUCCESS", t(1)),
        ],
    )
    got = {r.batch_id: (r.passed, r.reason) for r in ledger.check_audit(att, aud).collect()}
    assert got == {
        "b0": (True, None),
        "b1": (False, "missing"),
        "b2": (False, "status"),
        "b3": (False, "negative"),
        "b4": (False, "unbalanced"),
        "b5": (False, "silver_exceeds_valid"),
    }


def test_stale_means_latest_running_and_over_the_threshold(spark):
    as_of = datetime(2024, 1, 29, 2, 0, 59, tzinfo=UTC)
    att = attempts_df(
        spark,
        [
            ("a1", "old", "RUNNING", as_of - timedelta(minutes=121), None, None),
            ("a2", "edge", "RUNNING", as_of - timedelta(minutes=120, seconds=59), None, None),
            ("a3", "superseded", "RUNNING", as_of - timedelta(days=2), None, None),
            ("a4", "superseded", "SUCCESS", as_of - timedelta(days=1), as_of, None),
        ],
    )
    rows = ledger.stale_attempts(att, as_of).collect()
    assert [(r.batch_id, r.age_minutes) for r in rows] == [("old", 121)]


def test_latest_attempt_breaks_ties_by_attempt_id(spark):
    att = attempts_df(spark, [("a1", "b", "FAILED", t(1), t(1), "x"), ("a9", "b", "SUCCESS", t(1), t(1), None)])
    assert [r.attempt_id for r in ledger.latest_attempt(att).collect()] == ["a9"]


def test_closing_attempts(spark, scratch):
    lake = Lake.at(scratch)
    att = attempts_df(
        spark,
        [("a1", "b1", "RUNNING", t(1), None, None), ("a2", "b2", "SUCCESS", t(1), t(1, 1), None)],
    )
    attempt_log.seed_attempts(att, lake)
    outcomes = spark.createDataFrame([("a1", "FAILED", "y" * 5000), ("a2", "FAILED", "z")], "attempt_id string, status string, failure_reason string")
    refused = attempt_log.close_attempts(spark, lake, outcomes, t(2))
    assert [r.attempt_id for r in refused.collect()] == ["a2"]
    state = {r.attempt_id: r for r in attempt_log.current_attempts(spark, lake).collect()}
    assert state["a1"].status == "FAILED" and len(state["a1"].failure_reason) == 4000
    assert state["a2"].status == "SUCCESS" and state["a2"].failure_reason is None
    with pytest.raises(ledger.NoRunningAttemptError):
        attempt_log.close_attempts(spark, lake, outcomes, t(3))
    again = {r.attempt_id: r for r in attempt_log.current_attempts(spark, lake).collect()}
    assert again == state
    assert attempt_log.read_attempt_log(spark, lake).count() == 3


def test_opened_attempts_keep_their_ids(spark, scratch):
    lake = Lake.at(scratch)
    batches = spark.createDataFrame([("b1",), ("b2",)], "batch_id string")
    rows = attempt_log.open_attempts(batches, lake, t(5))
    first = sorted(r.attempt_id for r in rows.collect())
    assert first == sorted(r.attempt_id for r in rows.collect())
    assert len(set(first)) == 2
    stored = attempt_log.current_attempts(spark, lake).filter(F.col("status") == "RUNNING")
    assert sorted(r.attempt_id for r in stored.collect()) == first
