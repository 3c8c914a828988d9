"""Typing, validation and quarantine split of landed trip events.

One rule list drives both sides of the split: a row is valid when every rule
holds, and invalid otherwise, including when a rule meets a null. The two
sides therefore partition the input exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import finite_double, iso_timestamp, lit_timestamp, truncated_int, utc_date
from tidemark.model import EVENT_FIELDS

# How each raw text field is typed; fields not listed stay text.
TYPE_PARSERS: dict[str, Callable[[Column], Column]] = {
    "event_timestamp": iso_timestamp,
    "distance_km": finite_double,
    "duration_min": truncated_int,
    "fare_inr": finite_double,
    "passenger_count": truncated_int,
}

# The eight validity rules, named by the field they test. Each maps the typed
# column to a condition that must be true for a valid row.
Rule = tuple[str, Callable[[Column], Column]]
TRIP_RULES: list[Rule] = [
    ("event_id", lambda c: c.isNotNull()),
    ("event_timestamp", lambda c: c.isNotNull()),
    ("pickup_zone", lambda c: c.isNotNull()),
    ("dropoff_zone", lambda c: c.isNotNull()),
    ("distance_km", lambda c: c > 0),
    ("duration_min", lambda c: c > 0),
    ("fare_inr", lambda c: c > 0),
    ("passenger_count", lambda c: c.between(1, 4)),
]


def enforce_types(raw: DataFrame, parsers: dict[str, Callable[[Column], Column]] | None = None) -> DataFrame:
    """Type the raw text fields; unparseable values become null.

    Other columns (the file, line number and raw line) pass through unchanged.
    """
    parsers = TYPE_PARSERS if parsers is None else parsers
    return raw.withColumns({name: fn(F.col(name)) for name, fn in parsers.items() if name in raw.columns})


def derive_event_date(df: DataFrame, ts_col: str = "event_timestamp", out: str = "event_date") -> DataFrame:
    """Add the UTC calendar date of ``ts_col``, null when the time is null."""
    return df.withColumn(out, utc_date(ts_col))


def stamp_ingestion(df: DataFrame, now: datetime | None = None) -> DataFrame:
    """Add ``ingestion_timestamp``: one fixed value for the whole run.

    The clock is read once, here, so every task and every write of the run
    carries the identical time.
    """
    if now is None:
        from datetime import timezone

        now = datetime.now(timezone.utc)
    return df.withColumn("ingestion_timestamp", lit_timestamp(now))


def broken_rules(rules: Sequence[Rule] = TRIP_RULES) -> Column:
    """Array of the names of the rules a typed row breaks (empty if none)."""
    return F.array_compact(
        F.array(*[F.when(~F.coalesce(fn(F.col(name)), F.lit(False)), F.lit(name)) for name, fn in rules])
    )


def is_valid(rules: Sequence[Rule] = TRIP_RULES) -> Column:
    """True exactly when every rule holds; a rule meeting a null is broken."""
    cond = F.lit(True)
    for name, fn in rules:
        cond = cond & F.coalesce(fn(F.col(name)), F.lit(False))
    return cond


def classify(typed: DataFrame, rules: Sequence[Rule] = TRIP_RULES) -> DataFrame:
    """Add ``is_valid`` and ``rejected_rules`` to typed rows."""
    return typed.withColumns({"is_valid": is_valid(rules), "rejected_rules": broken_rules(rules)})


_KEY = ["source_file", "line_no"]


def filter_valid(typed: DataFrame, rules: Sequence[Rule] = TRIP_RULES) -> DataFrame:
    """Typed rows passing every rule, with the key and the twelve event fields."""
    keep = [c for c in _KEY + EVENT_FIELDS if c in typed.columns]
    return typed.filter(is_valid(rules)).select(*keep)


def filter_invalid(typed: DataFrame, rules: Sequence[Rule] = TRIP_RULES) -> DataFrame:
    """The exact complement of ``filter_valid``, with raw line and event date."""
    keep = [c for c in _KEY + EVENT_FIELDS + ["raw_line"] if c in typed.columns]
    return derive_event_date(typed.filter(~is_valid(rules)).select(*keep))


def rejection_counts(typed: DataFrame, rules: Sequence[Rule] = TRIP_RULES) -> DataFrame:
    """Per file and broken rule, the number of lines breaking it.

    A line breaking two rules counts under both. Counting is partial before
    the shuffle, so one hot file or rule does not gather its rows in a task.
    """
    from tidemark.functions import batch_id_of

    return (
        typed.select("source_file", F.explode(broken_rules(rules)).alias("field"))
        .groupBy("source_file", "field")
        .agg(F.count(F.lit(1)).alias("rejected"))
        .select("source_file", batch_id_of("source_file").alias("batch_id"), "field", "rejected")
    )
