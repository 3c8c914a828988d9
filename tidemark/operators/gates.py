"""Quality gates. Each returns a verdict DataFrame (``passed``, ``reason``).

Verdicts cover many batches in one pass; jobs call ``require`` to stop at a
failed verdict.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.model import ACCEPTED_AUDIT_STATUSES


class GateFailedError(RuntimeError):
    """A quality gate returned a failed verdict."""


def require(verdict: DataFrame, gate: str, limit: int = 20) -> None:
    """Raise ``GateFailedError`` when any verdict row failed.

    Only up to ``limit`` failing rows reach the driver, for the message.
    """
    bad = verdict.filter(~F.col("passed")).limit(limit).collect()
    if bad:
        shown = "; ".join(str(r.asDict()) for r in bad)
        raise GateFailedError(f"{gate} failed: {shown}")


def check_classification(counts: DataFrame) -> DataFrame:
    """Per batch: every line is either valid or invalid, exactly once."""
    ok = F.col("bronze_records") == F.col("valid_records") + F.col("invalid_records")
    ok = F.coalesce(ok, F.lit(False))
    reason = F.when(
        ~ok,
        F.format_string(
            "bronze %s != valid %s + invalid %s",
            F.col("bronze_records"),
            F.col("valid_records"),
            F.col("invalid_records"),
        ),
    )
    return counts.select("batch_id", ok.alias("passed"), reason.alias("reason"))


def audit_reason(present: Column) -> Column:
    """First rule an audit row breaks, in order; null when it passes."""
    counts = ["bronze_records", "valid_records", "invalid_records", "silver_records"]
    negative = F.least(*[F.col(c) for c in counts]) < 0
    unbalanced = F.col("bronze_records") != F.col("valid_records") + F.col("invalid_records")
    return (
        F.when(present.isNull(), F.lit("missing"))
        .when(~F.coalesce(F.upper("status").isin(*ACCEPTED_AUDIT_STATUSES), F.lit(False)), F.lit("status"))
        .when(F.coalesce(negative, F.lit(False)), F.lit("negative"))
        .when(F.coalesce(unbalanced, F.lit(False)), F.lit("unbalanced"))
        .when(F.coalesce(F.col("silver_records") > F.col("valid_records"), F.lit(False)), F.lit("silver_exceeds_valid"))
    )


def check_gold(totals: DataFrame) -> DataFrame:
    """Published Gold has a row and a finite, non-negative revenue total."""
    rev = F.col("total_revenue")
    reason = (
        F.when(F.col("gold_rows") < 1, F.lit("gold has no rows"))
        .when(rev.isNull() | F.isnan(rev), F.lit("revenue total is NaN"))
        .when(F.abs(rev) == F.lit(float("inf")), F.lit("revenue total is infinite"))
        .when(rev < 0, F.lit("revenue total is negative"))
    )
    return totals.select(reason.isNull().alias("passed"), reason.alias("reason"))


def check_reconciliation(summary: DataFrame) -> DataFrame:
    """Silver yields Gold groups and no group mismatches."""
    reason = F.when(F.col("expected_groups") <= 0, F.lit("silver is empty: no gold groups")).when(
        F.col("mismatches") > 0, F.format_string("%d groups mismatch", F.col("mismatches"))
    )
    return summary.select(reason.isNull().alias("passed"), reason.alias("reason"))


def check_silver_unique(silver: DataFrame) -> DataFrame:
    """Silver holds every event id exactly once.

    Distinct ids are counted with a two-level aggregation, partial before the
    shuffle, so no single task holds all ids.
    """
    per_id = silver.groupBy("event_id").agg(F.count(F.lit(1)).alias("_n"))
    totals = per_id.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("silver_rows"),
        F.count("event_id").cast("long").alias("_ids"),
        F.max(F.when(F.col("event_id").isNull(), F.col("_n"))).alias("_null_rows"),
    )
    distinct_ids = F.col("_ids")
    ok = F.col("silver_rows") == distinct_ids
    reason = F.when(~ok, F.format_string("%d rows but %d distinct event ids", F.col("silver_rows"), distinct_ids))
    return totals.select("silver_rows", distinct_ids.alias("distinct_ids"), ok.alias("passed"), reason.alias("reason"))
