"""Reconciliation of Gold recomputed from Silver with the published Gold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.model import GOLD_KEYS, RECONCILE_TOLERANCE

# Metric columns of Gold and the names used for them in reconciliation output.
METRIC_NAMES = [
    ("trip_count", "trip_count"),
    ("total_revenue", "revenue"),
    ("avg_fare", "avg_fare"),
    ("avg_distance_km", "avg_distance_km"),
    ("avg_duration_min", "avg_duration_min"),
]
ROUNDED_METRICS = ["revenue", "avg_fare", "avg_distance_km", "avg_duration_min"]

JOIN_COLUMNS = (
    GOLD_KEYS
    + ["in_expected", "in_actual"]
    + [f"{side}_{name}" for _, name in METRIC_NAMES for side in ("expected", "actual")]
)


def _side(gold: DataFrame, side: str) -> DataFrame:
    per_key = Window.partitionBy(*GOLD_KEYS)
    return gold.select(
        *[F.col(k).alias(f"{side}_{k}") for k in GOLD_KEYS],
        *[F.col(src).alias(f"{side}_{name}") for src, name in METRIC_NAMES],
        F.lit(True).alias(f"in_{side}"),
        (F.count(F.lit(1)).over(per_key) > 1).alias(f"{side}_duplicated"),
    )


def reconcile_join(expected: DataFrame, actual: DataFrame, with_duplicates: bool = False) -> DataFrame:
    """Full outer join of two Golds on null-safe keys, keeping one-sided groups.

    A key held twice on one side joins once per copy. Both sides are Gold, one
    row per date and zone, so the join moves little data at any scale.
    """
    e = _side(expected, "expected")
    a = _side(actual, "actual")
    cond = [e[f"expected_{k}"].eqNullSafe(a[f"actual_{k}"]) for k in GOLD_KEYS]
    j = e.join(a, cond, "full_outer")
    cols = [F.coalesce(F.col(f"expected_{k}"), F.col(f"actual_{k}")).alias(k) for k in GOLD_KEYS]
    cols += [F.coalesce(F.col(f"in_{s}"), F.lit(False)).alias(f"in_{s}") for s in ("expected", "actual")]
    cols += [F.col(f"{s}_{name}") for _, name in METRIC_NAMES for s in ("expected", "actual")]
    if with_duplicates:
        cols.append(
            (F.coalesce(F.col("expected_duplicated"), F.lit(False)) | F.coalesce(F.col("actual_duplicated"), F.lit(False))).alias(
                "duplicated"
            )
        )
    return j.select(*cols)


def _bad_metric(name: str, tol: float) -> Column:
    e, a = F.col(f"expected_{name}"), F.col(f"actual_{name}")
    missing = e.isNull() | a.isNull() | F.isnan(e) | F.isnan(a)
    return missing | (F.round(F.abs(e - a), 6) > F.lit(tol))


def mismatch_kind(tol: float = RECONCILE_TOLERANCE) -> Column:
    """The first reason a joined group mismatches, or null when it matches."""
    different = ~F.col("expected_trip_count").eqNullSafe(F.col("actual_trip_count"))
    for name in ROUNDED_METRICS:
        different = different | _bad_metric(name, tol)
    return (
        F.when(~F.col("in_actual"), F.lit("missing"))
        .when(~F.col("in_expected"), F.lit("unexpected"))
        .when(F.col("duplicated"), F.lit("duplicate"))
        .when(different, F.lit("different"))
    )


def reconcile_mismatches(expected: DataFrame, actual: DataFrame, tol: float = RECONCILE_TOLERANCE) -> DataFrame:
    """Groups missing, unexpected, duplicated, or off in count or a metric.

    Differences are rounded to 6 places before the strict comparison, so
    metrics exactly ``tol`` apart match; null or NaN metrics never match.
    """
    j = reconcile_join(expected, actual, with_duplicates=True)
    return j.withColumn("kind", mismatch_kind(tol)).filter(F.col("kind").isNotNull()).select(*JOIN_COLUMNS, "kind")


def reconcile_summary(expected: DataFrame, actual: DataFrame, tol: float = RECONCILE_TOLERANCE) -> DataFrame:
    """One row: expected groups, published groups and mismatching rows.

    Both Golds are read once and grouped by key, which counts the same rows as
    ``reconcile_mismatches``: a key held several times mismatches once per pair.
    """
    sides = [
        gold.select(*GOLD_KEYS, *[F.col(src).alias(name) for src, name in METRIC_NAMES], F.lit(side).alias("side"))
        for side, gold in (("expected", expected), ("actual", actual))
    ]
    groups = sides[0].unionByName(sides[1]).groupBy(*GOLD_KEYS).agg(
        *[F.count_if(F.col("side") == side).alias(f"{side}_rows") for side in ("expected", "actual")],
        *[F.max(F.when(F.col("side") == side, F.col(name))).alias(f"{side}_{name}") for _, name in METRIC_NAMES for side in ("expected", "actual")],
    )
    e, a = F.col("expected_rows"), F.col("actual_rows")
    judged = groups.withColumns({"in_expected": e > 0, "in_actual": a > 0, "duplicated": (e > 1) | (a > 1)})
    wrong = F.when(mismatch_kind(tol).isNotNull(), F.greatest(e, F.lit(1)) * F.greatest(a, F.lit(1)))
    return judged.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(name) for c, name in ((e, "expected_groups"), (a, "actual_groups"), (wrong, "mismatches"))]
    )


def mismatch_sample(mismatches: DataFrame, n: int = 20) -> DataFrame:
    """Up to ``n`` mismatches ordered by date and zone, keys and both values."""
    cols = GOLD_KEYS + [f"{s}_{name}" for _, name in METRIC_NAMES for s in ("expected", "actual")]
    tie_breaks = [F.col(c).asc() for c in cols[len(GOLD_KEYS):]]
    ordered = mismatches.orderBy(F.col("event_date").asc(), F.col("pickup_zone").asc(), *tie_breaks)
    return ordered.limit(n).select(*cols)
