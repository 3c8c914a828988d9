"""Gold metrics per date and pickup zone, and per-batch counts.

Gold sums are accumulated as exact decimals and each mean is rounded once,
half up, from the exact quotient, so results do not depend on row order or
partitioning. Aggregation is split into additive partials (counts and sums)
and a final step; partials of new rows can be merged into stored partials to
update a date without rescanning it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import batch_id_of, half_up_mean, half_up_round, lit_timestamp, utc_date
from tidemark.model import GOLD_COLUMNS, GOLD_KEYS

# Exact accumulator type of money and distance sums.
SUM_DECIMAL = "decimal(38,6)"
# Largest value that may be summed; 100 million of those fit the accumulator.
VALUE_DECIMAL = "decimal(30,6)"

PARTIAL_COLUMNS = [
    "event_date",
    "pickup_zone",
    "trip_count",
    "fare_n",
    "fare_sum",
    "distance_n",
    "distance_sum",
    "duration_n",
    "duration_sum",
]


def _exact(c: str) -> Column:
    """A value as an exact decimal; one that is too large is an error, not a rounded sum."""
    value = F.col(c).try_cast(VALUE_DECIMAL)
    too_large = F.raise_error(F.format_string("%s is too large to be summed exactly: %s", F.lit(c), F.col(c).cast("string")))
    return F.when(F.col(c).isNotNull() & value.isNull(), too_large.cast(SUM_DECIMAL)).otherwise(value.cast(SUM_DECIMAL))


def _value_aggs(src: str, name: str) -> list[Column]:
    return [F.count(src).alias(f"{name}_n"), F.sum(_exact(src)).alias(f"{name}_sum")]


def zone_partials(silver: DataFrame) -> DataFrame:
    """Additive per-(date, zone) partials: counts and exact sums.

    Zones are grouped exactly as stored; case, spaces and empty strings make
    groups of their own. Partial aggregation runs before the shuffle, so a hot
    zone is combined on each executor first.
    """
    return silver.groupBy(*GOLD_KEYS).agg(
        F.count(F.lit(1)).alias("trip_count"),
        *_value_aggs("fare_inr", "fare"),
        *_value_aggs("distance_km", "distance"),
        F.count("duration_min").alias("duration_n"),
        F.sum(F.col("duration_min").cast("long")).alias("duration_sum"),
    )


def merge_partials(partials: DataFrame) -> DataFrame:
    """Combine several partial rows of the same group into one."""
    adds = [F.sum(c).alias(c) for c in PARTIAL_COLUMNS if c not in GOLD_KEYS]
    return partials.groupBy(*GOLD_KEYS).agg(*adds)


def _mean(name: str) -> Column:
    return half_up_mean(F.col(f"{name}_sum"), F.col(f"{name}_n"))


def finalize_gold(partials: DataFrame) -> DataFrame:
    """Gold rows from partials: counts, revenue and means rounded to 2 places."""
    return partials.select(
        "event_date",
        "pickup_zone",
        F.col("trip_count").cast("long").alias("trip_count"),
        half_up_round(F.col("fare_sum")).alias("total_revenue"),
        _mean("fare").alias("avg_fare"),
        _mean("distance").alias("avg_distance_km"),
        half_up_mean(F.col("duration_sum").cast(SUM_DECIMAL), F.col("duration_n")).alias("avg_duration_min"),
    )


def daily_zone_metrics(silver: DataFrame) -> DataFrame:
    """Gold: per event date and pickup zone, trips, revenue and mean fare,
    distance and duration, each rounded half up to 2 places."""
    return finalize_gold(zone_partials(silver))


def gold_totals(gold: DataFrame) -> DataFrame:
    """Row count and revenue total rounded to 2 places; 0 for an empty table.

    The total is an exact decimal sum unless a value is not finite or too
    large, in which case the double sum keeps NaN and infinity visible.
    """
    rev = F.col("total_revenue")
    odd = F.isnan(rev) | (F.abs(rev) == F.lit(float("inf"))) | (rev.isNotNull() & rev.try_cast(VALUE_DECIMAL).isNull())
    agg = gold.agg(
        F.count(F.lit(1)).alias("gold_rows"),
        F.count_if(odd).alias("_odd"),
        F.sum(rev.try_cast(VALUE_DECIMAL).cast(SUM_DECIMAL)).alias("_exact"),
        F.sum(rev).alias("_double"),
    )
    total = F.when(F.col("_odd") > 0, F.round(F.col("_double"), 2)).otherwise(
        F.coalesce(half_up_round(F.col("_exact")), F.lit(0.0))
    )
    return agg.select(F.col("gold_rows").cast("long"), total.alias("total_revenue"))


def gold_preview(gold: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` Gold rows by date and trip count, both descending.

    Zone breaks ties so the preview is a total order; Spark plans a top-k
    that keeps only ``n`` rows per task.
    """
    return gold.orderBy(
        F.col("event_date").desc(), F.col("trip_count").desc(), F.col("pickup_zone").asc()
    ).limit(n).select(*GOLD_COLUMNS)


def file_totals(classified: DataFrame) -> DataFrame:
    """One row: lines read (malformed included), valid and invalid lines, each counted on its own."""
    return classified.agg(
        F.count(F.lit(1)).alias("bronze_records"),
        F.count_if(F.col("is_valid")).alias("valid_records"),
        F.count_if(~F.col("is_valid")).alias("invalid_records"),
    )


def file_batch_counts(classified: DataFrame, silver: DataFrame | None = None) -> DataFrame:
    """The five per-file counts from one pass over the classified lines.

    Lines are first reduced to one row per (file, event id) holding its line
    and valid-line counts; a partial aggregation before the shuffle keeps a
    hot id or file small. Every count follows from that table: lines read
    are its sum, deduplicated rows are its keys with a valid line, and new
    rows are those keys whose id Silver lacks (a join on the id). Lines
    without an id form one key per file and are never valid. Without
    ``silver``, ``new_records`` is 0.
    """
    keys = classified.groupBy("source_file", "event_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.count_if(F.col("is_valid")).alias("_valid"), F.count_if(~F.col("is_valid")).alias("_invalid")
    )
    if silver is None:
        keys = keys.withColumn("_known", F.lit(True))
    else:
        keys = keys.join(silver.select("event_id").distinct().withColumn("_known", F.lit(True)), "event_id", "left")
    per_file = keys.groupBy("source_file").agg(
        F.sum("_lines").alias("bronze_records"),
        F.sum("_valid").alias("valid_records"),
        F.sum("_invalid").alias("invalid_records"),
        F.count_if(F.col("_valid") > 0).alias("dedup_records"),
        F.count_if((F.col("_valid") > 0) & F.col("_known").isNull()).alias("new_records"),
    )
    return per_file.select(
        "source_file",
        batch_id_of("source_file").alias("batch_id"),
        F.col("bronze_records").cast("long"),
        F.col("valid_records").cast("long"),
        F.col("invalid_records").cast("long"),
        F.col("dedup_records").cast("long"),
        F.col("new_records").cast("long"),
    )


def approx_batch_counts(classified: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per file counts with an approximate distinct count of valid event ids.

    The estimate is a HyperLogLog++ sketch merged across tasks, so no task
    sees all ids of a file.
    """
    return classified.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("bronze_records"),
        F.count_if(F.col("is_valid")).alias("valid_records"),
        F.count_if(~F.col("is_valid")).alias("invalid_records"),
        F.approx_count_distinct(F.when(F.col("is_valid"), F.col("event_id")), rsd).alias("dedup_estimate"),
    ).select(
        "source_file",
        batch_id_of("source_file").alias("batch_id"),
        "bronze_records",
        "valid_records",
        "invalid_records",
        F.col("dedup_estimate").cast("long"),
    )


def audit_record(counts: DataFrame, now: datetime | Column) -> DataFrame:
    """The audit row of each batch from its counts.

    ``silver_records`` is the count after in-batch dedup and before ids known
    to Silver are dropped. Status is SUCCESS only with no rejected line.
    """
    return counts.select(
        F.col("batch_id"),
        F.col("bronze_records").cast("long"),
        F.col("valid_records").cast("long"),
        F.col("invalid_records").cast("long"),
        F.col("dedup_records").cast("long").alias("silver_records"),
        F.when(F.col("invalid_records") == 0, F.lit("SUCCESS")).otherwise(F.lit("SUCCESS_WITH_REJECTIONS")).alias("status"),
        lit_timestamp(now).alias("processed_at"),
    )


def file_date(path: Column | str) -> Column:
    """The date in a batch file name (``batch_YYYYMMDD_...``), null if absent."""
    digits = F.regexp_extract(batch_id_of(path), r"^batch_([0-9]{8})_", 1)
    ts = F.try_to_timestamp(F.concat(digits, F.lit("Z")), F.lit("yyyyMMddX"))
    return F.when(digits != "", utc_date(ts))


def late_events(dedup: DataFrame) -> DataFrame:
    """Per file, deduplicated valid events dated before the file's own date."""
    dated = dedup.select("source_file", utc_date("event_timestamp").alias("event_date"), file_date("source_file").alias("file_date"))
    late = dated.filter(F.col("event_date") < F.col("file_date"))
    return late.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("late_events"),
        F.max(F.datediff("file_date", "event_date")).cast("int").alias("max_days_late"),
        F.min("event_date").alias("earliest_event_date"),
    ).select("source_file", batch_id_of("source_file").alias("batch_id"), "late_events", "max_days_late", "earliest_event_date")
