"""Schemas, layout and validity rules of the trip-event lake."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Landing folder prefix of batch files, relative to the lake root.
LANDING_PREFIX = "lake/bronze/trip_events/"

# The twelve fields of a trip event, in their JSON order.
EVENT_FIELDS = [
    "event_id",
    "event_timestamp",
    "pickup_zone",
    "dropoff_zone",
    "distance_km",
    "duration_min",
    "fare_inr",
    "passenger_count",
    "payment_method",
    "vehicle_type",
    "driver_id",
    "batch_id",
]

# Audit statuses a completed ingest run may record (compared upper-cased).
ACCEPTED_AUDIT_STATUSES = ["SUCCESS", "SUCCESS_WITH_REJECTIONS"]

# Attempt statuses that mean a batch needs no new run (compared as stored).
COMPLETED_ATTEMPT_STATUSES = ["SUCCESS", "RUNNING"]

# Longest failure reason kept in the attempt ledger.
MAX_REASON_CHARS = 4000

# Minutes after which a RUNNING attempt counts as stale.
STALE_MINUTES = 120

# Allowed absolute difference between recomputed and published metrics.
RECONCILE_TOLERANCE = 0.01

EVENT_TYPES = {
    "event_id": T.StringType(),
    "event_timestamp": T.TimestampType(),
    "pickup_zone": T.StringType(),
    "dropoff_zone": T.StringType(),
    "distance_km": T.DoubleType(),
    "duration_min": T.IntegerType(),
    "fare_inr": T.DoubleType(),
    "passenger_count": T.IntegerType(),
    "payment_method": T.StringType(),
    "vehicle_type": T.StringType(),
    "driver_id": T.StringType(),
    "batch_id": T.StringType(),
}


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_LINE_SCHEMA = _struct(
    [("source_file", T.StringType()), ("line_no", T.IntegerType())]
    + [(f, T.StringType()) for f in EVENT_FIELDS]
    + [("raw_line", T.StringType())]
)

TYPED_EVENT_FIELDS = [(f, EVENT_TYPES[f]) for f in EVENT_FIELDS]

SILVER_SCHEMA = _struct(
    TYPED_EVENT_FIELDS
    + [("ingestion_timestamp", T.TimestampType()), ("event_date", T.DateType())]
)
SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]

QUARANTINE_SCHEMA = _struct(
    [("quarantine_batch", T.StringType())]
    + TYPED_EVENT_FIELDS
    + [("event_date", T.DateType())]
)
QUARANTINE_COLUMNS = [f.name for f in QUARANTINE_SCHEMA.fields]

# Columns stored in the quarantine; the raw line and the broken rules explain why
# a row was rejected. A row that is ``cleared`` stands for an emptied batch and is
# never read back.
QUARANTINE_FILE_SCHEMA = _struct(
    TYPED_EVENT_FIELDS
    + [
        ("line_no", T.IntegerType()),
        ("raw_line", T.StringType()),
        ("rejected_rules", T.ArrayType(T.StringType())),
        ("cleared", T.BooleanType()),
        ("event_date", T.DateType()),
    ]
)

GOLD_SCHEMA = _struct(
    [
        ("event_date", T.DateType()),
        ("pickup_zone", T.StringType()),
        ("trip_count", T.LongType()),
        ("total_revenue", T.DoubleType()),
        ("avg_fare", T.DoubleType()),
        ("avg_distance_km", T.DoubleType()),
        ("avg_duration_min", T.DoubleType()),
    ]
)
GOLD_COLUMNS = [f.name for f in GOLD_SCHEMA.fields]
GOLD_KEYS = ["event_date", "pickup_zone"]

AUDIT_SCHEMA = _struct(
    [
        ("batch_id", T.StringType()),
        ("bronze_records", T.LongType()),
        ("valid_records", T.LongType()),
        ("invalid_records", T.LongType()),
        ("silver_records", T.LongType()),
        ("status", T.StringType()),
        ("processed_at", T.TimestampType()),
    ]
)
AUDIT_COLUMNS = [f.name for f in AUDIT_SCHEMA.fields]

ATTEMPT_SCHEMA = _struct(
    [
        ("attempt_id", T.StringType()),
        ("batch_id", T.StringType()),
        ("status", T.StringType()),
        ("started_at", T.TimestampType()),
        ("finished_at", T.TimestampType()),
        ("failure_reason", T.StringType()),
    ]
)
ATTEMPT_COLUMNS = [f.name for f in ATTEMPT_SCHEMA.fields]

# The attempt ledger is an append-only log: opening an attempt appends a
# RUNNING row and closing it appends a terminal row; recorded_at orders them.
ATTEMPT_LOG_SCHEMA = _struct(
    [(f.name, f.dataType) for f in ATTEMPT_SCHEMA.fields] + [("recorded_at", T.TimestampType())]
)

LISTING_SCHEMA = _struct(
    [("path", T.StringType()), ("size_bytes", T.LongType()), ("modified_at", T.TimestampType())]
)


@dataclass(frozen=True)
class Lake:
    """Locations of one lake. Every path is a Hadoop-compatible URI or folder.

    ``root`` holds the landing folder (``root/LANDING_PREFIX``); the other
    folders hold the managed tables. Catalog names are those under which the
    serving tables are registered.
    """

    root: str
    silver: str
    quarantine: str
    gold: str
    gold_state: str
    serving_gold: str
    audit: str
    attempts: str
    silver_table: str = "silver_trips"
    gold_table: str = "gold_daily_zone"
    audit_table: str = "batch_audit"
    attempts_table: str = "run_attempts"

    @classmethod
    def at(cls, root: str, table_prefix: str = "") -> "Lake":
        """A lake whose tables live in standard sub-folders of ``root``."""
        r = root.rstrip("/")
        p = table_prefix
        return cls(
            root=r,
            silver=f"{r}/lake/silver/trip_events",
            quarantine=f"{r}/lake/quarantine/trip_events",
            gold=f"{r}/lake/gold/daily_zone_metrics",
            gold_state=f"{r}/lake/gold/daily_zone_state",
            serving_gold=f"{r}/serving/gold_daily_zone",
            audit=f"{r}/serving/batch_audit",
            attempts=f"{r}/serving/run_attempts",
            silver_table=f"{p}silver_trips",
            gold_table=f"{p}gold_daily_zone",
            audit_table=f"{p}batch_audit",
            attempts_table=f"{p}run_attempts",
        )

    @property
    def silver_ids(self) -> str:
        """Folder of the index of stored event ids."""
        return f"{self.silver}_ids"

    @property
    def commit(self) -> str:
        """Folder of the record of the newest ingest and its staged rows."""
        return f"{self.silver}_commit"

    @property
    def withdrawn(self) -> str:
        """Folder of the log of withdrawn batches."""
        return f"{self.audit}_withdrawn"

    @property
    def landing(self) -> str:
        return f"{self.root}/{LANDING_PREFIX.rstrip('/')}"

    def location(self, relative_path: str) -> str:
        """Absolute location of a path given relative to the lake root."""
        return f"{self.root}/{relative_path}"
