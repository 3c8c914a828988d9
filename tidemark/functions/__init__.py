"""Column expressions shared by the operators; all are built-in Spark functions."""

from tidemark.functions.columns import (
    batch_id_of,
    file_stem,
    finite_double,
    half_up_mean,
    half_up_round,
    iso_timestamp,
    lit_timestamp,
    minutes_between,
    truncated_int,
    utc_date,
)

__all__ = [
    "batch_id_of",
    "file_stem",
    "finite_double",
    "half_up_mean",
    "half_up_round",
    "iso_timestamp",
    "lit_timestamp",
    "minutes_between",
    "truncated_int",
    "utc_date",
]
