"""DataFrame operators. Each takes and returns DataFrames and reads no storage."""
