"""Sources and sinks: Parquet, CSV, partitioned folders, object stores, inline rows."""
from widewright.sources.sinks import (
    LOSSLESS_CSV_READ,
    LOSSLESS_CSV_WRITE,
    OverwriteOfInputError,
    guard_overwrite,
    write_csv,
    write_parquet,
)
from widewright.sources.tables import SCHEMAS, load_table

__all__ = [
    "LOSSLESS_CSV_READ",
    "LOSSLESS_CSV_WRITE",
    "OverwriteOfInputError",
    "SCHEMAS",
    "guard_overwrite",
    "load_table",
    "write_csv",
    "write_parquet",
]
