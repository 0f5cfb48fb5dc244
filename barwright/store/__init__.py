"""Table storage for the jobs: date-partitioned Parquet with validated, idempotent writes."""

from barwright.store.checks import ConstraintError
from barwright.store.store import Store
from barwright.store.table import ConcurrentWriteError, Table, TableSpec

__all__ = ["ConcurrentWriteError", "ConstraintError", "Store", "Table", "TableSpec"]
