"""A versioned Parquet table with atomic writes.

Overwriting partitions in place loses rows if a job fails between deleting the old files and moving
in the new ones. Instead, Spark writes every change to a new folder, and a small versioned manifest
then lists the folders that make up the table. Files are never modified or deleted.

Updates are merge-on-read. Each is written as a *revision*: a full row that supersedes older rows
with the same key. Write cost therefore depends on the batch size, however old the updated rows are.
Reads apply the revisions, and compaction merges them into the base files.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barwright.days import DayRange
from barwright.operators.constraints import all_not_null
from barwright.operators.merge import IS_UPDATE, last_per_key, get_new_rows
from barwright.runtime.files import Location
from barwright.runtime.session import create_local_dataframe
from barwright.schemas import LONG, extend_schema

# Supported partition grains and their maximum length in days.
PARTITION_GRAIN_DAYS = {"day": 1, "week": 7, "month": 31, "quarter": 92, "year": 366}
DEFAULT_PARTITION_GRAIN = "month"
MAX_FOLDERS_PER_PERIOD = 32

_UNDATED_PARTITION = "all"
# Spark can shift earlier dates during Parquet predicate pushdown, which drops matching rows.
_GREGORIAN_CUTOVER = date(1582, 10, 15)

_PartitionFolders = dict[str, list[str]]


class ConcurrentWriteError(RuntimeError):
    """Another job modified the table after this one read it. The job is safe to retry."""


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, key and constraints.

    `date_column` partitions the table. It is non-null and determined by `key`, so an update never
    moves a row between partitions. `id_column` is generated on insert.
    With `checks_ticker`, the `ticker_id` of every written row must be registered.
    """

    name: str
    schema: StructType
    key: tuple[str, ...]
    date_column: str | None = None
    id_column: str | None = None
    required: tuple[str, ...] = ()
    checks_ticker: bool = False


@dataclass(frozen=True)
class PartitionScope:
    """The partitions that a batch can affect, optionally restricted to a date range."""

    periods: frozenset[str]
    days: DayRange | None = None

    @classmethod
    def measured(cls, row: Row) -> PartitionScope:
        """Build a scope from a row containing the results of `Table.extent_aggregates`."""
        first_day = row["first_day"]
        days = (
            DayRange(first_day, row["last_day"])
            if first_day and first_day >= _GREGORIAN_CUTOVER
            else None
        )
        return cls(frozenset(row["periods"]), days)

    def __bool__(self) -> bool:
        return bool(self.periods)


@dataclass(frozen=True)
class _Manifest:
    """One table version: its folders by partition, and any adopted external data still in use."""

    grain: str
    version: int = 0
    next_id: int | None = None
    folders: _PartitionFolders = field(default_factory=dict)
    revisions: _PartitionFolders = field(default_factory=dict)
    adopted: str | None = None
    superseded: list[str] = field(default_factory=list)


def detect_partition_grain(spark: SparkSession, location: str) -> str | None:
    """Return the partition grain shared by the tables under `location`, or None if none exist."""
    manifest_file = Location(spark, _manifest_path(f"{location}/*", 1)).last_match()
    return json.loads(manifest_file.read_text())["grain"] if manifest_file else None


def _manifest_path(table_path: str, version: int) -> str:
    return f"{table_path}/_versions/{version:012d}.json"


def _read_latest_manifest(spark: SparkSession, table_path: str) -> _Manifest | None:
    """Read the latest manifest. Versions are contiguous, so binary search avoids a full listing."""

    def is_missing(version: int) -> bool:
        return not Location(spark, _manifest_path(table_path, version)).exists()

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 8
    version = bisect_left(range(1, upper_bound), True, key=is_missing)
    manifest_file = Location(spark, _manifest_path(table_path, version))
    return _Manifest(**json.loads(manifest_file.read_text())) if version else None


class Table:
    """A table snapshot taken at construction, plus any writes made through this instance."""

    def __init__(
        self, spark: SparkSession, path: str, spec: TableSpec, grain: str
    ) -> None:
        self.spark = spark
        self.path = path
        self.spec = spec
        self._manifest = _read_latest_manifest(spark, path) or _Manifest(grain)

    @property
    def version(self) -> int:
        """The table version, incremented on every commit."""
        return self._manifest.version

    @property
    def exists(self) -> bool:
        """Whether the table has been created. Until then it reads as empty."""
        return self._manifest.version > 0

    def next_id(self) -> int:
        """Return an id greater than any used so far. Adopted files are scanned for it once."""
        manifest = self._manifest
        if manifest.next_id or not (manifest.adopted and self.spec.id_column):
            return manifest.next_id or 1
        max_id = self._scan_adopted().agg(F.max(self.spec.id_column)).first()[0]
        return max(max_id or 0, 0) + 1

    def create(self) -> None:
        """Create an empty table if it doesn't exist."""
        if not self.exists:
            self._commit()

    def adopt(self, path: str) -> None:
        """Initialize the table from existing Parquet files, which are never copied or modified."""
        if self._manifest.folders or self._manifest.adopted:
            raise ValueError(f"{self.spec.name} already holds data")
        self._commit(adopted=Location(self.spark, path).uri, next_id=None)

    def extent_aggregates(self) -> list[Column]:
        """Return aggregates for a batch's `PartitionScope`. The date range bounds their size."""
        date_col = (
            F.col(self.spec.date_column)
            if self.spec.date_column
            else F.lit(None).cast("date")
        )
        return [
            F.collect_set(self._period()).cast("array<string>").alias("periods"),
            F.min(date_col).alias("first_day"),
            F.max(date_col).alias("last_day"),
        ]

    def extent_of(self, rows: DataFrame) -> PartitionScope:
        """Compute the partitions and date range of this table that `rows` cover."""
        return PartitionScope.measured(rows.agg(*self.extent_aggregates()).first())

    def read(self, scope: PartitionScope | None = None) -> DataFrame:
        """Read all rows, or only those in `scope`. Partitions are pruned before file listing."""
        if scope is None:
            return self._read_periods(lambda _: True, self._read_adopted(None))
        rows = self._read_periods(
            scope.periods.__contains__, self._read_adopted(scope.periods)
        )
        return (
            rows.filter(scope.days.covers(self.spec.date_column))
            if scope.days
            else rows
        )

    def read_by_key(self, scope: PartitionScope) -> DataFrame:
        """Like `read`, but applying revisions shares one shuffle with a later join on the key.

        Rows with a null key column are excluded, since they can never match in that join.
        """
        manifest, spec = self._manifest, self.spec
        revision_folders = [
            name for p in scope.periods for name in manifest.revisions.get(p, [])
        ]
        if manifest.adopted or not revision_folders:
            return self.read(scope).filter(all_not_null(spec.key))
        base_folders = [
            name for p in scope.periods for name in manifest.folders.get(p, [])
        ]
        row_versions = self._scan(
            base_folders + revision_folders, extend_schema(spec.schema, _version=LONG)
        )
        if scope.days:
            row_versions = row_versions.filter(scope.days.covers(spec.date_column))
        # Each key has at most one row per folder, and compaction bounds the folder count.
        row_number = F.row_number().over(
            Window.partitionBy(*spec.key).orderBy(F.desc("_version"))
        )
        ranked_rows = row_versions.filter(all_not_null(spec.key)).withColumn(
            "_age", row_number
        )
        return ranked_rows.filter(F.col("_age") == 1).select(*spec.schema.names)

    def read_days(self, days: DayRange) -> DataFrame:
        """Read the rows in a date range. Partitions are pruned before file listing."""

        def overlaps(period: str) -> bool:
            start = date.fromisoformat(period)
            return (
                start <= days.last
                and (days.first - start).days
                < PARTITION_GRAIN_DAYS[self._manifest.grain]
            )

        rows = self._read_periods(overlaps, self._read_adopted(None))
        date_col = self.spec.date_column
        if days.first < _GREGORIAN_CUTOVER:
            return rows.filter(
                F.col(date_col).cast("string").between(str(days.first), str(days.last))
            )
        return rows.filter(days.covers(date_col))

    def read_added_since(self, version: int) -> DataFrame:
        """Read a superset of the rows inserted after `version`. Their values may be stale."""
        if not version:
            return self.read()
        old_manifest = json.loads(
            Location(self.spark, _manifest_path(self.path, version)).read_text()
        )
        old_folders = set(chain.from_iterable(old_manifest["folders"].values()))
        return self._scan(
            set(chain.from_iterable(self._manifest.folders.values())) - old_folders
        )

    def write(
        self,
        rows: DataFrame,
        *,
        replacing: PartitionScope | None = None,
        next_id: int | None = None,
    ) -> None:
        """Append rows and, in the same commit, remove existing rows in the `replacing` scope.

        Rows flagged in an `is_update` column supersede the existing row with the same key.
        """
        manifest = self._manifest
        dfs = [self._grouped(rows)]
        replaced_periods = replacing.periods if replacing else frozenset()
        if replacing and replacing.days:
            is_outside_range = ~replacing.days.covers(self.spec.date_column)
            dfs.append(
                self.read(PartitionScope(replaced_periods)).filter(is_outside_range)
            )
        base_folders, revision_folders = self._write_files(*dfs)
        if self.exists and not (base_folders or revision_folders or replaced_periods):
            return

        def merge_folders(
            existing: _PartitionFolders, written: _PartitionFolders
        ) -> _PartitionFolders:
            retained = {
                period: names
                for period, names in existing.items()
                if period not in replaced_periods
            }
            return retained | {
                period: retained.get(period, []) + new
                for period, new in written.items()
            }

        self._commit(
            folders=merge_folders(manifest.folders, base_folders),
            revisions=merge_folders(manifest.revisions, revision_folders),
            superseded=(
                sorted({*manifest.superseded, *replaced_periods})
                if manifest.adopted
                else []
            ),
            next_id=next_id or manifest.next_id,
        )
        self._rewrite(
            p
            for p in base_folders | revision_folders
            if self._n_folders(p) > MAX_FOLDERS_PER_PERIOD
        )

    def replace_all(self, rows: DataFrame) -> None:
        """Overwrite the entire table with `rows`."""
        folders, _ = self._write_files(self._grouped(rows))
        reset_fields = {"revisions": {}, "adopted": None, "superseded": []}
        self._commit(folders=folders, next_id=self.next_id(), **reset_fields)

    def compact(self) -> None:
        """Compact all partitions with revisions. Writes only compact those with many folders."""
        self._rewrite(self._manifest.revisions)

    def unused_folders(self) -> list[str]:
        """List unreferenced folders from old versions and failed writes, for retention cleanup."""
        used = set(
            chain(*self._manifest.folders.values(), *self._manifest.revisions.values())
        )
        unused = []
        for write_id in Location(self.spark, f"{self.path}/data").names():
            written = {
                name
                for folders in self._folders_in(write_id)
                for (name,) in folders.values()
            }
            unused += sorted(written - used) if written & used else [f"data/{write_id}"]
        return [f"{self.path}/{folder}" for folder in unused]

    def _n_folders(self, period: str) -> int:
        manifest = self._manifest
        return len(manifest.folders.get(period, [])) + len(
            manifest.revisions.get(period, [])
        )

    def _rewrite(self, periods: Iterable[str]) -> None:
        if scope := PartitionScope(frozenset(periods)):
            rows = self.read(scope)
            self.write(
                rows if self.spec.date_column else rows.hint("rebalance"),
                replacing=scope,
            )

    def _period(self) -> Column:
        return F.expr(self._period_sql())

    def _period_sql(self) -> str:
        column = self.spec.date_column
        grain = self._manifest.grain
        if column is None:
            return f"'{_UNDATED_PARTITION}'"
        return f"`{column}`" if grain == "day" else f"trunc(`{column}`, '{grain}')"

    def _in_periods(self, periods: Iterable[str]) -> Column:
        type_prefix = "DATE" if self.spec.date_column else ""
        literals = ", ".join(f"{type_prefix} '{period}'" for period in sorted(periods))
        return F.expr(f"{self._period_sql()} IN ({literals})")

    def _scan(
        self, folders: Iterable[str], schema: StructType | None = None
    ) -> DataFrame:
        paths = [f"{self.path}/{name}" for name in folders]
        schema = schema or self.spec.schema
        if not paths:
            return create_local_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _scan_adopted(self) -> DataFrame:
        schema = self.spec.schema
        return (
            self.spark.read.schema(schema)
            .parquet(self._manifest.adopted)
            .select(*schema.names)
        )

    def _read_periods(
        self, wanted: Callable[[str], bool], adopted: DataFrame | None
    ) -> DataFrame:
        """Read the selected partitions, joining against revisions only where they exist."""
        base_folders = {
            p: names for p, names in self._manifest.folders.items() if wanted(p)
        }
        revision_folders = {
            p: names for p, names in self._manifest.revisions.items() if wanted(p)
        }
        base_only_rows = self._scan(
            name
            for p in base_folders
            if p not in revision_folders
            for name in base_folders[p]
        )
        dfs = [] if adopted is None else [adopted]
        if revision_folders:
            dfs.append(
                self._scan(
                    name for p in revision_folders for name in base_folders.get(p, [])
                )
            )
            schema, key = self.spec.schema, self.spec.key
            revisions = self._scan(
                chain(*revision_folders.values()), extend_schema(schema, _version=LONG)
            )
            unchanged_rows = get_new_rows(revisions, reduce(DataFrame.union, dfs), key)
            dfs = [unchanged_rows, last_per_key(revisions, key, "_version")]
        return reduce(
            DataFrame.union,
            (df.select(base_only_rows.columns) for df in dfs),
            base_only_rows,
        )

    def _read_adopted(self, periods: frozenset[str] | None) -> DataFrame | None:
        path = self._manifest.adopted
        superseded = set(self._manifest.superseded)
        if not path or (periods is not None and periods <= superseded):
            return None
        rows = self._scan_adopted()
        if periods is None:
            return rows.filter(~self._in_periods(superseded)) if superseded else rows
        if self.spec.date_column:
            # Unlike the IN filter on periods, a simple lower bound is pushed down to Parquet.
            rows = rows.filter(
                F.col(self.spec.date_column) >= F.lit(min(periods)).cast("date")
            )
        return rows.filter(self._in_periods(periods - superseded))

    def _grouped(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows by period so that each task writes to only a few partitions."""
        if not self.spec.date_column:
            return rows
        # Adaptive query execution splits large partitions and coalesces small ones.
        return rows.withColumn("period", self._period()).hint("rebalance", "period")

    def _write_files(
        self, *dfs: DataFrame
    ) -> tuple[_PartitionFolders, _PartitionFolders]:
        """Write rows to a new folder, sorted by key, and return its base and revision folders."""

        def with_update_flag(rows: DataFrame) -> DataFrame:
            is_update = F.col(IS_UPDATE) if IS_UPDATE in rows.columns else F.lit(False)
            return rows.select(*self.spec.schema.names, is_update.alias(IS_UPDATE))

        write_id = uuid.uuid4().hex
        (
            reduce(DataFrame.union, map(with_update_flag, dfs))
            .withColumns(
                {"period": self._period(), "_version": F.lit(self.version).cast("long")}
            )
            .sortWithinPartitions(IS_UPDATE, "period", *self.spec.key)
            .write.partitionBy(IS_UPDATE, "period")
            .parquet(f"{self.path}/data/{write_id}", compression="zstd")
        )
        return self._folders_in(write_id)

    def _folders_in(self, write_id: str) -> tuple[_PartitionFolders, _PartitionFolders]:
        """Return a write's base folders and revision folders, each keyed by period."""

        def list_partition_folders(parent: str) -> _PartitionFolders:
            names = Location(self.spark, f"{self.path}/{parent}").names()
            return {
                name.removeprefix("period="): [f"{parent}/{name}"] for name in names
            }

        return list_partition_folders(
            f"data/{write_id}/{IS_UPDATE}=false"
        ), list_partition_folders(f"data/{write_id}/{IS_UPDATE}=true")

    def _commit(self, **changes: object) -> None:
        manifest = replace(
            self._manifest, version=self._manifest.version + 1, **changes
        )
        manifest_file = Location(
            self.spark, _manifest_path(self.path, manifest.version)
        )
        try:
            manifest_file.create(json.dumps(asdict(manifest)))
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.spec.name} changed during this write"
            ) from error
        self._manifest = manifest
