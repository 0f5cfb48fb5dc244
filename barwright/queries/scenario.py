"""Fixed dates and the sandbox store used by the built-in queries."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.days import DayRange, months_before
from barwright.operators.symbols import with_symbols
from barwright.plans.loads import BACKFILL_YEARS
from barwright.runtime.scratch import new_scratch_path
from barwright.schemas import FEATURES, LABEL, MEASURES
from barwright.sources.inputs import Inputs
from barwright.store import Store, TableSpec, tables
from barwright.store.table import DEFAULT_PARTITION_GRAIN

TODAY = date(2025, 9, 6)
FIRST_RUN_DAY = date(2025, 9, 4)
BACKFILL_DAYS = DayRange.backfill(TODAY, BACKFILL_YEARS)
CATCH_UP_DAYS = DayRange(date(2025, 8, 1), date(2025, 10, 1))
TEST_CUTOFF = date(2025, 6, 1)
TUNING_FOLDS = months_before(TODAY, 2)
SNAPSHOT_DATES = tuple(date(2025, month, 1) for month in (7, 8, 9, 10))

FIRST_BUILD_TIMESTAMP = datetime(2025, 9, 6, tzinfo=UTC)
REBUILD_TIMESTAMP = datetime(2025, 10, 1, tzinfo=UTC)
FORECAST_MERGE_TIMESTAMP = datetime(2025, 10, 15, tzinfo=UTC)

PARTITION_GRAIN = DEFAULT_PARTITION_GRAIN

BAR_VALUE_COLUMNS = ("dt", *MEASURES, "source")
TRAINING_VALUE_COLUMNS = ("asof_date", *FEATURES, LABEL)


class SandboxStore(Store):
    """A scratch store whose `seed_tables` are initialized from the inputs of the same name.

    Input files are referenced in place rather than copied, and jobs write changes separately.
    """

    def __init__(
        self, spark: SparkSession, folder: str, *seed_tables: TableSpec
    ) -> None:
        self.inputs = Inputs(spark, folder)
        super().__init__(spark, new_scratch_path(spark, "store"), PARTITION_GRAIN)
        for spec in seed_tables:
            self.table(spec).adopt(self.inputs.path(spec.name))

    def by_symbol(self, df: DataFrame, *columns: str) -> DataFrame:
        """Join `df` to the ticker table and select `symbol` followed by `columns`."""
        return with_symbols(df, self.read(tables.TICKERS)).select("symbol", *columns)

    def with_kept_ids(self, spec: TableSpec) -> DataFrame:
        """Read a table and add `kept_id`: the id for seed rows, null for rows inserted later."""
        max_seed_id = self.inputs.read(spec.name).agg(F.max(spec.id_column)).scalar()
        row_id = F.col(spec.id_column)
        return self.read(spec).withColumn(
            "kept_id", F.when(row_id <= max_seed_id, row_id)
        )
