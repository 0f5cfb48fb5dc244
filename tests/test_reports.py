import pytest

from barwright.plans import reports, training_table
from barwright.queries.scenario import SandboxStore
from barwright.store.tables import BARS, FORECASTS, TICKERS

# These reports depend on the current date or on corrections, so only their schemas can be compared.
POSSIBLY_EMPTY_REPORTS = {"blocked_backfills", "stale_training_rows"}


@pytest.fixture(scope="module")
def store(spark, sample_inputs):
    populated_store = SandboxStore(spark, sample_inputs, TICKERS, BARS, FORECASTS)
    training_table.build_training_table(populated_store)
    return populated_store


def test_report_error_names_missing_input(store):
    with pytest.raises(ValueError, match="market_holidays.parquet"):
        reports.report(store, "missing_sessions")
