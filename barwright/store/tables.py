"""Specifications for all tables in a store."""

from pyspark.sql.types import ArrayType, MapType

from barwright import schemas
from barwright.schemas import (
    BAR_KEY,
    BOOLEAN,
    DATE,
    DELIVERY_KEY,
    DOUBLE,
    FEATURE_TYPES,
    FORECAST_KEY,
    INT,
    LABEL,
    LONG,
    PRICE_TYPES,
    STRING,
    TIMESTAMP,
    TRAINING_KEY,
    extend_schema,
    struct,
)
from barwright.store.table import TableSpec

# Core tables.

TICKERS = TableSpec(
    "tickers",
    schemas.TICKERS,
    key=("symbol",),
    id_column="ticker_id",
    required=("symbol",),
)
# `seq` identifies the bar's source delivery, so a late-arriving older delivery can't overwrite it.
BARS = TableSpec(
    "ohlcv_daily",
    extend_schema(schemas.BARS, seq=LONG),
    key=BAR_KEY,
    date_column="dt",
    id_column="id",
    required=BAR_KEY,
    checks_ticker=True,
)
# Training rows are derived from stored bars, so only bulk loads need to validate their tickers.
TRAINING = TableSpec(
    "training_dataset",
    struct(
        id=LONG,
        ticker_id=LONG,
        asof_date=DATE,
        **FEATURE_TYPES,
        y_price_next=DOUBLE,
        created_at=TIMESTAMP,
    ),
    key=TRAINING_KEY,
    date_column="asof_date",
    id_column="id",
    required=(*TRAINING_KEY, LABEL),
)
FORECASTS = TableSpec(
    "predictions_daily",
    schemas.FORECASTS,
    key=FORECAST_KEY,
    date_column="target_date",
    id_column="id",
    required=("ticker_id", "dt", "target_date", "y_pred"),
    checks_ticker=True,
)
CORE_TABLES = (TICKERS, BARS, FORECASTS, TRAINING)

# Load audit logs and quarantine tables for rejected rows.

LOAD_LOG = TableSpec(
    "load_log",
    struct(
        job=STRING,
        logged_at=TIMESTAMP,
        first_day=DATE,
        last_day=DATE,
        symbol=STRING,
        status=STRING,
        rows_attempted=LONG,
        failed_dates=STRING,
        reason=STRING,
    ),
    key=("last_day", "logged_at", "symbol"),
    date_column="last_day",
)
FAILED_DOWNLOADS = TableSpec(
    "failed_downloads",
    struct(seq=LONG, symbol=STRING, status=STRING, error_text=STRING),
    key=("seq",),
)
REJECTED_DELIVERIES = TableSpec(
    "rejected_deliveries",
    extend_schema(schemas.DELIVERIES, reason=STRING),
    key=("seq",),
)
REJECTED_BARS = TableSpec(
    "rejected_bars", extend_schema(schemas.STAGED_BARS, reason=STRING), key=("seq",)
)
REJECTED_FORECASTS = TableSpec(
    "rejected_forecasts",
    extend_schema(schemas.STAGED_FORECASTS, reason=STRING),
    key=("seq",),
)
# `content` is the full row serialized as JSON.
REFUSED_IMPORTS = TableSpec(
    "refused_imports",
    struct(table_name=STRING, id=LONG, ticker_id=LONG, verdict=STRING, content=STRING),
    key=("table_name", "id"),
)

# Tables derived from the core tables.

# Each ticker's date range covers all of its bars as of the latest `bars_version` recorded here.
BAR_SPANS = TableSpec(
    "bar_spans",
    struct(ticker_id=LONG, first_dt=DATE, last_dt=DATE, bars_version=LONG),
    key=("ticker_id",),
)
FEATURES = TableSpec(
    "features_daily",
    struct(ticker_id=LONG, dt=DATE, **FEATURE_TYPES),
    key=BAR_KEY,
    date_column="dt",
)
RUN_OUTCOMES = TableSpec(
    "run_outcomes",
    struct(
        run_id=STRING,
        tracked=BOOLEAN,
        model_name=STRING,
        status=STRING,
        duration_s=DOUBLE,
        n_forecasts=LONG,
        n_scored=LONG,
        rmse=DOUBLE,
        params=schemas.PARAMS,
    ),
    key=("run_id",),
)

# Models, model runs and tuned hyperparameters.

RUNS = TableSpec(
    "model_runs",
    extend_schema(
        schemas.MODEL_RUNS,
        job=STRING,
        metrics=MapType(STRING, DOUBLE),
        model_path=STRING,
    ),
    key=("run_id",),
)
TUNED_SETTINGS = TableSpec(
    "tuned_settings",
    struct(model_name=STRING, param=STRING, setting=DOUBLE),
    key=("model_name", "param"),
)
SEARCH_TRIALS = TableSpec(
    "search_trials",
    struct(
        study=STRING,
        model_name=STRING,
        trial_no=INT,
        settings=STRING,
        fold_rmses=ArrayType(DOUBLE),
        pruned=BOOLEAN,
    ),
    key=("study", "model_name", "trial_no"),
)
TICKER_ALPHAS = TableSpec(
    "ticker_alphas",
    struct(ticker_id=LONG, alpha=DOUBLE, rmse=DOUBLE),
    key=("ticker_id",),
)
TICKER_RIDGE_MODELS = TableSpec(
    "ticker_ridge_models", schemas.TICKER_RIDGE_MODELS, key=("ticker_id",)
)
TICKER_TREE_MODELS = TableSpec(
    "ticker_tree_models", schemas.TICKER_TREE_MODELS, key=("ticker_id",)
)

# Tables maintained by streaming jobs. A ledger tracks the rows already counted in the aggregate
# table defined after it. `ledger_version` is the ledger's version at an aggregate's last update.

_MEASURES_SCHEMA = struct(**PRICE_TYPES, volume=LONG)
DELIVERY_LEDGER = TableSpec(
    "delivery_ledger", struct(seq=LONG, dt=DATE), key=("dt", "seq"), date_column="dt"
)
DELIVERY_TALLIES = TableSpec(
    "delivery_tallies",
    struct(
        symbol=STRING,
        dt=DATE,
        n_deliveries=LONG,
        first_seq=LONG,
        last_seq=LONG,
        first=_MEASURES_SCHEMA,
        last=_MEASURES_SCHEMA,
        ledger_version=LONG,
    ),
    key=DELIVERY_KEY,
    date_column="dt",
)
CORRECTIONS = TableSpec(
    "bar_corrections",
    struct(
        symbol=STRING,
        dt=DATE,
        n_deliveries=LONG,
        first_seq=LONG,
        last_seq=LONG,
        first_adj_close=DOUBLE,
        last_adj_close=DOUBLE,
        corrected=BOOLEAN,
    ),
    key=DELIVERY_KEY,
    date_column="dt",
)
FEED_LEDGER = TableSpec(
    "feed_ledger",
    struct(seq=LONG, fetch_day=DATE),
    key=("fetch_day", "seq"),
    date_column="fetch_day",
)
FEED_HEALTH = TableSpec(
    "feed_health",
    struct(
        fetch_day=DATE,
        source=STRING,
        n_rows=LONG,
        n_ok=LONG,
        n_failed=LONG,
        n_undated=LONG,
        n_zero_price=LONG,
        newest_dt=DATE,
        ledger_version=LONG,
    ),
    key=("fetch_day", "source"),
    date_column="fetch_day",
)
ERROR_LEDGER = TableSpec(
    "error_ledger",
    struct(id=LONG, week_start=DATE),
    key=("week_start", "id"),
    date_column="week_start",
)
WEEKLY_ERRORS = TableSpec(
    "weekly_errors",
    struct(
        model_name=STRING,
        week_start=DATE,
        n_scored=LONG,
        rmse=DOUBLE,
        max_abs_error=DOUBLE,
        ledger_version=LONG,
    ),
    key=("model_name", "week_start"),
    date_column="week_start",
)
UNSCORED_FORECASTS = TableSpec(
    "unscored_forecasts",
    struct(id=LONG, ticker_id=LONG, target_date=DATE, model_name=STRING, y_pred=DOUBLE),
    key=("target_date", "id"),
    date_column="target_date",
)
FORECAST_LEDGER = TableSpec(
    "forecast_ledger",
    struct(ticker=STRING, date=DATE, model=STRING, seq=LONG, pred_close=DOUBLE),
    key=("ticker", "date", "model"),
    date_column="date",
)
PRICE_LEDGER = TableSpec(
    "price_ledger",
    struct(ticker=STRING, date=DATE, seq=LONG, true_close=DOUBLE),
    key=("ticker", "date"),
    date_column="date",
)
LIVE_EVALUATION = TableSpec(
    "live_evaluation",
    struct(
        date=DATE,
        ticker=STRING,
        pred_close=DOUBLE,
        true_close=DOUBLE,
        abs_error=DOUBLE,
        model=STRING,
    ),
    key=("ticker", "date", "model"),
    date_column="date",
)
LIVE_FORECASTS = TableSpec(
    "live_forecasts",
    struct(
        symbol=STRING,
        dt=DATE,
        y_pred=DOUBLE,
        recent_bars=ArrayType(struct(dt=DATE, seq=LONG, adj_close=DOUBLE, volume=LONG)),
    ),
    key=("symbol",),
)

TABLES_BY_NAME = {
    spec.name: spec for spec in list(globals().values()) if isinstance(spec, TableSpec)
}
