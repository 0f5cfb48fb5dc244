"""Column groups and schema definitions for inputs and fitted models."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()

PRICE_COLUMNS = ("open", "high", "low", "close", "adj_close")
MEASURES = (*PRICE_COLUMNS, "volume")
FEATURES = ("lag_close_1", "ma_5", "ma_20", "ma_gap", "std_20", "lag_vol_1", "vol_z20")
LABEL = "y_price_next"

BAR_KEY = ("ticker_id", "dt")
DELIVERY_KEY = ("symbol", "dt")
TRAINING_KEY = ("ticker_id", "asof_date")
FORECAST_KEY = ("ticker_id", "target_date", "model_name")

# The provider's column header for each measure, and the default for bars without a source.
PROVIDER_HEADERS = {
    "open": "Open",
    "high": "High",
    "low": "Low",
    "close": "Close",
    "adj_close": "Adj Close",
    "volume": "Volume",
}
DEFAULT_SOURCE = "yfinance"


def struct(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of `schema` with `columns` appended."""
    return StructType([*schema, *struct(**columns)])


PRICE_TYPES = dict.fromkeys(PRICE_COLUMNS, DOUBLE)
FEATURE_TYPES = dict.fromkeys(FEATURES, DOUBLE)
PARAMS = ArrayType(struct(param=STRING, setting=STRING))

TICKERS = struct(
    ticker_id=LONG, symbol=STRING, name=STRING, exchange=STRING, currency=STRING
)
BARS = struct(
    id=LONG, ticker_id=LONG, dt=DATE, **PRICE_TYPES, volume=LONG, source=STRING
)
FORECASTS = struct(
    id=LONG,
    ticker_id=LONG,
    dt=DATE,
    target_date=DATE,
    y_pred=DOUBLE,
    model_name=STRING,
    run_id=STRING,
    created_at=TIMESTAMP,
)
SYMBOL_LIST = struct(
    list_pos=LONG, symbol=STRING, name=STRING, exchange=STRING, currency=STRING
)

# In every landed input, `seq` is the arrival order. Rows with the same `seq` are duplicates.
DELIVERIES = struct(
    seq=LONG,
    symbol=STRING,
    bar_date=STRING,
    **PRICE_TYPES,
    volume=DOUBLE,
    source=STRING,
    fetched_at=TIMESTAMP,
    error_text=STRING,
)
FRAMES = struct(
    seq=LONG,
    symbol=STRING,
    fetched_at=TIMESTAMP,
    error_text=STRING,
    bar_dates=ArrayType(STRING),
    series=ArrayType(struct(header=ArrayType(STRING), cells=ArrayType(STRING))),
)
STAGED_BARS = struct(
    seq=LONG, ticker_id=LONG, dt=DATE, **PRICE_TYPES, volume=LONG, source=STRING
)
STAGED_FORECASTS = struct(
    seq=LONG,
    ticker_id=LONG,
    dt=DATE,
    target_date=DATE,
    y_pred=DOUBLE,
    model_name=STRING,
    run_id=STRING,
    produced_at=TIMESTAMP,
)
CORPORATE_ACTIONS = struct(
    seq=LONG, symbol=STRING, ex_date=DATE, dividends=DOUBLE, stock_splits=DOUBLE
)
HOLIDAYS = struct(exchange=STRING, holiday=DATE)
MODEL_RUNS = struct(
    run_id=STRING,
    model_name=STRING,
    status=STRING,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    params=PARAMS,
)

# One fitted model per row. Weights are in `FEATURES` order, and tree nodes are in level order.
TICKER_RIDGE_MODELS = struct(
    ticker_id=LONG,
    n_train=LONG,
    alpha=DOUBLE,
    intercept=DOUBLE,
    weights=ArrayType(DOUBLE),
)
TICKER_TREE_MODELS = struct(
    ticker_id=LONG,
    n_train=LONG,
    base=DOUBLE,
    split_features=ArrayType(ArrayType(LONG)),
    thresholds=ArrayType(ArrayType(DOUBLE)),
    leaves=ArrayType(ArrayType(DOUBLE)),
)

INPUT_SCHEMAS = {
    "tickers": TICKERS,
    "ohlcv_daily": BARS,
    "predictions_daily": FORECASTS,
    "symbol_universe": SYMBOL_LIST,
    "provider_bars": DELIVERIES,
    "provider_frames": FRAMES,
    "staged_bars": STAGED_BARS,
    "staged_forecasts": STAGED_FORECASTS,
    "corporate_actions": CORPORATE_ACTIONS,
    "market_holidays": HOLIDAYS,
    "model_runs": MODEL_RUNS,
}
