"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barwright import schemas
from barwright.days import DayRange, months_before
from barwright.models.ridge import RidgeSettings
from barwright.models.trees import TreeSettings
from barwright.plans import (
    forecasting,
    loads,
    maintenance,
    publishing,
    reports,
    tracking,
    training,
    training_table,
    tuning,
)
from barwright.queries.catalog import discover_queries
from barwright.runtime.session import build_session
from barwright.sources.csv_files import read_csv
from barwright.sources.database import Database, flag_altered_bars
from barwright.sources.feeds import Feed, LandedFeed, LiveFeed
from barwright.sources.inputs import Inputs, read_symbol_list
from barwright.store import Store, tables
from barwright.store.table import PARTITION_GRAIN_DAYS
from barwright.streaming import bars, forecasts, monitors
from barwright.streaming.runner import read_landing_stream

DATE_ARG_KWARGS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

PUBLISHERS = {
    tables.FEATURES.name: publishing.publish_features,
    publishing.PREDICTIONS: publishing.publish_forecasts,
    publishing.EVALUATION: publishing.publish_evaluation,
    publishing.DASHBOARD: publishing.publish_dashboard,
    tables.RUN_OUTCOMES.name: publishing.publish_run_outcomes,
}
DELIVERY_STREAMS = {
    "ingest": bars.start_ingest,
    "ingest-with-training": bars.start_ingest_with_training,
    "corrections": monitors.start_corrections,
    "feed-health": monitors.start_feed_health,
}

# Each command parameter maps to a CLI option, which is required unless it has a default.
OPTIONS = {
    "symbols": {
        "help": "symbol list: a YAML file with a 'tickers' list, or a Parquet table"
    },
    "deliveries": {"help": "folder in which the provider's bars land"},
    "feed": {
        "choices": ("parquet", "csv", "live"),
        "help": "read the files that have landed there, or download into it",
    },
    "downloads": {"help": "Parquet table of whole downloads in the provider's layout"},
    "files": {"help": "folder of downloads named <seq>_<symbol>.csv"},
    "dump": {"help": "folder that holds each core table as <name>.parquet"},
    "actions": {"help": "Parquet table of dividends and splits"},
    "place": {"help": "folder to publish under; default: 'published' in the store"},
    "staged": {"help": "Parquet table of typed rows that wait to be merged"},
    "holidays": {"help": "Parquet table of exchange holidays"},
    "inputs": {"help": "folder that holds each input as <name>.parquet"},
    "landing": {"help": "Parquet folder in which stored forecasts land"},
    "output": {"help": "new Parquet folder for the whole result"},
    "model_path": {"help": "folder of a saved ridge model"},
    "url": {"help": "postgresql:// address, or the path of a SQLite file"},
    "source": {"help": "source label of the loaded bars"},
    "every": {"help": "keep running at this interval, like '1 minute'"},
    "today": {**DATE_ARG_KWARGS, "help": "default: today in UTC"},
    "logical_date": {
        **DATE_ARG_KWARGS,
        "help": "the run loads the day before this one",
    },
    "first": {**DATE_ARG_KWARGS, "help": "first date"},
    "last": {**DATE_ARG_KWARGS, "help": "last date"},
    "cutoff": {**DATE_ARG_KWARGS, "help": "first day of the held-out period"},
    "years": {"type": int, "help": "years of history"},
    "lookback_days": {"type": int, "help": "days to load"},
    "folds": {"type": int, "help": "number of past months to score on"},
    "trials": {"type": int, "help": "trials per kind of model"},
    "alphas": {"type": float, "nargs": "+", "help": "ridge penalties to try"},
    "depths": {"type": int, "nargs": "+", "help": "tree depths to try"},
    "refresh_training": {
        "action": "store_true",
        "help": "refresh the affected training rows too",
    },
    "view": {"choices": PUBLISHERS},
    "job": {"choices": DELIVERY_STREAMS},
    "on": {"choices": reports.REPORTS, "metavar": "NAME", "help": "one of %(choices)s"},
    "table": {
        "choices": tables.TABLES_BY_NAME,
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
    "name": {
        "choices": discover_queries(),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
}

Command = Callable[..., DataFrame | None]
COMMANDS: dict[str, Command] = {}


def command(function: Command) -> Command:
    """Register a function as a subcommand. Its first parameter must be `store` or `spark`."""
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@command
def backfill(
    store: Store,
    symbols: str,
    deliveries: str,
    feed: str = "parquet",
    today: date | None = None,
    years: int = loads.BACKFILL_YEARS,
) -> DataFrame:
    """Initialize the store and backfill listed symbols that have no history."""
    sources = read_symbol_list(store.spark, symbols), _load_feed(
        store, deliveries, feed
    )
    return _summarize_by_status(loads.backfill(store, *sources, today, years))


@command
def daily(
    store: Store,
    symbols: str,
    deliveries: str,
    logical_date: date,
    feed: str = "parquet",
    source: str = schemas.DEFAULT_SOURCE,
    lookback_days: int = 1,
) -> DataFrame:
    """Upsert the previous day's bars for all listed symbols."""
    sources = read_symbol_list(store.spark, symbols), _load_feed(
        store, deliveries, feed
    )
    return _summarize_by_status(
        loads.daily_upsert(store, *sources, logical_date, source, lookback_days)
    )


@command
def catch_up(
    store: Store,
    symbols: str,
    deliveries: str,
    first: date,
    last: date,
    feed: str = "parquet",
) -> DataFrame:
    """Run or replay the daily load for a range of logical dates."""
    sources = read_symbol_list(store.spark, symbols), _load_feed(
        store, deliveries, feed
    )
    return _summarize_by_status(loads.catch_up(store, *sources, DayRange(first, last)))


@command
def load_frames(store: Store, symbols: str, downloads: str) -> None:
    """Upsert complete provider downloads, skipping unreadable ones."""
    symbol_list = read_symbol_list(store.spark, symbols)
    loads.upsert_frames(
        store, symbol_list, _read_parquet(store, downloads, schemas.FRAMES)
    )


@command
def fill_holes(store: Store, deliveries: str) -> None:
    """Insert missing bars for registered tickers from the deliveries."""
    loads.insert_missing_bars(
        store, _read_parquet(store, deliveries, schemas.DELIVERIES)
    )


@command
def correct(store: Store, staged: str, refresh_training: bool = False) -> None:
    """Merge staged corrections into the bars table."""
    job = (
        training_table.correct_and_refresh
        if refresh_training
        else loads.apply_corrections
    )
    job(store, _read_parquet(store, staged, schemas.STAGED_BARS))


@command
def build_training(store: Store) -> None:
    """Compute training rows over the full history and merge them into the training table."""
    training_table.build_training_table(store)


@command
def bulk_load(store: Store, inputs: str) -> None:
    """Populate an empty store from exported ticker, bar and forecast tables."""
    table_names = (
        spec.name for spec in (tables.TICKERS, tables.BARS, tables.FORECASTS)
    )
    maintenance.bulk_load(
        store, {name: Inputs(store.spark, inputs).read(name) for name in table_names}
    )


@command
def import_dump(store: Store, dump: str) -> DataFrame:
    """Populate an empty store from a dump of all four tables, quarantining invalid rows."""
    by_verdict = maintenance.import_dump(store, dump).groupBy("table_name", "verdict")
    return by_verdict.count().orderBy("table_name", "verdict")


@command
def load_files(
    store: Store, files: str, source: str = schemas.DEFAULT_SOURCE
) -> DataFrame:
    """Merge a directory of downloaded CSV files with varying schemas, logging unreadable files."""
    return loads.load_provider_files(store, files, source).groupBy("status").count()


@command
def compact(store: Store) -> None:
    """Compact updates into their partitions to speed up reads."""
    maintenance.compact(store)


@command
def remove_unlisted(store: Store, symbols: str) -> None:
    """Delete tickers that are no longer in the symbol list, along with all their rows."""
    maintenance.remove_unlisted_tickers(store, read_symbol_list(store.spark, symbols))


@command
def cycle(
    store: Store,
    symbols: str,
    deliveries: str,
    holidays: str,
    logical_date: date,
    feed: str = "parquet",
) -> DataFrame:
    """Run the daily load, train both models and store the better model's forecasts."""
    sources = read_symbol_list(store.spark, symbols), _load_feed(
        store, deliveries, feed
    )
    holidays_df = _read_parquet(store, holidays, schemas.HOLIDAYS)
    return forecasting.daily_cycle(store, *sources, holidays_df, logical_date)


@command
def forecast(store: Store, holidays: str) -> DataFrame:
    """Fit a ridge model on the full history and store forecasts for the next trading session."""
    return forecasting.refit_and_forecast(
        store, _read_parquet(store, holidays, schemas.HOLIDAYS)
    )


@command
def store_forecasts(store: Store, staged: str) -> None:
    """Merge externally generated forecasts into the store."""
    forecasting.store_forecasts(
        store, _read_parquet(store, staged, schemas.STAGED_FORECASTS)
    )


@command
def train(store: Store, cutoff: date) -> None:
    """Train, evaluate and save ridge and boosted trees on all tickers with tuned settings."""
    candidates = [
        tracking.tuned(store, defaults)
        for defaults in (RidgeSettings(), TreeSettings())
    ]
    for result in training.train(store, candidates, cutoff):
        print(result.run.settings.model_name, result.test_rmse, result.run.model_path)


@command
def forecast_per_ticker(store: Store, holidays: str, cutoff: date) -> DataFrame:
    """Fit ridge and boosted trees per ticker and store the better model's forecast."""
    return forecasting.forecast_per_ticker(
        store, _read_parquet(store, holidays, schemas.HOLIDAYS), cutoff
    )


@command
def tune_grid(
    store: Store,
    today: date | None = None,
    folds: int = 2,
    alphas: Sequence[float] = tuning.DEFAULT_ALPHAS,
    depths: Sequence[int] = tuning.DEFAULT_DEPTHS,
) -> DataFrame:
    """Run a grid search validated on the latest full months and save each model's best settings."""
    return tuning.grid_search(
        store, _get_past_months(today, folds), tuning.grid_of(alphas, depths)
    )


@command
def tune_adaptively(
    store: Store,
    today: date | None = None,
    folds: int = 2,
    trials: int = tuning.DEFAULT_TRIALS,
) -> DataFrame:
    """Run or resume an adaptive hyperparameter search guided by previous trial scores."""
    return tuning.adaptive_search(
        store, _get_past_months(today, folds), n_trials=trials
    )


@command
def tune_tree_count(store: Store, cutoff: date) -> DataFrame:
    """Tune and save the number of boosted trees."""
    return tuning.tune_tree_count(store, cutoff)


@command
def tune_ticker_alphas(
    store: Store, cutoff: date, alphas: Sequence[float] = tuning.DEFAULT_TICKER_ALPHAS
) -> None:
    """Tune and save the ridge penalty for each ticker."""
    tuning.tune_ticker_alphas(store, cutoff, alphas)


@command
def publish(store: Store, view: str) -> None:
    """Rebuild one published table for downstream consumers."""
    PUBLISHERS[view](store)


@command
def publish_all(store: Store, actions: str, place: str | None = None) -> None:
    """Publish prices, forecasts, evaluations and the dashboard as plain Parquet directories."""
    actions_df = _read_parquet(
        store, actions, schemas.INPUT_SCHEMAS["corporate_actions"]
    )
    publishing.publish_all(store, actions_df, place)


@command
def export(store: Store, url: str, first: date, last: date) -> DataFrame:
    """Upsert bars in a date range into an external database and show any rows it alters."""
    bars_df = store.table(tables.BARS).read_days(DayRange(first, last))
    return flag_altered_bars(Database.at(url).upsert_bars(bars_df), bars_df).filter(
        "is_altered"
    )


@command
def stream(store: Store, job: str, deliveries: str, every: str | None = None) -> None:
    """Run a streaming job on deliveries that have arrived since its last run."""
    deliveries_df = read_landing_stream(store.spark, deliveries, schemas.DELIVERIES)
    DELIVERY_STREAMS[job](store, deliveries_df, every).awaitTermination()


@command
def stream_forecasts(
    store: Store, deliveries: str, model_path: str, every: str | None = None
) -> None:
    """Update each symbol's forecast as deliveries arrive."""
    deliveries_df = read_landing_stream(store.spark, deliveries, schemas.DELIVERIES)
    model = RidgeSettings().load(store.spark, model_path)
    forecasts.start_live_forecasts(
        store, deliveries_df, model, every
    ).awaitTermination()


@command
def stream_evaluation(
    store: Store, staged: str, deliveries: str, every: str | None = None
) -> None:
    """Join the staged forecast stream with the delivered price stream."""
    forecasts_df = read_landing_stream(store.spark, staged, schemas.STAGED_FORECASTS)
    deliveries_df = read_landing_stream(store.spark, deliveries, schemas.DELIVERIES)
    forecasts.start_live_evaluation(
        store, forecasts_df, deliveries_df, every
    ).awaitTermination()


@command
def stream_errors(store: Store, landing: str, every: str | None = None) -> None:
    """Update each model's weekly error metrics as forecasts arrive."""
    forecasts_df = read_landing_stream(store.spark, landing, schemas.FORECASTS)
    monitors.start_weekly_errors(store, forecasts_df, every).awaitTermination()


@command
def report(
    store: Store, on: str, inputs: str | None = None, output: str | None = None
) -> DataFrame | None:
    """Run a read-only report on the store: an audit, a forecast evaluation or a derived view."""
    extra_inputs = Inputs(store.spark, inputs) if inputs else None
    return _write_or_return(reports.report(store, on, extra_inputs), output)


@command
def show(store: Store, table: str, output: str | None = None) -> DataFrame | None:
    """Print the first rows of a table, or export the full table to plain Parquet."""
    return _write_or_return(store.read(tables.TABLES_BY_NAME[table]), output)


@command
def unused_folders(store: Store) -> None:
    """List directories not referenced by the latest version of any table."""
    for spec in tables.TABLES_BY_NAME.values():
        for folder in store.table(spec).unused_folders():
            print(folder)


@command
def query(
    spark: SparkSession, name: str, inputs: str, output: str | None = None
) -> DataFrame | None:
    """Run a built-in query on a directory of input tables."""
    return _write_or_return(discover_queries()[name](spark, inputs), output)


def main(arguments: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected command and print the first rows of its result."""
    options = vars(_build_parser().parse_args(arguments))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("barwright").setLevel(logging.INFO)
    function = COMMANDS[options.pop("command")]
    context = build_session()
    if "store" in options:
        context = Store(context, options.pop("store"), options.pop("grain"))
        creates_store = function in (
            backfill,
            bulk_load,
            import_dump,
            load_files,
            stream,
        )
        if not context.exists and not creates_store:
            raise SystemExit(
                f"no store at {context.location}; start with backfill or bulk-load"
            )
    result = function(context, **options)
    if result is not None:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="barwright", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        context_parameter, *parameters = inspect.signature(function).parameters.values()
        if context_parameter.name == "store":
            subparser.add_argument(
                "--store", required=True, help="location of the store"
            )
            subparser.add_argument(
                "--grain",
                choices=PARTITION_GRAIN_DAYS,
                default="month",
                help="partition size of a new store",
            )
        for parameter in parameters:
            has_default = parameter.default is not parameter.empty
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **(
                    {"default": parameter.default}
                    if has_default
                    else {"required": True}
                ),
                **OPTIONS[parameter.name],
            )
    return parser


def _read_parquet(store: Store, path: str, schema: StructType) -> DataFrame:
    return store.spark.read.schema(schema).parquet(path)


def _load_feed(store: Store, folder: str, kind: str) -> Feed:
    if kind == "live":
        return LiveFeed(folder)
    if kind == "csv":
        return LandedFeed(read_csv(store.spark, folder))
    return LandedFeed(_read_parquet(store, folder, schemas.DELIVERIES))


def _get_past_months(today: date | None, count: int) -> list[DayRange]:
    return months_before(today or datetime.now(UTC).date(), count)


def _summarize_by_status(report_df: DataFrame) -> DataFrame:
    aggregates = F.count("*").alias("symbols"), F.sum("rows_attempted").alias(
        "rows_attempted"
    )
    return report_df.groupBy("status").agg(*aggregates).orderBy("status")


def _write_or_return(rows: DataFrame, output: str | None) -> DataFrame | None:
    if output is None:
        return rows
    rows.write.parquet(output)
    return None
