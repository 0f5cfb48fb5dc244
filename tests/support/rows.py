"""Helpers for building test rows and DataFrames."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barwright import schemas
from barwright.runtime.session import create_local_dataframe
from barwright.store import Store, tables

FETCHED_AT = datetime(2024, 6, 1, tzinfo=UTC)


def day(number: int) -> date:
    """Return the date for a day number, where day 1 is Monday, 1 January 2024."""
    return date(2024, 1, 1) + timedelta(number - 1)


def make_df(schema: StructType, columns: str, *rows: tuple) -> DataFrame:
    """Build a DataFrame from values for the space-separated `columns`. Other columns are null."""
    records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
    return create_local_dataframe(SparkSession.active(), records, schema)


def history(
    prices: list, volumes: list | None = None, ticker_id: int = 1, step: int = 1
):
    """Build one ticker's bars, starting on day 1 and spaced `step` days apart.

    `close` is a dummy value that exposes code reading it instead of `adj_close`.
    """
    volumes = volumes or [5] * len(prices)
    bars = (
        (
            1000 * ticker_id + index,
            ticker_id,
            day(1 + index * step),
            price,
            500.0,
            volume,
        )
        for index, (price, volume) in enumerate(zip(prices, volumes, strict=True))
    )
    return make_df(schemas.BARS, "id ticker_id dt adj_close close volume", *bars)


def make_delivery(
    seq: int, symbol: str, number: int, price: float | None, **overrides: object
) -> dict:
    """Build a delivery record for the bar on day `number`."""
    bar = {"bar_date": str(day(number)), "adj_close": price, "volume": 5.0}
    return {"seq": seq, "symbol": symbol, **bar, "fetched_at": FETCHED_AT, **overrides}


def deliveries(*records: dict) -> DataFrame:
    return create_local_dataframe(SparkSession.active(), records, schemas.DELIVERIES)


def make_symbol_list(*symbols: str | None) -> DataFrame:
    return make_df(schemas.SYMBOL_LIST, "list_pos symbol", *enumerate(symbols))


def add_tickers(store: Store, **ticker_ids: int) -> None:
    """Load the given symbols and IDs into the ticker table."""
    store.bulk_load(
        tables.TICKERS,
        make_df(schemas.TICKERS, "symbol ticker_id", *ticker_ids.items()),
    )
