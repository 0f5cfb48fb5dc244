"""Clean the symbol list and map between symbols and ticker ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.functions.text import strip_whitespace

TICKER_ATTRIBUTES = ("name", "exchange", "currency")


def clean_symbols(symbol_list: DataFrame) -> DataFrame:
    """Trim and deduplicate a manually maintained symbol list, dropping blank symbols.

    Symbols are case-sensitive. Each keeps the `list_pos` and attributes of its first entry, and
    `n_entries` counts its occurrences.
    """
    return (
        symbol_list.withColumn("symbol", strip_whitespace("symbol"))
        .filter(F.col("symbol") != "")
        .groupBy("symbol")
        .agg(
            F.min("list_pos").alias("list_pos"),
            F.count("*").alias("n_entries"),
            *(
                F.min_by(attribute, "list_pos").alias(attribute)
                for attribute in TICKER_ATTRIBUTES
            ),
        )
    )


def with_ticker_ids(df: DataFrame, tickers: DataFrame) -> DataFrame:
    """Add the `ticker_id` of each row's symbol; null if it isn't registered."""
    return df.join(tickers.select("symbol", "ticker_id"), "symbol", "left")


def resolve_ticker_ids(df: DataFrame, tickers: DataFrame) -> DataFrame:
    """Add the `ticker_id` of each row's symbol, failing the query on an unregistered symbol."""
    error = F.raise_error(
        F.concat(F.lit("no ticker is registered for symbol "), "symbol")
    )
    return with_ticker_ids(df, tickers).withColumn(
        "ticker_id", F.coalesce("ticker_id", error)
    )


def with_symbols(df: DataFrame, tickers: DataFrame) -> DataFrame:
    """Add the `symbol` of each row's ticker, dropping rows with unregistered tickers."""
    return df.join(tickers.select("ticker_id", "symbol"), "ticker_id")
