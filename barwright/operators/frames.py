"""Parse frames: whole downloads delivered as text in a provider-defined column layout."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.functions.dates import leading_date
from barwright.functions.numbers import fits_int64
from barwright.functions.text import parse_double, first_matching_label
from barwright.operators.merge import last_per_key
from barwright.operators.normalize import get_valid_bars
from barwright.operators.symbols import with_ticker_ids
from barwright.schemas import (
    DEFAULT_SOURCE,
    DELIVERY_KEY,
    MEASURES,
    PRICE_COLUMNS,
    PROVIDER_HEADERS,
)

# Strings that, like null, indicate a missing value from the provider.
MISSING_CELLS = ("", "NaN")


def parse_frames(frames: DataFrame) -> DataFrame:
    """Parse each download into one row with a `status` and typed arrays for `dt` and each measure.

    The status is the first match among 'download_error', 'empty', 'bad_date', 'bad_number' and
    'ok'. Downloads are validated independently, and series not used for a measure are ignored.
    """
    parsed = frames.dropDuplicates(["seq"]).select(
        "seq",
        "symbol",
        "error_text",
        F.transform("bar_dates", leading_date).alias("dt"),
        *(
            F.transform(_get_measure_cells(measure), _parse_cell).alias(measure)
            for measure in MEASURES
        ),
    )
    has_parse_error = reduce(
        operator.or_, (F.exists(measure, F.isnull) for measure in MEASURES)
    )
    fault_conditions = {
        "download_error": F.isnotnull("error_text"),
        "empty": F.isnull("dt") | (F.array_size("dt") == 0),
        "bad_date": F.exists("dt", F.isnull),
        "bad_number": has_parse_error
        | F.exists("volume", lambda volume: ~fits_int64(volume)),
    }
    return parsed.withColumn("status", first_matching_label(fault_conditions, "ok"))


def summarize_frame_status(parsed: DataFrame) -> DataFrame:
    """Return the status and number of loadable bars for each parsed download."""
    n_bars = (
        F.when(F.col("status") == "ok", F.array_size("dt")).otherwise(0).cast("long")
    )
    return parsed.select(
        "seq", "symbol", "status", n_bars.alias("rows_attempted"), "error_text"
    )


def explode_frame_bars(parsed: DataFrame) -> DataFrame:
    """Explode 'ok' downloads into bars numbered by `row_no`, filling missing values with 0."""
    # A filter on status would be pushed down and evaluate the parsing expressions twice.
    bars = F.when(F.col("status") == "ok", F.arrays_zip("dt", *MEASURES))
    return parsed.select(
        "seq", "symbol", F.posexplode(bars).alias("place", "bar")
    ).select(
        "seq",
        (F.col("place") + 1).alias("row_no"),
        "symbol",
        "bar.dt",
        *(
            F.coalesce(f"bar.{price}", F.lit(0.0)).alias(price)
            for price in PRICE_COLUMNS
        ),
        F.coalesce("bar.volume", F.lit(0.0)).cast("long").alias("volume"),
    )


def get_latest_frame_bars(parsed: DataFrame) -> DataFrame:
    """Return the latest exploded bar for each symbol and date, by `seq` and then `row_no`."""
    return last_per_key(
        explode_frame_bars(parsed), DELIVERY_KEY, F.struct("seq", "row_no")
    )


def union_feeds(
    deliveries: DataFrame, frames: DataFrame, tickers: DataFrame
) -> DataFrame:
    """Union the valid bars of both feeds, adding `feed` and `ticker_id`. Overlaps are kept."""
    delivery_bars = (
        get_valid_bars(deliveries)
        .drop("fetched_at")
        .distinct()
        .withColumns({"feed": F.lit("bars"), "row_no": F.lit(1)})
    )
    frame_bars = explode_frame_bars(parse_frames(frames)).withColumns(
        {"feed": F.lit("frames"), "source": F.lit(DEFAULT_SOURCE)}
    )
    return with_ticker_ids(delivery_bars.unionByName(frame_bars), tickers).select(
        "feed", "seq", "row_no", "symbol", "ticker_id", "dt", *MEASURES, "source"
    )


def summarize_frame_layouts(frames: DataFrame) -> DataFrame:
    """Return frame and symbol counts and the first and last fetch time for each header layout."""
    headers = F.col("series.header")
    names = F.transform(headers, lambda header: F.get(header, 0))
    depths = F.transform(
        headers, lambda header: F.coalesce(F.array_size(header), F.lit(0))
    )
    return (
        frames.filter(F.array_size(headers) > 0)
        .select(
            F.array_join(names, "|", null_replacement="").alias("layout"),
            F.array_max(depths).alias("n_levels"),
            "seq",
            "symbol",
            "fetched_at",
        )
        .distinct()
        .groupBy("layout", "n_levels")
        .agg(
            F.count("*").alias("n_frames"),
            F.count_distinct("symbol").alias("n_symbols"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )


def _get_measure_cells(measure: str) -> Column:
    """Return the cells of the first series matching `measure`, truncated to the number of dates."""
    names = (PROVIDER_HEADERS[measure], measure)
    matching_series = F.filter(
        "series", lambda series: F.get(series["header"], 0).isin(*names)
    )
    cells = F.coalesce(F.get(matching_series, 0)["cells"], F.array())
    return F.slice(cells, 1, F.array_size("bar_dates"))


def _parse_cell(cell: Column) -> Column:
    """Parse a cell as a double, returning 0 if it is missing and null if it is malformed."""
    return F.when(cell.isNull() | cell.isin(*MISSING_CELLS), 0.0).otherwise(
        parse_double(cell)
    )
