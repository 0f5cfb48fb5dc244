"""Small synthetic input tables with far more invalid values and edge cases than real data."""

import math
from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from barwright import schemas
from barwright.schemas import MEASURES, PRICE_COLUMNS, PROVIDER_HEADERS

NAN, INF = math.nan, math.inf
INVALID_PRICES = (None, NAN, INF, -INF, 0.0, -3.5)

TICKERS = {
    -4: "AAA",
    0: "aaa",
    3: "007",
    7: "ØRE B",
    8: 'A,"B"',
    9: "TWO\r\nLINES",
    20: "ONEBAR",
    21: "NOBARS",
    22: "DELISTED",
    2**40: "#\\N",
}
SYMBOLS = [
    *TICKERS.values(),
    "NEW1",
    "NEW2",
    "null",
    "\u200bNEW3",
    "UNLISTED",
    " AAA",
    "",
]
MODELS = ("ridge", "Ridge", "boosted_trees", "", "𝒎odel", "ｍodel", None)
BOUNDARY_DAYS = [date(2022, 9, day) for day in range(4, 9)]
BAD_DATES = (
    None,
    "",
    "2025-02-30",
    "2025-9-05",
    " 2025-09-05",
    "２０２５-09-05",
    "0000-01-01",
)
EDGE_CASE_CELLS = (None, "", "NaN", "1e3", "+.5", "7.", "-12.9")
BAD_CELLS = (
    "nan",
    " 1",
    "1\n",
    "1d",
    "1,204.5",
    "1e999",
    "Infinity",
    "9.3e18",
    "٣",
    ".",
)


def write_inputs(folder: Path, rows: dict[str, list[dict]]) -> str:
    """Write each input table as Parquet. Tables missing from `rows` are written empty."""
    for name, schema in schemas.INPUT_SCHEMAS.items():
        table = pa.Table.from_pylist(rows.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def generate_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    bars = _random_bars(rng)
    return {
        "tickers": [
            {
                "ticker_id": key,
                "symbol": symbol,
                "exchange": rng.choice(["N", "S", "n", None]),
            }
            for key, symbol in TICKERS.items()
        ],
        "ohlcv_daily": bars,
        "predictions_daily": _random_forecasts(rng),
        "symbol_universe": _random_symbol_list(rng),
        "provider_bars": _shuffle_with_duplicates(rng, _random_deliveries(rng)),
        "provider_frames": _shuffle_with_duplicates(
            rng, [_random_frame(rng) for _ in range(300)]
        ),
        "staged_bars": _shuffle_with_duplicates(rng, _random_staged_bars(rng, bars)),
        "staged_forecasts": _shuffle_with_duplicates(
            rng, [_random_staged_forecast(rng) for _ in range(900)]
        ),
        "corporate_actions": _shuffle_with_duplicates(
            rng, [_random_corporate_action(rng) for _ in range(150)]
        ),
        "market_holidays": _random_holidays(rng),
        "model_runs": [
            _random_model_run(rng, run_number) for run_number in range(2, 12)
        ],
    }


def _date_range(first: date, last: date) -> list[date]:
    return [first + timedelta(days) for days in range((last - first).days + 1)]


STORED_DAYS = _date_range(date(2025, 2, 1), date(2025, 9, 5))
RECENT_DAYS = _date_range(date(2025, 8, 25), date(2025, 9, 10))


def _maybe_replace(
    rng: Random, value: object, replacements: tuple = (None,), rate: float = 0.08
) -> object:
    return rng.choice(replacements) if rng.random() < rate else value


def _near_midnight(rng: Random, day: date) -> datetime:
    offset = timedelta(
        days=rng.choice([0, 1, 1, 30]), microseconds=rng.choice([-1, 0, 1])
    )
    return datetime.combine(day, time(), UTC) + offset


def _shuffle_with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    seq_numbers = rng.sample(range(-1000, 10**6), len(rows))
    sequenced_rows = [{**row, "seq": seq} for row, seq in zip(rows, seq_numbers)]
    with_duplicates = sequenced_rows + rng.choices(sequenced_rows, k=len(rows) // 8)
    return rng.sample(with_duplicates, len(with_duplicates))


def _random_measures(rng: Random, level: float, invalid_rate: float) -> dict:
    prices = {name: round(level + rng.uniform(-1, 1), 2) for name in PRICE_COLUMNS}
    dirty_prices = {
        name: _maybe_replace(rng, price, INVALID_PRICES, invalid_rate)
        for name, price in prices.items()
    }
    return {
        **dirty_prices,
        "volume": _maybe_replace(rng, rng.randrange(10**6), (None, 0, -5, 2**34)),
    }


def _random_bars(rng: Random) -> list[dict]:
    bars = []
    for ticker_index, (ticker_id, symbol) in enumerate(TICKERS.items()):
        trading_days = [
            d for d in STORED_DAYS if rng.random() < (0.85 if d.weekday() < 5 else 0.15)
        ]
        level = 20.0 + 25 * ticker_index
        for bar_index, day in enumerate(
            {"ONEBAR": trading_days[:1], "NOBARS": []}.get(symbol, trading_days)
        ):
            level += rng.uniform(-2, 2)
            is_halted = (
                ticker_index % 2 == 0
                and 5 * ticker_index <= bar_index < 5 * ticker_index + 25
            )
            halted_measures = {
                **dict.fromkeys(PRICE_COLUMNS, 20.1 + 25 * ticker_index),
                "volume": 700,
            }
            measures = (
                halted_measures if is_halted else _random_measures(rng, level, 0.025)
            )
            source = _maybe_replace(rng, "archive")
            bars.append(
                {"ticker_id": ticker_id, "dt": day, **measures, "source": source}
            )
    ids = rng.sample(range(-50, 10**5), len(bars))
    return [
        {**bar, "id": bar_id} for bar, bar_id in zip(rng.sample(bars, len(bars)), ids)
    ]


def _random_symbol_list(rng: Random) -> list[dict]:
    padding = ("", "", " ", "\t", "\r\n", "\xa0", "\u2003", "\u3000", "\x85", "\u2028")
    listed_symbols = [
        symbol for symbol in SYMBOLS if symbol not in ("DELISTED", "UNLISTED")
    ] * 2
    entries = [
        rng.choice(padding) + s + rng.choice(padding) for s in listed_symbols
    ] + [None]
    positions = rng.sample(range(-(2**61), 2**61), len(entries))
    return [
        {
            "list_pos": position,
            "symbol": symbol,
            "name": _maybe_replace(rng, f"Name {position}", rate=0.4),
        }
        for position, symbol in zip(positions, entries)
    ]


def _random_date_string(rng: Random, day: date, invalid_rate: float) -> str | None:
    suffix = rng.choice(
        ["", " 00:00:00", "T23:30:00-05:00", " 00:00:00+09:00", "7", "\nx"]
    )
    return _maybe_replace(rng, f"{day}{suffix}", BAD_DATES, invalid_rate)


def _random_deliveries(rng: Random) -> list[dict]:
    rows = []
    for symbol_index, symbol in enumerate(SYMBOLS):
        failure_rate = 0.25 if symbol_index % 3 == 2 else 0
        days = rng.sample(_date_range(date(2025, 6, 20), date(2025, 10, 2)), 35)
        for day in days + RECENT_DAYS + BOUNDARY_DAYS:
            versions = [
                _random_measures(rng, 50, 0.03),
                _random_measures(rng, 50, 0.03),
            ]
            for _ in range(rng.choice([1, 1, 2, 5])):
                row = {"symbol": symbol, **rng.choice(versions)}
                volume = (
                    None if row["volume"] is None else row["volume"] + rng.random() / 2
                )
                volume = _maybe_replace(rng, volume, (NAN, -0.9), 0.03)
                row["volume"] = _maybe_replace(
                    rng, volume, (INF, -INF, 2.0**63), failure_rate / 2
                )
                row["error_text"] = _maybe_replace(
                    rng, None, ("", "timed out"), failure_rate / 2
                )
                row["bar_date"] = _random_date_string(rng, day, 0.05)
                row["source"] = rng.choice(["north", "unknown", None])
                rows.append({**row, "fetched_at": _near_midnight(rng, day)})
    return rows


def _random_frame(rng: Random) -> dict:
    days = rng.choices(RECENT_DAYS, k=rng.randrange(1, 5))

    def random_series(name: str | None) -> dict | None:
        numbers = (
            f"{rng.uniform(1, 99):.2f}" for _ in range(len(days) + rng.randint(-1, 1))
        )
        cells = [
            _maybe_replace(
                rng, _maybe_replace(rng, n, EDGE_CASE_CELLS), BAD_CELLS, 0.02
            )
            for n in numbers
        ]
        header = _maybe_replace(
            rng, [name, "AAA"][: rng.randint(1, 2)], (None, []), 0.04
        )
        return _maybe_replace(
            rng, {"header": header, "cells": _maybe_replace(rng, cells)}, rate=0.03
        )

    names = [
        *PROVIDER_HEADERS.values(),
        *MEASURES,
        "CLOSE",
        "Close ",
        "Dividends",
        None,
    ]
    columns = [random_series(name) for name in rng.choices(names, k=rng.randint(1, 10))]
    return {
        "symbol": rng.choice(SYMBOLS),
        "fetched_at": _near_midnight(rng, days[0]),
        "error_text": _maybe_replace(rng, None, ("", "refused")),
        "bar_dates": _maybe_replace(
            rng, [_random_date_string(rng, d, 0.03) for d in days], (None, [])
        ),
        "series": _maybe_replace(rng, columns, (None, [], [None])),
    }


def _random_staged_bars(rng: Random, bars: list[dict]) -> list[dict]:
    rows = rng.sample(bars, 40) + [{**bar, "open": 1.0} for bar in rng.sample(bars, 10)]
    rows += [{**bar, "adj_close": None} for bar in rng.sample(bars, 10)]
    for _ in range(50):
        key = {
            "ticker_id": _maybe_replace(rng, rng.choice([*TICKERS]), (None, 99)),
            "dt": _maybe_replace(rng, rng.choice(STORED_DAYS + RECENT_DAYS)),
        }
        rows += [
            {**key, **_random_measures(rng, 80, 0.3)} for _ in range(rng.randint(1, 2))
        ]
    return rows


def _random_forecast(
    rng: Random, ticker_id: int, target_date: date, model_name: str | None
) -> dict:
    # Seed by name length so models with equal-length names predict the same values and tie on score.
    prediction_rng = Random(f"{ticker_id} {target_date} {len(model_name or '')}")
    return {
        "ticker_id": ticker_id,
        "dt": target_date - timedelta(rng.choice([1, 1, 1, 3, 9, 0, -1])),
        "target_date": target_date,
        "y_pred": _maybe_replace(
            prediction_rng, round(prediction_rng.uniform(10, 250), 1), (NAN, INF, 0.0)
        ),
        "model_name": model_name,
        "run_id": _maybe_replace(rng, f"run {rng.randrange(10)}"),
    }


def _random_forecasts(rng: Random) -> list[dict]:
    rows = [
        {
            **_random_forecast(rng, ticker_id, target_date, model_name),
            "created_at": _maybe_replace(rng, _near_midnight(rng, target_date)),
        }
        for ticker_id in list(TICKERS)[1:]
        for target_date in rng.sample(
            _date_range(date(2025, 7, 1), date(2025, 9, 9)), 45
        )
        for model_name in (*MODELS, None)
    ]
    return [
        {**row, "id": forecast_id}
        for forecast_id, row in enumerate(rng.sample(rows, len(rows)))
    ]


def _random_staged_forecast(rng: Random) -> dict:
    ticker_id = rng.choice([*TICKERS, 99])
    target_date = rng.choice(RECENT_DAYS)
    row = _random_forecast(rng, ticker_id, target_date, rng.choice(MODELS))
    row["y_pred"] += rng.randrange(5)
    row_with_nulls = {
        name: _maybe_replace(rng, value, rate=0.03) for name, value in row.items()
    }
    return {**row_with_nulls, "produced_at": _near_midnight(rng, target_date)}


def _random_corporate_action(rng: Random) -> dict:
    return {
        "symbol": rng.choice(SYMBOLS),
        "ex_date": _maybe_replace(
            rng, rng.choice(STORED_DAYS[::19]), (None, date(2025, 12, 1))
        ),
        "dividends": _maybe_replace(rng, 0.75, (*INVALID_PRICES, 9999.0), 0.5),
        "stock_splits": _maybe_replace(
            rng, rng.choice([2.0, 0.25]), INVALID_PRICES, 0.7
        ),
    }


def _random_holidays(rng: Random) -> list[dict]:
    holidays = {
        "N": rng.choices(STORED_DAYS, k=40)
        + _date_range(date(2025, 9, 4), date(2025, 9, 16)),
        "S": rng.choices(STORED_DAYS, k=20) + [date(2025, 9, 8)] * 2,
    }
    return [
        {"exchange": name, "holiday": day}
        for name, days in holidays.items()
        for day in days
    ]


def _random_model_run(rng: Random, run_number: int) -> dict:
    params = [
        ("alpha", "1"),
        ("alpha", "1.0"),
        ("rate", "1"),
        ("rate", None),
        (None, "1"),
        None,
    ]
    started_at = _near_midnight(rng, date(2025, 8, 1))
    return {
        "run_id": f"run {run_number}",
        "model_name": rng.choice(MODELS),
        "status": rng.choice(["FINISHED", "FAILED", "RUNNING"]),
        "started_at": started_at,
        "ended_at": _maybe_replace(
            rng, started_at + timedelta(seconds=90.25), rate=0.3
        ),
        "params": _maybe_replace(rng, rng.choices(params, k=4), (None, []), 0.2),
    }
