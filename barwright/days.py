"""Calendar date ranges for loads and validation folds."""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from barwright.functions.dates import date_literal

DAYS_PER_YEAR = 365
ONE_DAY = timedelta(days=1)


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from `first` to `last`."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"a range cannot run backwards, from {self.first} to {self.last}"
            )

    @classmethod
    def backfill(cls, today: date, years: int) -> DayRange:
        """Return the range covering `today` and the preceding `years`, at 365 days per year."""
        return cls(today - ONE_DAY * DAYS_PER_YEAR * years, today)

    @classmethod
    def daily(cls, logical_date: date, lookback_days: int = 1) -> DayRange:
        """Return the lookback window for a daily run, ending the day before `logical_date`."""
        return cls(logical_date - ONE_DAY * lookback_days, logical_date - ONE_DAY)

    @classmethod
    def month(cls, year: int, month: int) -> DayRange:
        """Return the range covering one calendar month."""
        return cls(
            date(year, month, 1), date(year, month, calendar.monthrange(year, month)[1])
        )

    @property
    def end(self) -> date:
        """The first day after the range."""
        return self.last + ONE_DAY

    @property
    def n_days(self) -> int:
        """The number of days in the range."""
        return (self.last - self.first).days + 1

    def covers(self, column: str) -> Column:
        """Return whether the date in `column` falls within the range."""
        return F.col(column).between(date_literal(self.first), date_literal(self.last))

    def __str__(self) -> str:
        return f"{self.first}..{self.last}"


def months_before(day: date, n_months: int) -> list[DayRange]:
    """Return the last `n_months` calendar months that ended before `day`, oldest first."""
    month_index = day.year * 12 + day.month - 1
    year_months = (
        divmod(month, 12) for month in range(month_index - n_months, month_index)
    )
    return [DayRange.month(year, month + 1) for year, month in year_months]
