"""Daily market bars, rolling features and next-day price forecasts on Apache Spark."""

__version__ = "0.1.0"
