"""Storage-agnostic DataFrame transformations.

Tables with one row per ticker and day have no hot keys: the date range bounds each ticker's row
count, so windows partitioned by ticker are safe. Raw landed rows have no such bound, and are
reduced with map-side partial aggregation before any window is applied. Where a row-level join is
needed, each side is shuffled separately so that adaptive query execution can split skewed
partitions.
"""
