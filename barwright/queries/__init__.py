"""Built-in queries: functions that take a SparkSession and an input folder and return a DataFrame.

Each query applies one operator or job to its full inputs, using the dates in `scenario`. Jobs write
to a new store in the shared folder, so the inputs are never modified. Queries that can be expressed
in plain SQL have a reference statement of the same name in the same directory.
"""
