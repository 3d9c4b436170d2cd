"""tidepool: batch and stream analytics on Spark's DataFrame, SQL and Structured Streaming APIs.

The package is a library of plain functions from DataFrame to DataFrame:

- ``sources``   read text, CSV, JSON and broker records into DataFrames
- ``sinks``     write reports, CSV tables, broker records and merged tables
- ``functions`` column expressions: tokenizing, delimited-field parsing, JSON fields, time
- ``operators`` joins, aggregates, top-k, time windows, sessions, per-line watermarks, sketches
- ``streaming`` running the same logic on streaming DataFrames with checkpoints
- ``plans``     the ready-made jobs (word counts, scores, visits, clicks, bids, ...)

Every operator works on column expressions and lets Catalyst plan the work; nothing collects
rows to the driver.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
