"""loglens: HTTP request-log analytics on Spark.

The library turns HTTP request records into twenty running and windowed
statistics (four request counts and the mean content length, each all-time
and per 30-minute, 8-hour and 24-hour tumbling window), publishes them as a
keyed JSON changelog, and compacts that changelog into the table behind a
dashboard.  Every step is a DataFrame function, so the same code serves batch
jobs over whole tables and Structured Streaming jobs over a message log.
"""

__version__ = "0.1.0"
