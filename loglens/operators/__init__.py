"""DataFrame operators: request ingest, statistics, wire format, dashboard."""
