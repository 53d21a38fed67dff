"""Column expressions: header lookup, length parsing, JSON, time buckets,
browser families, metric tags and dashboard labels."""
