"""Structured Streaming jobs: the statistics, the spool relay, the dashboard feed."""
