"""Structured Streaming jobs: scoring the topic into file, SQL and console
sinks, running counts, hourly counts, per-borrower tables, contracts, and the
replay of application files into the topic."""
