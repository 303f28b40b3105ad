"""Structured Streaming jobs: routing words to topic queues, archiving queues to
Parquet and keeping running counts."""
