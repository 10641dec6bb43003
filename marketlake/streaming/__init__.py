"""Incremental jobs on Structured Streaming.

Raw logs and landing tables are read as file streams; each micro-batch is
applied with ``foreachBatch`` to Parquet sinks, and the checkpoint records
which input files have been applied.  Sinks are written so that a retried
micro-batch replaces its own output (partition overwrite keyed by batch or
by touched date), which makes the at-least-once ``foreachBatch`` effectively
exactly-once.  No watermark is used: a late poll always revises its candle.
"""
