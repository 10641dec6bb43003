"""Market-data lake analytics on Apache Spark.

The package turns landed price, candle and sentiment payloads into typed raw
logs, stages and deduplicates revised observations, rolls candles up to daily
bars, computes technical indicators per coin and derives reports, trading
signals and run-health figures.  Every operator is a ``DataFrame -> DataFrame``
function, so Catalyst plans the whole job and the same code runs in batch or
inside a Structured Streaming ``foreachBatch``.

Sub-packages:

* ``sources``   -- typed table reads and JSON payload decoding
* ``operators`` -- keyed dedup/upsert, staging, indicators, reports, signals,
                   audit and data-quality operators
* ``functions`` -- column-level helpers (labels, number and date formatting)
* ``plans``     -- named jobs over a lake directory, including the warehouse
                   refresh
* ``streaming`` -- incremental versions of the jobs on Structured Streaming
"""

__version__ = "0.1.0"
