"""barsmith: bid/ask quote pipelines on Apache Spark.

Quote records arrive as JSON text on a stream. barsmith validates them,
archives them raw, turns them into per-minute US-dollar ticks, rolls ticks
into daily open/max/min/close bars and answers date-range and
last-24-hours questions over bars and ticks. Everything is expressed with
DataFrame / SQL operators so that Catalyst plans it and the work spreads
over the cluster; there are no Python UDFs in the hot path.

Package layout:

* ``functions``  Column expressions (JSON payloads, times, dates, numbers).
* ``operators``  DataFrame -> DataFrame transformations (records, bars, series, requests).
* ``sources``    Readers for the tick store, bar store, raw archive and tables.
* ``sinks``      Idempotent writers for ticks, bars, archive and published records.
* ``streaming``  Structured Streaming jobs built from the same operators.
* ``plans``      End-to-end jobs and ready-made queries over a folder of tables.
"""

__version__ = "0.1.0"
