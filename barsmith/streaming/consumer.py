"""A user-defined consumer over the record stream."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery


def run_consumer(records: DataFrame, process: Callable[[DataFrame], DataFrame],
                 sink: Callable[[DataFrame, int], None], checkpoint: str,
                 valid: Column | None = None, trigger: str | None = "60 seconds") -> StreamingQuery:
    """Run a user's filter, transform and sink over the record stream.

    ``valid`` (default: keep all) filters records, ``process`` maps the
    filtered records of a micro-batch to the user's rows (any batch
    operation, aggregations included), and ``sink(rows, batch_id)`` stores
    them.  A micro-batch can be replayed after a failure,
    so the sink must be idempotent per ``batch_id`` (for example, overwrite
    a partition named by it).
    """
    stream = records.where(valid) if valid is not None else records

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        sink(process(batch), batch_id)

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger in (None, "availableNow") else \
        writer.trigger(processingTime=trigger)
    return writer.start()
