"""Reading the raw archive as it was stored by the original consumer.

Each line is a JSON envelope ``{"Data", "PartitionKey",
"ApproximateArrivalTimestamp", "SequenceNumber"}``.  A batch could be saved
several times as it grew, so one envelope may sit in several files; the
sequence number identifies it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ENVELOPE = (
    "Data STRING, PartitionKey STRING, ApproximateArrivalTimestamp DOUBLE, SequenceNumber STRING"
)


def parse_envelopes(lines: DataFrame) -> DataFrame:
    """Archive lines as ``sequence_number, partition_key, data, arrived_at, readable``.

    ``readable`` is false for lines that are not a JSON object (cut short,
    for instance) or lack a sequence number or data.
    """
    obj = F.from_json(F.col("line"), "MAP<STRING,STRING>")
    env = F.from_json(F.col("line"), ENVELOPE)
    # Generators make both parses computed columns, so filters on the
    # envelope do not re-parse the line.
    staged = lines.select("*", F.explode(F.array(F.struct(obj.isNotNull().alias("ok"), env.alias("env"))))
                          .alias("_parsed"))
    staged = staged.select("*", F.col("_parsed.ok").alias("_object"), F.col("_parsed.env").alias("_env")) \
        .drop("_parsed")
    readable = (
        F.col("_object") & F.col("_env.SequenceNumber").isNotNull() & F.col("_env.Data").isNotNull()
    )
    return staged.select(
        "*",
        F.col("_env.SequenceNumber").alias("sequence_number"),
        F.col("_env.PartitionKey").alias("partition_key"),
        F.col("_env.Data").alias("data"),
        F.timestamp_micros(F.round(F.col("_env.ApproximateArrivalTimestamp") * 1_000_000).cast("bigint"))
        .alias("arrived_at"),
        F.coalesce(readable, F.lit(False)).alias("readable"),
    ).drop("_object", "_env")
