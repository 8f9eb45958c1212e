"""Publishing API responses as stream records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions.payload import canonical_json, is_json_object
from barsmith.sinks.files import append_new_rows


def prepare_responses(responses: DataFrame) -> DataFrame:
    """Responses with ``publishable`` and the one-line ``data`` to publish.

    A response is published when its body is a JSON object, whatever its
    HTTP status; null, HTML or unparsable bodies are not.
    """
    ok = F.coalesce(is_json_object(F.col("body")) & canonical_json(F.col("body")).isNotNull(), F.lit(False))
    return responses.select("*", ok.alias("publishable"), canonical_json(F.col("body")).alias("data"))


def published_records(responses: DataFrame) -> DataFrame:
    """Records ``response_id, partition_key, data, published_at`` keyed by the pair."""
    prepared = prepare_responses(responses).where("publishable")
    return prepared.select(
        "response_id",
        F.col("pair").alias("partition_key"),
        "data",
        F.col("fetched_at").alias("published_at"),
    )


def unpublishable_responses(responses: DataFrame) -> DataFrame:
    """Responses that cannot be published, with their status code, for reporting."""
    return prepare_responses(responses).where(~F.col("publishable")).select(
        "response_id", "pair", "fetched_at", "status_code")


def publish_records(records: DataFrame, target: str, fmt: str = "parquet", options: dict | None = None,
                    records_per_file: int = 100_000) -> int:
    """Append the records whose ``response_id`` the file-backed stream at ``target`` lacks; returns rows appended.

    Publishing a batch again after a failure therefore adds nothing twice.  A
    file holds at most ``records_per_file`` records, so a reader that takes n
    files per trigger takes at most n times as many records.
    """
    options = {"maxRecordsPerFile": records_per_file} | (options or {})
    return append_new_rows(records, target, ["response_id"], [], fmt, records.schema, options)
