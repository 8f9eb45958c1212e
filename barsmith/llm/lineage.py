"""Cutting long lineages with reliable checkpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barsmith.session import shared_root


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows of ``df``, stored in the shared folder that ``spark.checkpoint.dir`` names.

    A lost executor then costs a read of that folder, not the work before it.
    """
    shared_root(df.sparkSession)
    return df.checkpoint()
