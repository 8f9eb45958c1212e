"""Helpers shared by the file writers."""

from __future__ import annotations

import re
import uuid
from collections import defaultdict
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder exists (any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_store(spark: SparkSession, root: str, schema, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """A store with its declared schema; one that nothing was written to yet has no rows."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).options(**(options or {})).format(fmt).load(root)


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of what a folder holds, in order; none if it doesn't exist."""
    if not path_exists(spark, folder):
        return []
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(p)
    return sorted(status.getPath().getName() for status in found)


def touch(spark: SparkSession, path: str) -> None:
    """Make an empty file, if there is none."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).createNewFile(p)


def partitions_of(rows: DataFrame, partition_cols: Sequence[str]) -> list[tuple]:
    """The partitions that rows belong to; bounded by the calendar and the instrument list, not by the number of rows."""
    return [tuple(row) for row in rows.select(*partition_cols).distinct().collect()]


def read_partitions(spark: SparkSession, root: str, schema, partition_cols: Sequence[str], partitions: Sequence[tuple]) -> DataFrame:
    """The given partitions of a Parquet store, and perhaps a few more; no rows if it has none of them.

    Only their folders are listed and planned, so that this takes no longer as a store grows.
    """
    if not partition_cols:
        return read_store(spark, root, schema)
    last = defaultdict(set)
    for names in ([_folder_value(value) for value in values] for values in partitions):
        last[tuple(names[:-1])].add(names[-1])
    folders = []
    for outer, inner in last.items():
        names = [*outer, "*" if "*" in inner else f"{{{','.join(sorted(inner))}}}"]
        folders.append("/".join([root.rstrip("/"), *[f"{column}={name}" for column, name in zip(partition_cols, names)]]))
    found = existing_globs(spark, folders)
    return spark.read.schema(schema).option("basePath", root).parquet(*found) if found else spark.createDataFrame([], schema)


def _folder_value(value) -> str:
    """A partition's value as in its folder's name; ``*`` if it may be written differently there."""
    return str(value) if isinstance(value, (str, date)) and re.fullmatch(r"[A-Za-z0-9_.-]+", str(value)) else "*"


def existing_globs(spark: SparkSession, globs: list[str]) -> list[str]:
    """The globs that match at least one file (a missing day is not an error)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    kept = []
    for g in globs:
        path = jvm.org.apache.hadoop.fs.Path(g)
        fs = path.getFileSystem(conf)
        matches = fs.globStatus(path)
        if matches is not None and len(matches) > 0:
            kept.append(g)
    return kept


def reach_of_batch(batch: DataFrame, key: str, partition_cols: Sequence[str]) -> F.Column:
    """Predicate for the stored rows that can equal one of the batch in ``key``: its partitions, from its lowest key to its highest.

    Both reach the Parquet scan, which leaves out partitions and, by their
    statistics, row groups.
    """
    found = batch.agg(F.min(key).alias("low"), F.max(key).alias("high"), *[F.collect_set(c).alias(c) for c in partition_cols]).first()
    within = F.col(key).between(F.lit(found["low"]), F.lit(found["high"]))
    return reduce(lambda a, b: a & b, [F.col(c).isin(found[c]) for c in partition_cols], within)


def append_partitioned(rows: DataFrame, target: str, partition_cols: Sequence[str], fmt: str = "parquet",
                       write_options: dict | None = None) -> None:
    """Append rows to a store, with the rows of a partition brought together first.

    Each partition gets one file, or a few if it is large.  Otherwise every task
    would add a file to every partition, and making those takes longer than the work.
    """
    if partition_cols:
        rows = rows.hint("rebalance", *partition_cols)
    writer = rows.write.mode("append").format(fmt).options(**(write_options or {}))
    (writer.partitionBy(*partition_cols) if partition_cols else writer).save(target)


def append_new_rows(batch: DataFrame, target: str, key: Sequence[str], partition_cols: Sequence[str],
                    fmt: str = "parquet", read_schema=None, write_options: dict | None = None) -> int:
    """Append the batch's rows whose ``key`` the target lacks; returns rows appended.

    The last column of ``key`` numbers the rows.  Only the batch's partitions are
    listed, and only the keys of stored rows between its lowest and its highest
    number are read, so an append costs the size of the batch, not of the store.
    For text formats the keys lie in a Parquet table of their own
    (:class:`KeyTable`), so no stored line is parsed again.
    """
    spark = batch.sparkSession
    batch = batch.dropDuplicates(list(key)).persist(StorageLevel.DISK_ONLY)
    fresh = batch
    keys = KeyTable(spark, target, key, partition_cols, fmt, read_schema, write_options) if fmt != "parquet" else None
    try:
        number = F.col(key[-1])
        touched = [F.collect_set(F.struct(*partition_cols)).alias("partitions")] if partition_cols else []
        found = batch.agg(F.count(F.lit(1)).alias("rows"), F.min(number).alias("low"), F.max(number).alias("high"), *touched).first()
        added = found["rows"]
        if added and path_exists(spark, target):
            root, schema = (keys.settled(), keys.key_schema) if keys else (target, read_schema or batch.schema)
            stored = read_partitions(spark, root, schema, partition_cols, found["partitions"] if partition_cols else [])
            known = stored.where(number.between(F.lit(found["low"]), F.lit(found["high"]))).select(*key)
            # Mostly there are none, and the batch is written as it is.
            if known.limit(1).count():
                fresh = batch.join(known, list(key), "left_anti").persist(StorageLevel.DISK_ONLY)
                added = fresh.count()
        announced = keys.announce(fresh) if keys else None
        append_partitioned(fresh, target, partition_cols, fmt, write_options)
        if keys:
            keys.confirm(announced)
        return added
    finally:
        fresh.unpersist()
        batch.unpersist()


class KeyTable:
    """Keys of the rows in a store of text files, as Parquet in its ``_keys`` folder, which readers of the store skip.

    An append announces its keys, writes its rows and then adds the keys to the
    table.  If it fails in between, the next append looks into the store for the
    announced keys.  A store has one writer at a time.
    """

    def __init__(self, spark: SparkSession, store: str, key: Sequence[str], partition_cols: Sequence[str],
                 fmt: str, schema, options: dict | None):
        self.spark, self.store, self.key, self.partition_cols = spark, store, list(key), list(partition_cols)
        self.root, self.id = f"{store.rstrip('/')}/_keys", uuid.uuid4().hex
        self.reader = spark.read.format(fmt).schema(schema).options(**(options or {}))
        self.key_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema if f.name in self.key)

    def settled(self) -> str:
        """Folder of the stored keys, after those of a store without a table or of a failed append have been added."""
        if not path_exists(self.spark, f"{self.root}/stored"):
            self._add(self.reader.load(self.store).select(*self.key))
        for name in child_names(self.spark, f"{self.root}/announced"):
            announced = f"{self.root}/announced/{name}"
            if not path_exists(self.spark, f"{announced}/_settled"):
                lost = self.spark.read.schema(self.key_schema).parquet(announced).persist(StorageLevel.DISK_ONLY)
                rows = self.reader.load(self.store).where(reach_of_batch(lost, self.key[-1], self.partition_cols)).select(*self.key)
                known = self._stored().where(reach_of_batch(lost, self.key[-1], self.partition_cols))
                self._add(rows.join(lost, self.key, "left_semi").join(known, self.key, "left_anti"))
                lost.unpersist()
                touch(self.spark, f"{announced}/_settled")
        return f"{self.root}/stored"

    def announce(self, rows: DataFrame) -> DataFrame:
        """Say which rows are about to be written; returns their keys as stored.

        The rows themselves are computed again once their store has changed, so the
        keys are confirmed from here.
        """
        announced = f"{self.root}/announced/{self.id}"
        rows.select(*self.key).hint("rebalance").write.parquet(announced)
        return self.spark.read.schema(self.key_schema).parquet(announced)

    def confirm(self, rows: DataFrame) -> None:
        """Add the keys of the rows now written."""
        self._add(rows.select(*self.key))
        touch(self.spark, f"{self.root}/announced/{self.id}/_settled")

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(self.key_schema).parquet(f"{self.root}/stored")

    def _add(self, keys: DataFrame) -> None:
        append_partitioned(keys, f"{self.root}/stored", self.partition_cols)


def overwrite_partitions(df: DataFrame, target: str, partition_cols: Sequence[str], fmt: str = "parquet",
                         write_options: dict | None = None) -> None:
    """Replace exactly the partitions present in ``df`` (others are left alone)."""
    (df.write.mode("overwrite").format(fmt)
     .option("partitionOverwriteMode", "dynamic")
     .options(**(write_options or {}))
     .partitionBy(*partition_cols)
     .save(target))
