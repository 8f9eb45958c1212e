"""Exact top-k search by inner product, one term at a time.

Candidates are dealt into shards of bounded size.  Within a shard their
non-zero components form a posting list per dimension; each query scatters its
weighted postings into a dense array of scores, the best k are selected by
partitioning that array, and the shards' lists are merged in one small shuffle.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def integer_vectors(rows: DataFrame, id_column: str, vector_column: str, scale: int) -> DataFrame:
    """``vec_id, components``: each component x as floor(scale * x).

    Vectors that are null or hold a null, NaN or infinite component are left out.
    """
    component = lambda x: x.cast("double")
    usable = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(component(x)) & (F.abs(component(x)) != math.inf))
    return rows.where(F.col(vector_column).isNotNull() & usable).select(
        F.col(id_column).alias("vec_id"),
        F.transform(vector_column, lambda x: F.floor(component(x) * F.lit(float(scale)))).alias("components"),
    )


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int = 10, shard_rows: int = 20_000, query_rows: int = 20_000
) -> DataFrame:
    """The k candidates with the highest inner product for each query.

    Both sides are ``vec_id, components`` (integers).  Returns ``query_id, rank,
    vec_id, score``; ties go to the smaller vec_id, and fewer than k rows mean
    that there were fewer candidates.  A candidate with the query's own id is
    left out.  Components beyond the shorter of two vectors count as zero.
    Rows that share a vec_id are candidates each on their own; queries that
    share one are answered once, by the smallest vector.

    Work is a grid of shards: ``shard_rows`` candidates by ``query_rows``
    queries, so a task's memory doesn't depend on the size of either side.
    """
    queries = queries.groupBy("vec_id").agg(F.min("components").alias("components"))
    shards = max(1, math.ceil(candidates.count() / shard_rows))
    blocks = max(1, math.ceil(queries.count() / query_rows))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda df, n: F.pmod(F.xxhash64(*df.columns), F.lit(n)).cast("int")
    left = candidates.withColumn("shard", dealt(candidates, shards)).withColumn("block", every(blocks))
    right = queries.withColumn("block", dealt(queries, blocks)).withColumn("shard", every(shards))
    keys = ("shard", "block")
    kind = candidates.schema["vec_id"].dataType.simpleString()

    def search(rows: pa.Table, asked: pa.Table) -> pa.Table:
        return _search(rows, asked, k)

    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        search, f"query_id {kind}, vec_id {kind}, score long"
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _components(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, dimension and value of every component."""
    if not table.num_rows:
        return (np.zeros(0, np.int64),) * 3
    vectors = table["components"].combine_chunks()
    vectors = vectors if isinstance(vectors, pa.Array) else vectors.chunk(0)
    sizes = np.diff(vectors.offsets.to_numpy())
    row = np.repeat(np.arange(len(vectors)), sizes)
    return row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes), vectors.flatten().to_numpy(zero_copy_only=False)


def _search(candidates: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    ids = candidates["vec_id"].to_numpy()
    row, dimension, value = _components(candidates)
    order = np.argsort(dimension[value != 0], kind="stable")
    row, dimension, value = (x[value != 0][order] for x in (row, dimension, value))
    ends = np.searchsorted(dimension, np.arange(dimension[-1] + 2)) if len(dimension) else np.zeros(1, np.int64)
    asked, terms, weights = _components(queries)
    limits = np.searchsorted(asked, np.arange(queries.num_rows + 1))
    query_ids, chosen, scores = [], [], []
    for i, query in enumerate(queries["vec_id"].to_pylist()):
        total = np.zeros(len(ids), np.int64)
        for term, weight in zip(terms[limits[i] : limits[i + 1]], weights[limits[i] : limits[i + 1]]):
            if weight and term < len(ends) - 1:
                posting = slice(ends[term], ends[term + 1])
                total[row[posting]] += weight * value[posting]
        others = np.flatnonzero(ids != query)
        if len(others) > k:
            least = np.partition(total[others], len(others) - k)[len(others) - k]
            others = others[total[others] >= least]
        best = others[np.lexsort((ids[others], -total[others]))[:k]]
        query_ids += [query] * len(best)
        chosen.append(ids[best])
        scores.append(total[best])
    join = lambda parts: np.concatenate(parts) if parts else np.zeros(0, np.int64)
    kind = candidates.schema.field("vec_id").type if candidates.num_columns else pa.int64()
    return pa.table({"query_id": pa.array(query_ids, kind), "vec_id": pa.array(join(chosen), kind), "score": pa.array(join(scores), pa.int64())})
