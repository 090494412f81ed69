"""Exact nearest neighbours of a query set by products of 8-bit blocks.

Vectors are rounded to 8-bit codes with a scale of their own, and the length of
what rounding lost is kept. The product of two blocks of codes then gives every
distance with a bound on its error. Only pairs that could still be among the
nearest are computed from the original vectors, and a heap per query keeps the
best. Candidates are dealt into lanes; each lane meets every query once, in
blocks, and the heaps of the lanes are merged by rank.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratinglab.llm.common import read_table

#: Candidates that a task holds at most, and rows and columns of a product.
LANE, QUERIES, CANDIDATES = 131_072, 512, 4096
RESULT = pa.schema([("query", pa.int64()), ("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


class Codes:
    """Vectors with their 8-bit codes: ``exact``, ``codes``, ``scale``, ``size`` and rounding ``loss``."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.exact = ids, vectors.astype(np.float64)
        self.scale = np.abs(self.exact).max(axis=1) / 127
        rounded = np.rint(self.exact / self.scale[:, None])
        self.codes = rounded.astype(np.int8)
        self.size = self.scale ** 2 * np.einsum("ij,ij->i", rounded, rounded)
        self.loss = np.sqrt(((self.exact - rounded * self.scale[:, None]) ** 2).sum(axis=1))


def _bounds(a: Codes, b: Codes) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bound of every distance between ``a`` and ``b``."""
    # Sums of 8-bit products stay below 2^24 up to 1040 dimensions, so single precision is exact there.
    kind = np.float32 if a.codes.shape[1] <= 1040 else np.float64
    product = (a.codes.astype(kind) @ b.codes.astype(kind).T).astype(np.float64)
    square = a.size[:, None] + b.size - 2 * a.scale[:, None] * b.scale * product
    rounding = 1e-12 * (a.size[:, None] + b.size)
    loss = a.loss[:, None] + b.loss
    return (np.sqrt(np.maximum(square - rounding, 0)) * (1 - 1e-12) - loss,
            np.sqrt(np.maximum(square, 0) + rounding) * (1 + 1e-12) + loss)


def search(queries: Codes, blocks: list[Codes], k: int) -> list[list[tuple[float, int]]]:
    """For each query the ``k`` nearest of all blocks with another id: (distance, id), nearest first."""
    heaps: list[list[tuple[float, int]]] = [[] for _ in queries.ids]
    limit = np.full(len(heaps), np.inf)
    for block in blocks:
        low, high = _bounds(queries, block)
        own = queries.ids[:, None] == block.ids
        high[own] = np.inf
        if len(block.ids) > k:
            limit = np.minimum(limit, np.partition(high, k - 1, axis=1)[:, k - 1])
        rows, columns = np.nonzero((low <= limit[:, None]) & ~own)
        exact = np.sqrt(((queries.exact[rows] - block.exact[columns]) ** 2).sum(axis=1))
        for q, distance, vec_id in zip(rows.tolist(), exact.tolist(), block.ids[columns].tolist()):
            heap, entry = heaps[q], (-distance, -vec_id)
            if len(heap) < k:
                heapq.heappush(heap, entry)
            else:
                heapq.heappushpop(heap, entry)
        limit = np.array([min(m, -h[0][0]) if len(h) == k else m for m, h in zip(limit, heaps)])
    return [sorted((-d, -i) for d, i in heap) for heap in heaps]


def _search_lanes(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lane, blocks = None, []
        for batch in batches:
            lanes = list(zip(*(batch[c].to_pylist() for c in ("lane", "size", "query"))))
            edges = [0, *(i for i in range(1, len(lanes)) if (lanes[i][:2], lanes[i][2] is None)
                          != (lanes[i - 1][:2], lanes[i - 1][2] is None)), len(lanes)]
            for start, end in zip(edges, edges[1:]):
                if start == end:
                    continue
                if lanes[start][:2] != lane:
                    lane, blocks = lanes[start][:2], []
                part = batch.slice(start, end - start)
                ids = part["vec_id"].to_numpy(zero_copy_only=False)
                vectors = part["vector"].flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
                step = CANDIDATES if lanes[start][2] is None else QUERIES
                for i in range(0, len(ids), step):
                    codes = Codes(ids[i:i + step], vectors[i:i + step])
                    if lanes[start][2] is None:
                        blocks.append(codes)
                        continue
                    found = search(codes, blocks, k)
                    rows = [(lanes[start + i + q][2], int(codes.ids[q]), vec_id, distance)
                            for q, near in enumerate(found) for distance, vec_id in near]
                    if rows:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c, f.type) for c, f in zip(zip(*rows), RESULT)], schema=RESULT)

    return run


def nearest(vectors: DataFrame, is_query, k: int = 10) -> DataFrame:
    """The ``k`` nearest rows of (vec_id, vector) to each row for which ``is_query`` holds.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the
    Euclidean distance in double precision; ties go to the smaller id. Rows with
    the query's id are no candidates. Rows without an id, and vectors that are
    null, empty, all zero or hold a null or non-finite number, take no part;
    vectors of other lengths never meet. Queries with equal ids are answered
    one by one.
    """
    usable = (F.col("vec_id").isNotNull() & F.exists("vector", lambda x: x != 0)
              & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    rows = vectors.where(F.coalesce(usable, F.lit(False))).withColumn("size", F.size("vector"))
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lanes = max(parts, -(-rows.count() // LANE))
    candidates = rows.select(F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(lanes)).cast("int").alias("lane"), "size",
                             F.lit(None).cast("long").alias("query"), "vec_id", "vector")
    queries = rows.where(is_query).withColumn("query", F.monotonically_increasing_id()).select(
        F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane"), "size", "query", "vec_id", "vector")
    found = (candidates.unionByName(queries).repartition(lanes, "lane")
             .sortWithinPartitions("lane", "size", F.asc_nulls_first("query"))
             .mapInArrow(_search_lanes(k), "query bigint, query_id bigint, vec_id bigint, score double"))
    order = Window.partitionBy("query_id", "query").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every embedding whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest(vectors, F.col("vec_id") % 100 == 0)
