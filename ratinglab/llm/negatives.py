"""Hard negatives for contrastive training: close rows of another label, found exactly.

An anchor's positives are its highest scoring rows of the same label. Its hard
negatives score a little less than a positive does: inside a window below that
positive's score, highest first. Scores are inner products of integer vectors.

Rows are dealt into lanes. Each lane keeps an inverted multi-index: either half
of the vectors has a codebook, and a pair of codewords is a cell. A codeword and
its radius bound what a half can add to a score, so a heap can visit the cells
by falling bound. An anchor leaves a lane once no cell that is left can change
what its windows hold. The lanes' finds are then merged by rank.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bytes of vectors that a lane holds, about, and the rows of a cell.
LANE_BYTES, CELL_ROWS = 32 << 20, 32
#: Rounds in which a codebook settles.
ROUNDS = 4
#: Rows whose scores are computed in the first gulp of cells; each later gulp is twice as large.
GULP = 256
FOUND = "query bigint, anchor_id bigint, place int, positive_id bigint, positive_score bigint, vec_id bigint, score bigint"
_FOUND = pa.schema([("query", pa.int64()), ("anchor_id", pa.int64()), ("place", pa.int32()), ("positive_id", pa.int64()),
                    ("positive_score", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


class Codebook:
    """Codewords of one half of the vectors, the ``code`` of each row and the radius around each codeword."""

    def __init__(self, half: np.ndarray, words: int):
        self.words = half[np.linspace(0, len(half) - 1, words).astype(int)]
        for _ in range(ROUNDS):
            self.code = self._nearest(half)
            size = np.bincount(self.code, minlength=words)
            total = np.zeros_like(self.words)
            np.add.at(total, self.code, half)
            self.words = np.where(size[:, None] > 0, total / np.maximum(size, 1)[:, None], self.words)
        self.code = self._nearest(half)
        self.radius = np.zeros(words)
        np.maximum.at(self.radius, self.code, np.sqrt(((half - self.words[self.code]) ** 2).sum(axis=1)))

    def _nearest(self, half: np.ndarray) -> np.ndarray:
        return ((self.words ** 2).sum(axis=1) - 2 * (half @ self.words.T)).argmin(axis=1)

    def bounds(self, half: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest inner product of ``half`` with any row of each codeword."""
        middle, length = self.words @ half, np.sqrt(half @ half)
        reach = length * self.radius
        reach += 1e-9 * (reach + length * np.sqrt((self.words ** 2).sum(axis=1))) + 1e-6
        return middle - reach, middle + reach


class MultiIndex:
    """The rows of a lane, held cell by cell."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.middle = vectors.shape[1] // 2
        words = max(1, int(np.sqrt(len(ids) / CELL_ROWS)))
        self.books = [Codebook(vectors[:, :self.middle], words), Codebook(vectors[:, self.middle:], words)]
        cell = self.books[0].code * words + self.books[1].code
        order = np.argsort(cell, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.edges = np.searchsorted(cell[order], np.arange(words * words + 1)).reshape(-1).tolist()
        self.peak = np.abs(vectors).max(initial=0) * vectors.shape[1]

    def cells(self, vector: np.ndarray) -> Iterator[tuple[float, float, int, int]]:
        """(highest, lowest possible score, first row, row after the last) of every cell, by falling highest score."""
        (low_a, high_a), (low_b, high_b) = (
            book.bounds(half) for book, half in zip(self.books, (vector[:self.middle], vector[self.middle:])))
        a, b = np.argsort(-high_a).tolist(), np.argsort(-high_b).tolist()
        low_a, high_a, low_b, high_b = low_a.tolist(), high_a.tolist(), low_b.tolist(), high_b.tolist()
        heap = [(-high_a[a[0]] - high_b[b[0]], 0, 0)]
        while heap:
            high, i, j = heapq.heappop(heap)
            if j == 0 and i + 1 < len(a):
                heapq.heappush(heap, (-high_a[a[i + 1]] - high_b[b[0]], i + 1, 0))
            if j + 1 < len(b):
                heapq.heappush(heap, (-high_a[a[i]] - high_b[b[j + 1]], i, j + 1))
            cell = a[i] * len(b) + b[j]
            yield -high, low_a[a[i]] + low_b[b[j]], self.edges[cell], self.edges[cell + 1]

    def scores(self, rows: np.ndarray, vector: np.ndarray) -> np.ndarray:
        """Exact integer inner products: in doubles where no sum can pass 2^53."""
        if self.peak * np.abs(vector).max(initial=0) < 2 ** 53:
            return (self.vectors[rows] @ vector).astype(np.int64)
        return self.vectors[rows].astype(np.int64) @ vector.astype(np.int64)


class Best:
    """The ``k`` highest scores from ``low`` to ``high``; ties go to the smaller id."""

    def __init__(self, k: int, low: float, high: float):
        self.k, self.low, self.high = k, low, high
        self.scores, self.ids = np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        floor = self.scores[-1] if len(self.scores) == self.k else self.low
        kept = (scores >= max(floor, self.low)) & (scores <= self.high)
        if kept.any():
            scores, ids = np.concatenate([self.scores, scores[kept]]), np.concatenate([self.ids, ids[kept]])
            order = np.lexsort((ids, -scores))[:self.k]
            self.scores, self.ids = scores[order], ids[order]

    def certain(self, bound: float) -> bool:
        """True when rows that score at most ``bound`` cannot change the result."""
        return bound < self.low or (len(self.scores) == self.k and bound < self.scores[-1])


def search(index: MultiIndex, anchor_id: int, label: int, vector: np.ndarray, same_label: bool, windows: list[Best]) -> None:
    """Fill ``windows`` from the rows of ``index`` with the anchor's label, or with any other."""
    open_windows, waiting, rows, gulp = windows, [], 0, GULP
    cells = index.cells(vector)
    while open_windows:
        bound, low, start, end = next(cells, (-np.inf, 0.0, 0, 0))
        if end > start and low <= max(w.high for w in open_windows):
            waiting.append(np.arange(start, end))
            rows += end - start
        if waiting:
            if rows < gulp and bound > -np.inf and not all(w.certain(bound) for w in open_windows):
                continue
            at = np.concatenate(waiting)
            at = at[((index.labels[at] == label) == same_label) & (index.ids[at] != anchor_id)]
            scores, ids = index.scores(at, vector), index.ids[at]
            for window in open_windows:
                window.add(scores, ids)
            waiting, rows, gulp = [], 0, gulp * 2
        if bound == -np.inf:
            break
        open_windows = [w for w in open_windows if not w.certain(bound)]


def _visit_lanes(k: int, low: int, high: int):
    """Answer the anchors of each lane, which follow its rows.

    An anchor without positives looks for them; one with positives looks for
    negatives from ``low`` to ``high`` percent of each positive's score.
    """
    def answer(index: MultiIndex, row: dict, vector: np.ndarray) -> list[tuple]:
        known = row["positives"]
        if known is None:
            sought = [(0, None, None, Best(k, -np.inf, np.inf))]
        else:
            sought = [(p["place"], p["vec_id"], p["score"], Best(k, -(-low * p["score"] // 100), high * p["score"] // 100))
                      for p in known]
        windows = [w for *_, w in sought if w.low <= w.high]
        search(index, row["vec_id"], row["label"], vector, known is None, windows)
        return [(row["query"], row["vec_id"], place, positive, score, i, s) for place, positive, score, w in sought
                for i, s in zip(w.ids.tolist(), w.scores.tolist())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lane, parts, index = None, [], None
        for batch in batches:
            keys = list(zip(batch["lane"].to_pylist(), batch["size"].to_pylist(), batch["query"].is_null().to_pylist()))
            edges = [0, *(i for i in range(1, len(keys)) if keys[i] != keys[i - 1]), len(keys)]
            for start, end in zip(edges, edges[1:]):
                if start == end:
                    continue
                if keys[start][:2] != lane:
                    lane, parts, index = keys[start][:2], [], None
                part = batch.slice(start, end - start)
                vectors = part["vector"].flatten().to_numpy(zero_copy_only=False).reshape(len(part), -1).astype(np.float64)
                if keys[start][2]:
                    parts.append((part["vec_id"].to_numpy(zero_copy_only=False),
                                  part["label"].to_numpy(zero_copy_only=False), vectors))
                    continue
                if index is None and parts:
                    index, parts = MultiIndex(*(np.concatenate(c) for c in zip(*parts))), []
                if index is None:
                    continue
                anchors = part.select(["query", "vec_id", "label", "positives"]).to_pylist()
                rows = [r for row, vector in zip(anchors, vectors) for r in answer(index, row, vector)]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _FOUND)], schema=_FOUND)

    return run


def _ask(rows: DataFrame, anchors: DataFrame, lanes: int, k: int, low: int, high: int) -> DataFrame:
    """What every anchor finds in each lane: each lane's rows first, then all anchors."""
    columns = ["lane", "size", "query", "vec_id", "label", "vector", "positives"]
    nothing = F.lit(None).cast("array<struct<place:int,vec_id:bigint,score:bigint>>")
    held = rows.select(F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(lanes)).cast("int").alias("lane"), "size",
                       F.lit(None).cast("long").alias("query"), "vec_id", "label", "vector", nothing.alias("positives"))
    asking = anchors.withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1)))).select(*columns)
    return (held.unionByName(asking).repartition(lanes, "lane")
            .sortWithinPartitions("lane", "size", F.asc_nulls_first("query")).mapInArrow(_visit_lanes(k, low, high), FOUND))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   low: int = 50, high: int = 95, scale: float = 256.0) -> DataFrame:
    """For each anchor and positive, the best rows of other labels that score ``low`` to ``high`` percent of it.

    ``vectors`` has (vec_id, label, vector), and each component counts as
    floor(``scale`` * component). Positives are the ``positives`` best other
    rows of the anchor's label. Returns (anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score), ``rank`` from 1 to
    ``negatives``; equal scores go to the smaller id. A positive without such a
    row gives none, and a negative positive score leaves no window.

    Rows without an id or a label take no part, nor do vectors that are null,
    empty or hold a null or non-finite component; vectors of other lengths never
    meet. Rows with the anchor's id are neither its positives nor its negatives;
    different anchors with equal ids are each answered. Scores have to fit 64 bits.
    """
    spark = vectors.sparkSession
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0)
              & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    whole = F.transform("vector", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = vectors.where(F.coalesce(usable, F.lit(False))).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        whole.alias("vector"), F.size("vector").alias("size"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    least = min(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // (1 << 16)))
    lanes = max(1, least, -(-8 * total // LANE_BYTES))

    anchors = rows.where("anchor").select(
        F.xxhash64("label", "vector").alias("query"), "size", "vec_id", "label", "vector").dropDuplicates(["query", "vec_id"])
    found = _ask(rows, anchors.withColumn("positives", F.lit(None).cast("array<struct<place:int,vec_id:bigint,score:bigint>>")),
                 lanes, positives, low, high)
    best = Window.partitionBy("anchor_id", "query").orderBy(F.desc("score"), "vec_id")
    chosen = (found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives)
              .groupBy("anchor_id", "query").agg(F.collect_list(F.struct("place", "vec_id", "score")).alias("positives")))
    found = _ask(rows, anchors.join(chosen.withColumnRenamed("anchor_id", "vec_id"), ["vec_id", "query"]),
                 lanes, negatives, low, high)
    best = Window.partitionBy("anchor_id", "query", "place").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
