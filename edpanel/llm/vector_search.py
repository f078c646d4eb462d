"""Nearest neighbours with an inverted multi-index.

Both halves of the vectors are quantised on their own, and a vector's cell is
its pair of centroids.  A query visits cells in order of the summed distance of
both halves, found with a heap, until they hold a given share of all vectors,
and ranks the vectors in those cells by their exact distance.

Cells that share their first centroid are stored together, in blocks of bounded
size.  Queries are sent to the blocks with cells that they visit, and measured against
those cells alone.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edpanel.llm.tables import written

#: Vectors that the centroids are fitted on, at most.
SAMPLE_VECTORS = 10_000
CENTROIDS = 32
#: Share of the indexed vectors that a query's cells hold at least.  Vectors spread evenly
#: over many dimensions have no near cells, so recall of 0.9 needs about this much.
VISITED_SHARE = 0.5
#: A block holds about this share of all vectors at most, so that common vectors spread over many tasks.
BLOCK_SHARE = 1 / 64
#: Vectors of a block, and queries that are sent to it together, at most.
BLOCK_ROWS = 1 << 16
#: Vectors and queries that are compared at a time.
SLICE_VECTORS = 1024
SLICE_QUERIES = 256

ANSWERS = "query_id bigint, vec_id bigint, score double"


def usable_vector(vector: Column) -> Column:
    """Whether a vector is neither null, empty nor zero and has only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum(0, (points ** 2).sum(1)[:, None] + (centres ** 2).sum(1) - 2 * points @ centres.T)


def fit_centroids(points: np.ndarray, k: int, rounds: int = 12, seed: int = 5) -> np.ndarray:
    """Lloyd's k-means; with fewer distinct points than k, those points."""
    distinct = np.unique(points, axis=0)
    if len(distinct) <= k:
        return distinct
    centres = distinct[np.random.default_rng(seed).choice(len(distinct), k, replace=False)]
    for _ in range(rounds):
        nearest = _distances(points, centres).argmin(1)
        sizes = np.bincount(nearest, minlength=k)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(1, sizes)[:, None], centres)
    return centres


@dataclass(frozen=True)
class MultiIndex:
    first: np.ndarray
    second: np.ndarray

    def halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        half = self.first.shape[1]
        return _distances(vectors[:, :half], self.first), _distances(vectors[:, half:], self.second)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        a, b = self.halves(vectors)
        return a.argmin(1) * len(self.second) + b.argmin(1)

    def visited(self, vectors: np.ndarray, sizes: np.ndarray, wanted: int) -> np.ndarray:
        """By query and cell, whether the query visits it: nearest pairs first, until `wanted` vectors."""
        seen = np.zeros((len(vectors), len(sizes)), dtype=bool)
        for query, (a, b) in enumerate(zip(*self.halves(vectors))):
            rows, columns = a.argsort(), b.argsort()
            heap = [(a[rows[0]] + b[columns[0]], 0, 0)]
            found = 0
            while heap and found < wanted:
                _, i, j = heapq.heappop(heap)
                cell = rows[i] * len(columns) + columns[j]
                seen[query, cell] = True
                found += sizes[cell]
                if j + 1 < len(columns):
                    heapq.heappush(heap, (a[rows[i]] + b[columns[j + 1]], i, j + 1))
                if j == 0 and i + 1 < len(rows):
                    heapq.heappush(heap, (a[rows[i + 1]] + b[columns[0]], i + 1, 0))
        return seen


def _matrix(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    return flat.reshape(len(vectors), -1) if len(vectors) else np.zeros((0, 1))


def fit_index(vectors: DataFrame, sample: int = SAMPLE_VECTORS, centroids: int = CENTROIDS) -> MultiIndex | None:
    """Centroids of both halves from at most `sample` distinct rows of (id, vector), chosen by a hash of the row."""
    placed = vectors.select("vector", F.xxhash64("id", "vector").alias("place"))
    # Hashes are sorted, not vectors, so only the chosen vectors are moved.
    last = placed.select("place").orderBy("place").limit(sample).agg(F.max("place")).first()[0]
    if last is None:
        return None
    points = _matrix(placed.where(F.col("place") <= last).select("vector").toArrow().column(0).combine_chunks())
    half = points.shape[1] // 2
    return MultiIndex(fit_centroids(points[:, :half], centroids), fit_centroids(points[:, half:], centroids))


def _nearest_in(ids: np.ndarray, points: np.ndarray, others: np.ndarray, theirs: np.ndarray, k: int) -> np.ndarray:
    """(query, id, score) of each query's k nearest rows of a slice, and of more where they are about as near."""
    rough = np.where(ids[:, None] != others, _distances(points, theirs), np.inf)
    # Rounding may swap near ties, so whatever is about as near as the k-th is measured exactly.
    limit = np.partition(rough, k - 1, axis=1)[:, k - 1:k] if len(others) > k else np.inf
    q, o = np.nonzero((rough < np.inf) & (rough <= limit + 1e-9 * (1 + (points ** 2).sum(1))[:, None]))
    return np.rec.fromarrays([ids[q], others[o], np.sqrt(((points[q] - theirs[o]) ** 2).sum(1))], names="q,id,score")


def _first_k(found: list[np.ndarray], k: int) -> np.ndarray:
    """Each query's k nearest; ties go to the smaller id."""
    rows = np.concatenate(found).view(np.recarray)
    rows = rows[np.lexsort((rows.id, rows.score, rows.q))]
    return rows[np.arange(len(rows)) - np.searchsorted(rows.q, rows.q) < k]


def search_block(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """The k nearest vectors of a block for each query, looked for in the cells that it visits.

    `queries` has the columns id, vector and cells (the bits of visited second centroids),
    `vectors` the columns id, vector and second (the cell's second centroid).
    """
    none = pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
    if not queries.num_rows or not vectors.num_rows:
        return none
    ids, others = queries.column("id").to_numpy(), vectors.column("id").to_numpy()
    points, theirs = (_matrix(t.column("vector").combine_chunks()) for t in (queries, vectors))
    bits = np.array([np.frombuffer(b, np.uint8) for b in queries.column("cells").to_pylist()])
    open_to = np.unpackbits(bits, axis=1).astype(bool)
    second = vectors.column("second").to_numpy()
    answers = []
    for start in range(0, len(ids), SLICE_QUERIES):
        asks, best = slice(start, start + SLICE_QUERIES), []
        for cell in np.unique(second):
            visiting = np.flatnonzero(open_to[asks, cell]) + start
            inside = np.flatnonzero(second == cell)
            for at in range(0, len(inside) if len(visiting) else 0, SLICE_VECTORS):
                part = inside[at:at + SLICE_VECTORS]
                best = [_first_k([*best, _nearest_in(ids[visiting], points[visiting], others[part], theirs[part], k)], k)]
        answers += best
    if not answers:
        return none
    found = np.concatenate(answers).view(np.recarray)
    return pa.table({"query_id": found.q, "vec_id": found.id, "score": found.score})


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10, key: str = "vec_id",
                    vector: str = "embedding", share: float = VISITED_SHARE) -> DataFrame:
    """(query_id, rank, vec_id, score): each query row's k nearest other rows by Euclidean distance.

    `is_query` picks the query rows.  Ties go to the smaller id.  Rows with a
    null id or an unusable vector (see `usable_vector`) take no part, repeated
    rows count once, and rows that share an id never find each other.  All vectors must have one length.
    """
    picked = F.coalesce(is_query, F.lit(False)).alias("asks")
    rows = written(vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), picked)
                   .where(F.col("id").isNotNull() & usable_vector(F.col("vector"))).distinct(), "usable-vectors")
    index = fit_index(rows)
    if index is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")

    width = len(index.second)
    cell = F.arrow_udf(lambda v: pa.array(index.cells(_matrix(v)), pa.int32()), "int")("vector")
    sizes, queries = np.zeros(len(index.first) * width, dtype=np.int64), 0
    # One row per cell, and there are as many cells as pairs of centroids.
    for row in rows.groupBy(cell.alias("cell")).agg(F.count("*").alias("n"), F.count_if("asks").alias("asking")).collect():
        sizes[row["cell"]] = row["n"]
        queries += row["asking"]
    total = int(sizes.sum())
    wanted = int(np.ceil(share * total)) + k
    # Blocks are numbered through; those of first centroid i start at first_block[i].
    parts = np.ceil(sizes.reshape(-1, width).sum(1) / min(BLOCK_ROWS, max(1, BLOCK_SHARE * total))).astype(np.int64)
    first_block = np.cumsum(parts) - parts
    groups = max(1, -(-queries // BLOCK_ROWS))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_QUERIES):
                asked = batch.slice(start, SLICE_QUERIES)
                seen = index.visited(_matrix(asked.column(1)), sizes, wanted).reshape(asked.num_rows, -1, width)
                query, first = np.nonzero(seen.any(2))
                copies = parts[first]
                part = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
                query, first = np.repeat(query, copies), np.repeat(first, copies)
                cells = [bits.tobytes() for bits in np.packbits(seen[query, first], axis=1)]
                taken = asked.take(pa.array(query))
                yield pa.RecordBatch.from_arrays([taken.column(0), taken.column(1), pa.array(first_block[first] + part),
                                                  pa.array(cells, pa.binary())], ["id", "vector", "block", "cells"])

    first = F.floor(F.col("cell") / width).cast("int")
    part = F.pmod(F.xxhash64("id"), F.get(F.lit(parts.tolist()), first))
    stored = (rows.select("id", "vector", cell.alias("cell"))
              .select("id", "vector", (F.col("cell") % width).alias("second"), (F.get(F.lit(first_block.tolist()), first) + part).alias("block"),
                      F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group")))
    kind = rows.schema["vector"].dataType.simpleString()
    asking = (rows.where("asks").select("id", "vector").mapInArrow(visit, f"id bigint, vector {kind}, block bigint, cells binary")
              .withColumn("group", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int")))
    found = (asking.groupBy("block", "group").cogroup(stored.groupBy("block", "group"))
             .applyInArrow(lambda q, v: search_block(q, v, k), ANSWERS))
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    pairs = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    return (pairs.withColumn("rank", F.row_number().over(nearest))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
