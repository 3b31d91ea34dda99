"""Approximate nearest neighbours with an inverted multi-index.

Both halves of the vectors have a codebook of their own, so two small
codebooks make a fine grid of cells.  A query walks the cells in the order of
their summed closeness, with a heap, until it has met enough entries; those
are scored exactly.  How many are enough is measured: a sample of queries is
answered by brute force, and the walk is made long enough to find the wanted
share of the true neighbours.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.sources.workspace import new_run_dir

#: Distinct vectors that the codebooks are learned from, at most.
TRAINING_VECTORS = 20_000
#: Entries for each cell on average; the codebooks grow up to so many centroids.
CELL_ENTRIES = 50
MOST_CENTROIDS = 256
#: Queries answered by brute force to set the length of the walk.
TRIAL_QUERIES = 200
#: Entries and queries that one task scores against each other.
BLOCK_ENTRIES = 8192
BLOCK_QUERIES = 8192


def as_matrix(vectors: pa.Array | pd.Series) -> np.ndarray:
    """Vectors of one length, as rows in double precision."""
    if isinstance(vectors, pd.Series):
        return np.stack(vectors.to_numpy()).astype(np.float64)
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def learn_codebook(points: np.ndarray, size: int, rounds: int = 10) -> np.ndarray:
    """Centroids by k-means; a centroid without points stays where it is."""
    random = np.random.default_rng(5)
    centroids = points[random.choice(len(points), min(size, len(points)), replace=False)].copy()
    for _ in range(rounds):
        nearest = closest(points, centroids)
        counts = np.bincount(nearest, minlength=len(centroids))
        sums = np.stack([np.bincount(nearest, points[:, d], len(centroids)) for d in range(points.shape[1])], axis=1)
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centroids


def closest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids**2).sum(axis=1) - 2 * points @ centroids.T).argmin(axis=1)


@dataclass
class Index:
    """Codebooks of both halves and the number of entries in each cell; cell
    ``i * len(second) + j`` belongs to the centroids i and j."""

    first: np.ndarray
    second: np.ndarray
    entries: np.ndarray

    def halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return vectors[:, : self.first.shape[1]], vectors[:, self.first.shape[1] :]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        a, b = self.halves(vectors)
        return closest(a, self.first) * len(self.second) + closest(b, self.second)

    def walk(self, query: np.ndarray) -> Iterator[int]:
        """All cells, those with the largest summed inner products first.

        Centroids of each half are sorted once.  A pair enters the heap when
        the pairs before it in its row and its column have left it.
        """
        a, b = (half[0] for half in self.halves(query[None]))
        near, close = -(self.first @ a), -(self.second @ b)
        rows, columns = np.argsort(near, kind="stable"), np.argsort(close, kind="stable")
        near, close = near[rows].tolist(), close[columns].tolist()
        rows, columns = rows.tolist(), columns.tolist()
        heap = [(near[0] + close[0], 0, 0)]
        taken = [0] * len(rows)  # pairs of each row that have left the heap
        while heap:
            _, i, j = heapq.heappop(heap)
            yield rows[i] * len(columns) + columns[j]
            taken[i] = j + 1
            if i + 1 < len(rows) and taken[i + 1] == j:
                heapq.heappush(heap, (near[i + 1] + close[j], i + 1, j))
            if j + 1 < len(columns) and (i == 0 or taken[i - 1] > j + 1):
                heapq.heappush(heap, (near[i] + close[j + 1], i, j + 1))

    def visit(self, query: np.ndarray, wanted: int) -> list[int]:
        """The cells that a walk passes until it has met ``wanted`` entries."""
        cells, met = [], 0
        for cell in self.walk(query):
            if self.entries[cell]:
                cells.append(cell)
                met += self.entries[cell]
                if met >= wanted:
                    break
        return cells


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, and one that is not zero."""

    def broken(x: Column) -> Column:
        return x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))

    return F.coalesce(~F.exists(vector, broken) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Columns of the k largest scores of each row, and of all that tie with
    the smallest of them, as a mask."""
    if scores.shape[1] <= k:
        return scores > -np.inf
    least = np.partition(scores, -k, axis=1)[:, -k]
    return (scores >= least[:, None]) & (scores > -np.inf)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, recall: float = 0.95) -> DataFrame:
    """The ``k`` rows of ``vectors`` (vec_id, embedding) with the largest
    inner product for each row that ``is_query`` holds for: query_id, rank
    (from 1), vec_id, score.

    A query's own id is no candidate; ties go to the smaller vec_id.  Rows
    with a null id, and vectors that are null, zero, of another length than
    most, or with a null or non-finite component, take no part; repeated rows
    count once.  Candidates come from the index, which finds about ``recall``
    of the true neighbours, and are scored in double precision.

    Equal vectors are one entry with its k + 1 smallest ids, which are all
    that an answer can hold, so copies cost nothing.
    """
    spark = vectors.sparkSession
    context = spark.sparkContext

    def stored(rows: DataFrame, step: str) -> DataFrame:
        path = new_run_dir(spark, f"neighbours/{step}")
        rows.write.parquet(path)
        return spark.read.parquet(path)

    good = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", is_query.alias("asks")).where(
        F.col("vec_id").isNotNull() & usable(F.col("embedding"))
    )
    length = good.select(F.mode(F.size("embedding"))).first()[0]
    good = stored(good.where(F.size("embedding") == (length or 0)).distinct(), "vectors")
    smallest = Window.partitionBy("embedding").orderBy("vec_id")
    entries = stored(
        good.withColumn("place", F.row_number().over(smallest)).where(F.col("place") <= k + 1)
        .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")),
        "entries",
    )
    queries = good.where("asks").select("embedding").distinct()
    total = entries.count()
    result = "query_id long, rank int, vec_id long, score double"
    if not total:
        return spark.createDataFrame([], result)

    sample = as_matrix(entries.select("embedding").orderBy(F.xxhash64("embedding"), "embedding").limit(TRAINING_VECTORS).toArrow()[0])
    size = int(min(MOST_CENTROIDS, max(2, np.sqrt(total / CELL_ENTRIES))))
    half = (length + 1) // 2
    index = Index(learn_codebook(sample[:, :half], size), learn_codebook(sample[:, half:], size), np.empty(0))
    codebooks = context.broadcast(index)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = codebooks.value.cells(as_matrix(batch.column(0))) if batch.num_rows else np.empty(0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.int64())], names=["embedding", "ids", "cell"])

    kind = dict(entries.dtypes)["embedding"]
    placed = stored(entries.mapInArrow(place, f"embedding {kind}, ids array<long>, cell long"), "cells")
    index.entries = np.zeros(len(index.first) * len(index.second), np.int64)
    for cell, count in placed.groupBy("cell").count().collect():  # MOST_CENTROIDS squared rows at most
        index.entries[cell] = count
    walks = context.broadcast((index, _walk_length(placed, queries, index, k, recall)))

    # rows of the grid with few entries share a block; large ones have several
    per_row = index.entries.reshape(len(index.first), -1).sum(axis=1)
    blocks, at, room = [], -1, 0
    for count in per_row.tolist():
        parts = max(1, -(-count // BLOCK_ENTRIES))
        if parts > 1 or count > room:
            at, room = at + 1, BLOCK_ENTRIES
        blocks.append((at, parts))
        at, room = at + parts - 1, 0 if parts > 1 else room - count
    row_blocks = context.broadcast(blocks)
    width = len(index.second)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, wanted = walks.value
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                asked = batch.column(0)[start : start + 256]
                rows, to, cells = [], [], []
                for i, query in enumerate(as_matrix(asked)):
                    targets: dict[int, list[int]] = {}
                    for cell in index.visit(query, wanted):
                        first, parts = row_blocks.value[cell // width]
                        for block in range(first, first + parts):
                            targets.setdefault(block, []).append(cell)
                    rows += [i] * len(targets)
                    to += targets.keys()
                    cells += targets.values()
                yield pa.RecordBatch.from_arrays(
                    [asked.take(pa.array(rows, pa.int64())), pa.array(to, pa.int64()), pa.array(cells, pa.list_(pa.int64()))],
                    names=["embedding", "block", "cells"],
                )

    query_parts = queries.count() // BLOCK_QUERIES + 1
    sent = queries.mapInArrow(send, f"embedding {kind}, block long, cells array<long>").select(
        "embedding", "block", "cells", F.pmod(F.xxhash64("embedding"), F.lit(query_parts)).alias("part")
    )
    first_block = F.array(*[F.lit(b) for b, _ in blocks])[(F.col("cell") / width).cast("int")]
    parts = F.array(*[F.lit(p) for _, p in blocks])[(F.col("cell") / width).cast("int")]
    held = placed.select(
        "embedding", "ids", "cell",
        (first_block + F.pmod(F.xxhash64("embedding"), parts)).cast("long").alias("block"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_parts - 1).cast("long"))).alias("part"),
    )

    def score(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        out = {"embedding": [], "score": [], "ids": []}
        if len(asked) and len(held):
            entries, cells = as_matrix(held["embedding"]), held["cell"].to_numpy()
            known, column = np.unique(cells, return_inverse=True)
            ids = held["ids"].to_numpy()
            for at in range(0, len(asked), 256):
                some = asked.iloc[at : at + 256]
                visited = np.zeros((len(some), len(known)), bool)
                for i, walked in enumerate(some["cells"]):
                    visited[i, np.searchsorted(known, np.intersect1d(walked, known))] = True
                scores = np.where(visited[:, column], as_matrix(some["embedding"]) @ entries.T, -np.inf)
                rows, found = np.nonzero(_best(scores, k + 1))
                out["embedding"] += some["embedding"].iloc[rows].tolist()
                out["score"] += scores[rows, found].tolist()
                out["ids"] += ids[found].tolist()
        return pd.DataFrame(out)

    by = ["block", "part"]
    scored = sent.groupBy(*by).cogroup(held.groupBy(*by)).applyInPandas(score, f"embedding {kind}, score double, ids array<long>")
    in_order = Window.partitionBy("embedding").orderBy(F.desc("score"), "vec_id")
    best = (
        scored.select("embedding", "score", F.explode("ids").alias("vec_id"))
        .withColumn("place", F.row_number().over(in_order)).where(F.col("place") <= k + 1)
        .groupBy("embedding").agg(F.sort_array(F.collect_list(F.struct("place", "vec_id", "score"))).alias("found"))
    )
    others = F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return (
        good.where("asks").select(F.col("vec_id").alias("query_id"), "embedding").join(best, "embedding")
        .select("query_id", F.posexplode(others).alias("place", "one"))
        .select("query_id", (F.col("place") + 1).alias("rank"), "one.vec_id", "one.score")
    )


def _walk_length(placed: DataFrame, queries: DataFrame, index: Index, k: int, recall: float) -> int:
    """Entries that a walk must meet for ``recall`` of the true neighbours,
    measured on some queries that brute force answers over all entries."""
    trial = queries.orderBy(F.xxhash64("embedding", F.lit(1)), "embedding").limit(TRIAL_QUERIES).toArrow()[0]
    if not len(trial):
        return 0
    shared = placed.sparkSession.sparkContext.broadcast(as_matrix(trial))

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ENTRIES):
                part = batch.slice(at, BLOCK_ENTRIES)
                scores = shared.value @ as_matrix(part.column(0)).T
                rows, found = np.nonzero(_best(scores, k + 1))
                cells = part.column(1).take(pa.array(found))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows, pa.int64()), pa.array(scores[rows, found]), cells], names=["query", "score", "cell"]
                )

    best = Window.partitionBy("query").orderBy(F.desc("score"), "cell")
    answers = placed.select("embedding", "cell").mapInArrow(answer, "query long, score double, cell long")
    found = answers.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1).collect()
    cells: dict[int, list[int]] = {}
    for row in found:
        cells.setdefault(row["query"], []).append(row["cell"])
    needed = []
    for i, query in enumerate(shared.value):
        walked = np.fromiter(index.walk(query), np.int64)
        met = np.empty(len(walked), np.int64)
        met[walked] = np.cumsum(index.entries[walked])
        needed += met[cells[i]].tolist()
    return max(int(np.quantile(needed, recall, method="higher")), 2 * (k + 1))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings for every embedding whose id is divisible by
    20, by inner product: query_id, rank, vec_id, score."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, F.col("vec_id") % 20 == 0)
