"""Exact search for the largest inner products.

Vectors become whole numbers of a fixed unit, so scores are exact and do not
depend on the order of additions.  Candidates are visited by descending length.
An inner product is at most the product of both lengths, so a query stops at the
first block of candidates that are too short for it.  Within a block, a rotation
puts most of the length into the first coordinates: their partial sum and the
lengths of what remains bound each score, and only candidates whose bound reaches
the query's k-th best score are computed in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.sources.workspace import new_run_dir

#: Vectors that the rotation is fitted on, at most; it affects speed only.
ROTATION_VECTORS = 10_000
#: The longest vectors, which give each query its first k-th best score.
HEAD_VECTORS = 4096
#: Components of the candidates and of the queries that one task holds.
BLOCK_COMPONENTS = 1 << 22
QUERY_COMPONENTS = 1 << 20
#: Candidates and queries that are compared in one step.
STEP_VECTORS = 4096
STEP_QUERIES = 256
#: Products of at most this size are exact in double precision.
EXACT = 2.0**53
#: Share of the product of lengths that rounding may add to a bound, at most.
SLACK = 1e-6

PAIRS = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Integer vectors of one length as rows."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty((0, 0), np.int64)
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))


class Candidates:
    """Vectors by descending length, with their rotated first coordinates."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, rotation: np.ndarray):
        lengths = _lengths(vectors)
        order = np.argsort(-lengths, kind="stable")
        self.ids, self.vectors, self.lengths = ids[order], vectors[order], lengths[order]
        self.rotation = rotation
        self.first, self.rest = self.split(self.vectors)

    def split(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rotated first coordinates, and the length of the others."""
        first = vectors.astype(np.float64) @ self.rotation
        return first, np.sqrt(np.maximum((vectors.astype(np.float64) ** 2).sum(axis=1) - (first**2).sum(axis=1), 0))

    def search(self, ids: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
        """Query number, candidate id and score of the k best candidates of
        each query that score ``least`` or more; ties go to smaller ids."""
        least, lengths = least.copy(), _lengths(queries)
        first, rest = self.split(queries)
        found = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64))
        for at in range(0, len(self.ids), STEP_VECTORS):
            part = slice(at, at + STEP_VECTORS)
            reach = lengths * self.lengths[at]
            open_queries = np.flatnonzero(reach * (1 + SLACK) >= least)
            if not len(open_queries):
                break
            bounds = first[open_queries] @ self.first[part].T + np.outer(rest[open_queries], self.rest[part])
            bounds += SLACK * reach[open_queries, None]
            near = (bounds >= least[open_queries, None]) & (ids[open_queries, None] != self.ids[part])
            rows, columns = np.nonzero(near)
            if not len(rows):
                continue
            scores = self._products(queries, open_queries, part, rows, columns)
            rows = open_queries[rows]
            kept = scores >= least[rows]
            found = _best(*(np.concatenate(pair) for pair in zip(found, (rows[kept], self.ids[part][columns[kept]], scores[kept]), strict=True)), k)
            full = np.flatnonzero(np.bincount(found[0], minlength=len(ids)) == k)
            last = np.searchsorted(found[0], full, side="right") - 1
            least[full] = np.maximum(least[full], found[2][last])
        return found

    def _products(self, queries: np.ndarray, some: np.ndarray, part: slice, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Exact inner products of the given pairs."""
        vectors = self.vectors[part]
        if _lengths(queries[some]).max() * self.lengths[part.start] >= EXACT:
            return np.array([int(q @ v) for q, v in zip(queries[some[rows]], vectors[columns], strict=True)], np.int64)
        if 8 * len(rows) < len(some) * len(vectors):
            return np.einsum("ij,ij->i", queries[some[rows]], vectors[columns])
        return (queries[some].astype(np.float64) @ vectors.T.astype(np.float64))[rows, columns].astype(np.int64)


def _best(rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k first pairs of each row by descending score, then id."""
    order = np.lexsort((ids, -scores, rows))
    rows, ids, scores = rows[order], ids[order], scores[order]
    kept = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    return rows[kept], ids[kept], scores[kept]


def _is_usable(vector: Column) -> Column:
    """Whether a vector has components, all of them finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (F.size(vector) > 0) & finite


def largest_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` rows of ``vectors`` (vec_id, embedding) with the largest inner
    product for each row that ``is_query`` holds for: query_id, rank (from 1),
    vec_id, score.

    Every component x counts as the integer ``floor(scale * x)``, and scores are
    exact as long as they fit a 64-bit integer.  A query's own id is no
    candidate; ties go to the smaller vec_id.  Rows with a null id, and vectors
    that are null, empty, of another length than most, or with a null or
    non-finite component, take no part; repeated rows count once.

    Of equal vectors only those with the k + 1 smallest ids can be in an answer,
    so copies cost nothing as candidates.
    """
    spark = vectors.sparkSession

    def stored(rows: DataFrame, step: str) -> DataFrame:
        path = new_run_dir(spark, f"exact_search/{step}")
        rows.write.parquet(path)
        return spark.read.parquet(path)

    result = "query_id long, rank int, vec_id long, score long"
    number = F.col("embedding").cast("array<double>")
    known = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), number.alias("embedding"), is_query.alias("asks"))
    known = known.where(F.col("vec_id").isNotNull() & _is_usable(F.col("embedding")))
    dimensions = known.select(F.mode(F.size("embedding"))).first()[0]
    if dimensions is None:
        return spark.createDataFrame([], result)
    units = F.transform("embedding", lambda x: F.floor(x * scale).cast("long"))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    rows = stored(
        known.where(F.size("embedding") == dimensions).select("vec_id", units.alias("vector"), "asks").distinct()
        .withColumn("length", length),
        "vectors",
    )
    copies = Window.partitionBy("vector").orderBy("vec_id")
    needed = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    blocks = rows.count() * dimensions // BLOCK_COMPONENTS + 1
    entries = stored(
        needed.repartitionByRange(blocks, F.desc("length"), "vec_id")
        .select("vec_id", "vector", "length", F.spark_partition_id().cast("long").alias("block")),
        "entries",
    )

    sample = _matrix(entries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(ROTATION_VECTORS).select("vector").toArrow()[0]).astype(np.float64)
    axes = np.linalg.svd(sample.T @ sample)[0]  # the sample's right singular vectors, longest first
    rotation = np.ascontiguousarray(axes[:, : (dimensions + 1) // 2])
    head = entries.orderBy(F.desc("length"), "vec_id").limit(HEAD_VECTORS).select("vec_id", "vector").toArrow()
    # HEAD_VECTORS rows at most, and one number for each block
    longest = spark.sparkContext.broadcast((head[0].to_numpy(), _matrix(head[1]), rotation))
    tops = spark.sparkContext.broadcast(np.array([r[1] for r in sorted(entries.groupBy("block").agg(F.max("length")).collect())]))
    parts = rows.where("asks").count() * dimensions // QUERY_COMPONENTS + 1

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query with a score that k candidates reach, and the last block
        whose longest vector can reach it too."""
        candidates = Candidates(*longest.value)
        for batch in batches:
            for at in range(0, batch.num_rows, STEP_QUERIES):
                some = batch.slice(at, STEP_QUERIES)
                ids, queries = some.column(0).to_numpy(), _matrix(some.column(1))
                least = np.full(len(ids), np.iinfo(np.int64).min)
                asked, _, scores = candidates.search(ids, queries, least, k)
                full = np.flatnonzero(np.bincount(asked, minlength=len(ids)) == k)
                least[full] = scores[np.searchsorted(asked, full, side="right") - 1]
                within_reach = np.outer(_lengths(queries), tops.value) * (1 + SLACK) >= least[:, None]
                last = np.maximum(within_reach.sum(axis=1), 1) - 1
                yield pa.RecordBatch.from_arrays([*some.columns, pa.array(least), pa.array(last, pa.int64())], names=["vec_id", "vector", "least", "last"])

    asked = (
        rows.where("asks").select("vec_id", "vector")
        .mapInArrow(ask, "vec_id long, vector array<long>, least long, last long")
        .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), "last")))
        .withColumn("part", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(parts)))
    )
    every_part = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))
    held = entries.select("vec_id", "vector", "block", every_part.alias("part"))

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        if not asked.num_rows or not held.num_rows:
            return PAIRS.empty_table()
        candidates = Candidates(held["vec_id"].to_numpy(), _matrix(held["vector"]), rotation)
        out = []
        for at in range(0, asked.num_rows, STEP_QUERIES):
            some = asked.slice(at, STEP_QUERIES)
            ids = some["vec_id"].to_numpy()
            numbers, found, scores = candidates.search(ids, _matrix(some["vector"]), some["least"].to_numpy(), k)
            out.append(pa.table([ids[numbers], found, scores], schema=PAIRS))
        return pa.concat_tables(out)

    by = ["block", "part"]
    pairs = asked.groupBy(*by).cogroup(held.groupBy(*by)).applyInArrow(search, "query_id long, vec_id long, score long")
    in_order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 largest inner products of every embedding whose id is divisible by
    50 with the others, in units of 1/256: query_id, rank, vec_id, score."""
    return largest_products(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
