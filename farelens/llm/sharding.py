"""Uniform random shuffle of a table into shards of exact sizes.

Rows lie in blocks, one for each partition of the input.  A random matrix says
how many rows of each block go to each shard: it is drawn from the law that a
uniform shuffle of all rows would give (multivariate hypergeometric), so its
columns add up to the exact shard sizes.  Each block then permutes its own
rows and deals them out by its line of the matrix, and each shard permutes
what it receives.  No task ever holds more than a block or a part of a shard.
"""

from __future__ import annotations

from math import exp, lgamma
from random import Random

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.sources.workspace import new_run_dir

#: The matrix has at most this many lines; more partitions share them.
MAX_BLOCKS = 1 << 16

#: Rows that one task permutes within a shard.
ROWS_PER_BUCKET = 100_000


def draw_count(random: Random, taken: int, others: int, chosen: int) -> int:
    """How many of ``taken`` rows are among ``chosen`` rows that are drawn
    without replacement from ``taken + others``.

    Starts at the likeliest count and steps outwards to both sides until the
    probabilities passed exceed a random number.
    """
    low, high = max(0, chosen - others), min(chosen, taken)
    if low == high:
        return low
    mode = min(high, max(low, (chosen + 1) * (taken + 1) // (taken + others + 2)))

    def log_ways(n: int, k: int) -> float:
        return lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1)

    p = exp(log_ways(taken, mode) + log_ways(others, chosen - mode) - log_ways(taken + others, chosen))
    left = random.random() - p
    below = above = mode
    p_below = p_above = p
    while left > 0 and (below > low or above < high):
        if above < high:
            p_above *= (taken - above) * (chosen - above) / ((above + 1) * (others - chosen + above + 1))
            above += 1
            left -= p_above
            if left <= 0:
                return above
        if below > low:
            p_below *= below * (others - chosen + below) / ((taken - below + 1) * (chosen - below + 1))
            below -= 1
            left -= p_below
            if left <= 0:
                return below
    return mode


def communication_matrix(block_rows: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows that each block sends to each shard; shard sizes differ by one at most."""
    random = Random(seed)
    total = sum(block_rows)
    open_places = [total // shards + (s < total % shards) for s in range(shards)]
    matrix, rest = [], total
    for rows in block_rows:
        line, unplaced, elsewhere = [], rows, rest
        for s in range(shards):
            elsewhere -= open_places[s]
            count = draw_count(random, open_places[s], elsewhere, unplaced)
            line.append(count)
            unplaced -= count
        open_places = [p - c for p, c in zip(open_places, line, strict=True)]
        rest -= rows
        matrix.append(line)
    return matrix


def random_keys(seed: int) -> tuple[Column, Column]:
    """Two independent random columns.

    Spark adds a partition's number to the seed it is given, so the two seeds are
    drawn from all 62-bit numbers: close ones would repeat each other's keys in
    neighbouring partitions.
    """
    random = Random(seed)
    return F.rand(random.getrandbits(62)), F.rand(random.getrandbits(62))


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Every row of ``rows`` with its ``shard`` (int, from 0) and its ``slot``
    there (long, without gaps from 0); columns of those names are replaced.

    Shard sizes differ by one at most, and every arrangement of the rows is
    equally likely.  Values do not matter: nulls, ties and repeated rows are
    dealt out like any other rows.  The rows are first written to the shared
    workspace together with their random keys, so a task that runs again
    after a lost executor finds the same keys.
    """
    spark = rows.sparkSession
    kept = rows.drop("shard", "slot")
    fixed = new_run_dir(spark, "shards")
    first_key, second_key = random_keys(seed)
    kept.select(
        F.struct(*[F.col(f"`{c}`") for c in kept.columns]).alias("row"),
        (F.spark_partition_id() % MAX_BLOCKS).alias("block"),
        first_key.alias("first_key"),
        second_key.alias("second_key"),
    ).write.parquet(fixed)
    table = spark.read.parquet(fixed)

    blocks = sorted((r["block"], r["count"]) for r in table.groupBy("block").count().collect())
    matrix = communication_matrix([n for _, n in blocks], shards, seed)
    lines = []
    for (block, _), line in zip(blocks, matrix, strict=True):
        ends, at = [], 0
        for count in line:
            at += count
            ends.append(at)
        lines.append((block, ends))
    deal = spark.createDataFrame(lines, "block int, shard_ends array<long>")
    buckets = sum(n for _, n in blocks) // (shards * ROWS_PER_BUCKET) + 1

    in_block = Window.partitionBy("block").orderBy("first_key", "second_key")
    dealt = (
        table.withColumn("position", F.row_number().over(in_block))
        .join(F.broadcast(deal), "block")  # MAX_BLOCKS lines at most
        .withColumn("shard", F.size(F.filter("shard_ends", lambda end: end < F.col("position"))))
        .withColumn("bucket", F.floor(F.col("second_key") * buckets))
        .select("row", "shard", "bucket", "first_key", "second_key")
    )
    # the second keys of a shard's rows are uniform, so buckets of them in
    # order, each sorted on its own, make one permutation of the shard
    sizes = dealt.groupBy("shard", "bucket").count()
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    in_bucket = Window.partitionBy("shard", "bucket").orderBy("second_key", "first_key")
    return (
        dealt.withColumn("place", F.row_number().over(in_bucket))
        .join(starts, ["shard", "bucket"])
        .select("row.*", F.col("shard").cast("int").alias("shard"), (F.col("start") + F.col("place") - 1).alias("slot"))
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 8, seed: int = 0) -> DataFrame:
    """The shard and slot of every document: doc_id, size (UTF-8 bytes and an
    end mark), text_crc32, law (``rows``: sizes in rows differ by one at
    most), shard, slot and grown_shard (null: this law moves rows when a
    shard is added)."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    )
    return shuffle_into_shards(docs, shards, seed).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
