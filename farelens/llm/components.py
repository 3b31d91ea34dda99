"""Connected components of a graph given as links between keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.sources.workspace import new_run_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` (a, b) as one row for each linked key: node, root, the
    smallest key that it reaches.  Null and self links count for nothing.

    Links lead from the larger key to the smaller.  Every round points each key's
    neighbours at the smallest one, from above and then from below, until all
    links lead straight to a root; the number of rounds grows with the logarithm
    of a component's width.  A round's links are written to the shared workspace,
    which keeps the plan short and survives lost executors.
    """
    spark = links.sparkSession

    def written(found: DataFrame) -> DataFrame:
        path = new_run_dir(spark, "components")
        found.distinct().write.parquet(path)
        return spark.read.parquet(path)

    def all_lead_to_roots(found: DataFrame) -> bool:
        """Whether every key has one link down, or none and only links from above."""
        ends = found.select(F.col("a").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("up")).unionByName(
            found.select(F.col("b").alias("node"), F.lit(0).alias("down"), F.lit(1).alias("up"))
        )
        ways = ends.groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up"))
        return ways.where("down > 0 AND down + up > 1").isEmpty()

    current = written(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    )
    while not all_lead_to_roots(current):
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("root"))
        above = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "root").alias("b"))
        above = above.distinct()
        lowest = above.groupBy("a").agg(F.min("b").alias("root"))
        below = above.join(lowest, "a").where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        current = written(below.unionByName(lowest.select("a", F.col("root").alias("b"))))
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
