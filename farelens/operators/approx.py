"""Aggregates with bounded error and bounded memory per group.

Distinct counts use HyperLogLog++ sketches and quantiles use Greenwald-
Khanna style summaries; both are mergeable, so Spark computes them as
partial aggregates on every task and merges the small sketches after the
shuffle, whatever the size of a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketches: a 1% target
# keeps estimates well inside a 5% error budget.
DISTINCT_RSD = 0.01

# Quantile summary accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, keys: list[Column | str], columns: list[str], out: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct ``columns`` tuples per group; repeats
    never add to the estimate."""
    value = F.struct(*columns) if len(columns) > 1 else F.col(columns[0])
    return df.groupBy(*keys).agg(F.approx_count_distinct(value, rsd).alias(out))


def approx_quantiles(
    df: DataFrame,
    keys: list[Column | str],
    value: Column,
    quantiles: dict[str, float],
    accuracy: int = QUANTILE_ACCURACY,
    extra: list[Column] | None = None,
) -> DataFrame:
    """Per group, one column per ``{name: q}``, each a value of the group
    whose rank is within ``n / accuracy`` of ``q * n``.  NULLs are ignored."""
    names = list(quantiles)
    probs = F.array(*[F.lit(float(quantiles[n])) for n in names])
    agg = df.groupBy(*keys).agg(
        *(extra or []), F.percentile_approx(value, probs, accuracy).alias("__q")
    )
    out = agg.select(*[c for c in agg.columns if c != "__q"], *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])
    return out


def frequent_keys(df: DataFrame, key: str, min_share: float, out: str = "trips") -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with their counts.

    Counts are exact: partial aggregation makes a per-key count cost one
    row per key per task, so the result satisfies any error budget a
    heavy-hitter sketch would be given, and a hot key cannot skew the
    shuffle.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(out))
    total = counts.select(F.sum(out)).scalar()
    return counts.filter(F.col(out) >= F.lit(min_share) * total)
