"""Maxima that keep ties, and top-k cuts.

Rows at a maximum are found in two distributed steps instead of a window
over whole rows: the maxima are aggregated first (partial aggregation on
every task, so a hot group costs one row per task in the shuffle) and then
joined back as a broadcast, so the filter runs where the rows already are.
A window over whole rows would sort every row and send a hot group's rows to
one task.

Top-k cuts (``top_k_per_group``) run on aggregated tables, whose size is the
number of groups, not the number of trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelens.operators import lookups
from farelens.operators.lookups import fits_broadcast, hinted
from farelens.sources.workspace import workspace_root


def rows_at_max(df: DataFrame, value: str) -> DataFrame:
    """Every row whose ``value`` equals the largest ``value``; ties and
    repeated rows all come back, empty input gives no rows.

    The maximum is a scalar subquery (one partial-aggregation pass), and the
    rows are kept by a plain filter that runs in every task.  NaN is the
    largest double and equals itself, as Spark compares doubles.
    """
    top = df.select(F.max(value)).scalar()
    return df.filter(F.col(value) == top)


def group_max(df: DataFrame, keys: list[str], value: str, out: str) -> DataFrame:
    """Largest ``value`` per group, NULLs skipped; NaN counts as largest."""
    return df.groupBy(*keys).agg(F.max(value).alias(out))


def _join_on_keys(df: DataFrame, small: DataFrame, keys: list[str], prefix: str) -> tuple[DataFrame, list[str]]:
    renamed = small.select(*[F.col(k).alias(prefix + k) for k in keys], *[c for c in small.columns if c not in keys])
    cond = [df[k].eqNullSafe(renamed[prefix + k]) for k in keys]
    return renamed, cond


def rows_at_group_max(
    df: DataFrame,
    keys: list[str],
    value: str,
    max_groups: int | None = None,
) -> DataFrame:
    """Every row whose ``value`` equals the largest ``value`` of its group.

    Ties and repeated rows all come back; a group whose values are all NULL
    gives no rows.  ``max_groups`` is a bound on the number of groups known
    from the caller's logic (months in a period, say): the maxima are then
    broadcast without another pass.  Without it the maxima are written to
    the checkpoint folder and counted first, and broadcast only when small.
    """
    maxima, small = _bounded_aggregate(
        group_max(df.filter(F.col(value).isNotNull()), keys, value, "__group_max"), max_groups
    )
    renamed, cond = _join_on_keys(df, maxima, keys, "__k_")
    side = hinted(renamed, small)
    cond.append(df[value] == side["__group_max"])
    return df.join(side, cond, "left_semi")


def with_group_max(
    df: DataFrame,
    keys: list[str],
    value: str,
    out: str,
    max_groups: int | None = None,
) -> DataFrame:
    """Every row with its group's largest ``value`` attached as ``out``."""
    maxima, small = _bounded_aggregate(group_max(df, keys, value, out), max_groups)
    renamed, cond = _join_on_keys(df, maxima, keys, "__k_")
    side = hinted(renamed, small)
    joined = df.join(side, cond, "left")
    return joined.select(*df.columns, F.col(out))


def _bounded_aggregate(agg: DataFrame, max_groups: int | None) -> tuple[DataFrame, bool]:
    """The aggregate and whether it may be broadcast.

    With a bound from the caller's logic the aggregate stays lazy.  Without
    one it is made durable with ``checkpoint`` (written to the shared
    checkpoint folder, so the later join neither recomputes it nor depends
    on executors that may be lost) and its size is checked.
    """
    if max_groups is not None:
        return agg, max_groups <= lookups.LOOKUP_BROADCAST_ROWS
    workspace_root(agg.sparkSession)  # names the checkpoint folder if the session has none yet
    durable = agg.checkpoint(eager=True)
    return durable, fits_broadcast(durable)


def top_k_per_group(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    k: int,
    position: str | None = None,
) -> DataFrame:
    """At most ``k`` rows per group, in ``order``; exactly ``k`` when the
    group has that many (ties are cut by the later terms of ``order``).

    Meant for aggregated tables.  ``k`` stays a literal so that Catalyst can
    put a group limit before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    col = position or "__position"
    ranked = df.withColumn(col, F.row_number().over(w)).filter(F.col(col) <= k)
    return ranked if position else ranked.drop(col)


def top_n(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order``: each task keeps its own top ``n``
    and one final merge picks the winners."""
    return df.orderBy(*order).limit(n)
