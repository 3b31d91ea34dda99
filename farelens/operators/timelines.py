"""Running values along a time axis that no single task has to walk.

A window ordered by time puts a whole key into one task, and without a key the
whole table.  Here time is cut into stretches.  Rows run along their own stretch
only, and the few totals of the stretches, one row each, are run along afterwards
and carried into the next ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def largest_before(df: DataFrame, order: str, value: str, out: str) -> DataFrame:
    """order and ``out`` for each distinct time in ``order``: the largest
    ``value`` among all rows of smaller times, NULL if there are none."""
    times = df.groupBy(order).agg(F.max(value).alias("__largest")).withColumn("__day", F.to_date(order))
    days = times.groupBy("__day").agg(F.max("__largest").alias("__of_day"))
    earlier_days = Window.orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)  # one row a day
    carried = days.select("__day", F.max("__of_day").over(earlier_days).alias("__carried"))
    earlier = Window.partitionBy("__day").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    joined = times.withColumn("__earlier", F.max("__largest").over(earlier)).join(carried, "__day")
    return joined.select(order, F.greatest("__earlier", "__carried").alias(out))


def next_at_or_after(df: DataFrame, key: str, ts: str, marks: DataFrame, mark: str, out: str) -> DataFrame:
    """``df`` with the earliest ``mark`` of the same ``key`` in ``marks`` that
    is not before ``ts``, NULL if there is none.

    Rows and marks of a key and day meet in one task; a day without a later mark
    takes the first one of the days after it.
    """
    rows = df.select(F.struct("*").alias("__row"), F.col(key).alias("__key"), F.col(ts).alias("__at"), F.lit(None).cast("timestamp_ntz").alias("__mark"))
    others = marks.select(
        F.lit(None).cast(rows.schema["__row"].dataType).alias("__row"), F.col(key).alias("__key"), F.col(mark).alias("__at"), F.col(mark).alias("__mark")
    ).distinct()
    both = rows.unionByName(others).withColumn("__day", F.to_date("__at"))
    # later times come first, and equal times are peers
    not_before = Window.partitionBy("__key", "__day").orderBy(F.desc("__at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    later_days = Window.partitionBy("__key").orderBy(F.desc("__day")).rowsBetween(Window.unboundedPreceding, -1)  # one row a day
    days = both.groupBy("__key", "__day").agg(F.min("__mark").alias("__first"))
    carried = days.select(F.col("__key").alias("__k"), F.col("__day").alias("__d"), F.min("__first").over(later_days).alias("__later"))
    found = both.withColumn("__next", F.min("__mark").over(not_before)).where(F.col("__row").isNotNull())
    same = found["__key"].eqNullSafe(carried["__k"]) & found["__day"].eqNullSafe(carried["__d"])
    return found.join(carried, same, "left").select("__row.*", F.coalesce("__next", "__later").alias(out))


def total_before(df: DataFrame, order: str, value: str, out: str) -> DataFrame:
    """``df``, one row for each time in ``order``, with the sum of ``value`` over
    all smaller times; NULL comes first."""
    placed = df.withColumn("__day", F.to_date(order))
    days = placed.groupBy(F.col("__day").alias("__of")).agg(F.sum(value).alias("__sum"))
    earlier_days = Window.orderBy("__of").rowsBetween(Window.unboundedPreceding, -1)  # one row a day
    carried = days.select("__of", F.coalesce(F.sum("__sum").over(earlier_days), F.lit(0)).alias("__carried"))
    earlier = Window.partitionBy("__day").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    running = placed.withColumn("__earlier", F.coalesce(F.sum(value).over(earlier), F.lit(0)))
    joined = running.join(carried, running["__day"].eqNullSafe(carried["__of"]))
    return joined.select(*df.columns, (F.col("__earlier") + F.col("__carried")).alias(out))
