"""Approximate summaries of the clean trips.

Sketch-based aggregates give answers within stated error bounds with a fixed
amount of memory per group, so they hold up on groups of any size.  The
results are not exact, so these jobs have no SQL counterpart; the tests
check them against exact answers within the bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.functions.measures import tip_to_fare_pct
from farelens.operators.approx import approx_distinct, approx_quantiles, frequent_keys
from farelens.operators.windows import tumbling_window
from farelens.plans.common import clean
from farelens.schema import DROPOFF


def approx_distinct_routes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per drop-off month, the estimated number of distinct (pick-up id,
    drop-off id) pairs among clean trips."""
    trips = clean(spark, data_dir)
    keys = [F.year(DROPOFF).alias("dropoff_year"), F.month(DROPOFF).alias("dropoff_month")]
    return approx_distinct(trips, keys, ["PULocationID", "DOLocationID"], "routes")


def approx_median_distance_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 15-day window: exact clean-trip count and approximate median
    distance."""
    narrow = tumbling_window(clean(spark, data_dir).select(DROPOFF, "trip_distance"), DROPOFF)
    return approx_quantiles(
        narrow,
        ["window_start", "window_end"],
        F.col("trip_distance"),
        {"p50_trip_distance": 0.5},
        extra=[F.count(F.lit(1)).alias("trips")],
    ).orderBy("window_start")


def approx_tip_pct_quantiles_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per drop-off weekday, approximate median and 90th percentile of the
    per-trip tip-to-fare percentage; zero fares give no value."""
    pct = clean(spark, data_dir).select(
        F.dayofweek(DROPOFF).alias("dropoff_day"), tip_to_fare_pct().alias("pct")
    ).filter(F.col("pct").isNotNull())
    return approx_quantiles(
        pct, ["dropoff_day"], F.col("pct"), {"p50_tip_to_fare_pct": 0.5, "p90_tip_to_fare_pct": 0.9}
    )


def approx_top_pickup_zones(spark: SparkSession, data_dir: str, min_share: float = 0.02) -> DataFrame:
    """Pick-up ids holding at least ``min_share`` of clean trips, with their
    trip counts."""
    return frequent_keys(clean(spark, data_dir), "PULocationID", min_share)
