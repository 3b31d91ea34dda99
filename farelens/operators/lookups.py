"""Joins of trips to the zone lookup.

A trip id's zone *name* is the ``Zone`` of the lookup row whose
``LocationID``, read as an integer, equals it; no row or a NULL ``Zone``
means no name.  Names compare exactly, so two ids sharing a name are the
same zone, and 'Battery Park' is not 'Battery Park City'.

The lookup is broadcast only after its size has been checked
(``bounded_broadcast``); a lookup past the bound is joined with an ordinary
shuffle join, so a mistaken input never blows up executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup broadcast to every task; beyond it joins shuffle.
LOOKUP_BROADCAST_ROWS = 200_000


def fits_broadcast(df: DataFrame, max_rows: int | None = None) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows (default
    ``LOOKUP_BROADCAST_ROWS``).

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even
    when the answer is no.
    """
    bound = LOOKUP_BROADCAST_ROWS if max_rows is None else max_rows
    return df.limit(bound + 1).count() <= bound


def hinted(df: DataFrame, ok: bool) -> DataFrame:
    """``df`` with a broadcast hint when ``ok``; the hint sits directly under
    the join that uses it."""
    return F.broadcast(df) if ok else df


def bounded_broadcast(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows."""
    return hinted(df, fits_broadcast(df, max_rows))


def zone_ids(zones: DataFrame) -> DataFrame:
    """``location_id`` (bigint, from the text id) with the lookup's columns."""
    return zones.select(
        F.col("LocationID").try_cast("int").cast("bigint").alias("location_id"),
        F.col("Zone").alias("zone_name"),
        F.col("Borough").alias("borough"),
    ).filter(F.col("location_id").isNotNull())


class ZoneNames:
    """Ids that have a name: (``location_id``, ``zone_name``, ``borough``).

    The size check runs once; ``side`` projects the columns one join needs
    and adds the broadcast hint on top, where the planner looks for it.
    """

    def __init__(self, zones: DataFrame, max_rows: int | None = None):
        bound = LOOKUP_BROADCAST_ROWS if max_rows is None else max_rows
        self.df = zone_ids(zones).filter(F.col("zone_name").isNotNull())
        # The whole lookup bounds the named ids, and counting it unfiltered
        # reads no column data.
        self.rows = zones.limit(bound + 1).count()
        self.small = self.rows <= bound

    def side(self, *cols) -> DataFrame:
        return hinted(self.df.select(*cols), self.small)


def trips_to_zone(trips: DataFrame, zones: DataFrame, zone: str, key: str = "DOLocationID") -> DataFrame:
    """Trips whose ``key`` id carries the name ``zone``.

    A left semi join: each trip appears once however many lookup rows
    match, and every id sharing the name is admitted.
    """
    ids = bounded_broadcast(
        zone_ids(zones).filter(F.col("zone_name") == F.lit(zone)).select("location_id")
    )
    return trips.join(ids, trips[key] == ids["location_id"], "left_semi")


def with_pickup_zone(trips: DataFrame, zones: DataFrame, out: str = "pickup_zone") -> DataFrame:
    """Trips with the ``Zone`` of their pick-up id attached, as stored.

    An inner join: a trip whose pick-up id has no lookup row is dropped, one
    whose row has a NULL ``Zone`` is kept with a NULL name.
    """
    ids = bounded_broadcast(zone_ids(zones).select("location_id", F.col("zone_name").alias(out)))
    return trips.join(ids, trips["PULocationID"] == ids["location_id"], "inner").drop("location_id")


def with_zone_names(
    df: DataFrame,
    zones: DataFrame | None,
    pickup_key: str = "PULocationID",
    dropoff_key: str = "DOLocationID",
    pickup_out: str = "pickup_zone",
    dropoff_out: str = "dropoff_zone",
    pickup_borough_out: str | None = None,
    names: ZoneNames | None = None,
) -> DataFrame:
    """Attach both ends' names; rows with an unnamed end are dropped."""
    names = names or ZoneNames(zones)
    pu_cols = [F.col("location_id").alias("__pu_id"), F.col("zone_name").alias(pickup_out)]
    if pickup_borough_out:
        pu_cols.append(F.col("borough").alias(pickup_borough_out))
    pu = names.side(*pu_cols)
    do = names.side(F.col("location_id").alias("__do_id"), F.col("zone_name").alias(dropoff_out))
    return (
        df.join(pu, df[pickup_key] == pu["__pu_id"], "inner")
        .join(do, F.col(dropoff_key) == do["__do_id"], "inner")
        .drop("__pu_id", "__do_id")
    )


def cross_zone_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips whose two ends both have names and the names differ.

    The pick-up name is attached by a broadcast inner join and the drop-off
    side is a broadcast left semi join with the inequality as its residual,
    so no trip is duplicated by the drop-off side and only the trip columns
    come back.
    """
    names = ZoneNames(zones)
    pu = names.side(F.col("location_id").alias("__pu_id"), F.col("zone_name").alias("__pu_name"))
    do = names.side(F.col("location_id").alias("__do_id"), F.col("zone_name").alias("__do_name"))
    cols = trips.columns
    with_pu = trips.join(pu, trips["PULocationID"] == pu["__pu_id"], "inner")
    crossed = with_pu.join(
        do,
        (with_pu["DOLocationID"] == do["__do_id"]) & (with_pu["__pu_name"] != do["__do_name"]),
        "left_semi",
    )
    return crossed.select(*cols)


def is_cross_zone(df: DataFrame, zones: DataFrame, pickup_key: str = "PULocationID", dropoff_key: str = "DOLocationID") -> DataFrame:
    """``df`` with ``cross_zone`` (boolean): both ends named and the names
    differ.  Every row is kept; unnamed ends give ``false``."""
    names = ZoneNames(zones)
    pu = names.side(F.col("location_id").alias("__pu_id"), F.col("zone_name").alias("__pu_name"))
    do = names.side(F.col("location_id").alias("__do_id"), F.col("zone_name").alias("__do_name"))
    joined = df.join(pu, df[pickup_key] == pu["__pu_id"], "left").join(
        do, F.col(dropoff_key) == do["__do_id"], "left"
    )
    flag = F.coalesce(F.col("__pu_name") != F.col("__do_name"), F.lit(False))
    return joined.withColumn("cross_zone", flag).drop("__pu_id", "__pu_name", "__do_id", "__do_name")
