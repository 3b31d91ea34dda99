"""Jobs that hold trip records against each other: deliveries against the stored
table, refunds against charges, and rides that could have been shared."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.functions.calendar import seconds_between
from farelens.operators.dedupe import in_even_parts
from farelens.plans.common import clean
from farelens.plans.questions import CLEAN_TRIPS_CTE
from farelens.schema import DROPOFF, PICKUP, TRIP_COLUMNS
from farelens.sources.sinks import read_result, write_result
from farelens.sources.tables import TripTables, table_path
from farelens.sources.workspace import new_run_dir

RECONCILE_DELIVERIES_SQL = """WITH times AS (
  SELECT tpep_dropoff_datetime AS t, count(*) FILTER (d) AS delivered, count(*) FILTER (NOT d) AS stored
  FROM (SELECT tpep_dropoff_datetime, true AS d FROM trip_arrivals UNION ALL SELECT tpep_dropoff_datetime, false FROM taxi_trips) GROUP BY 1
)
SELECT CAST(t AS DATE) AS dropoff_date, CAST(sum(delivered) AS BIGINT) AS delivered, CAST(sum(stored) AS BIGINT) AS stored,
       CAST(sum(greatest(delivered - stored, 0)) AS BIGINT) AS missing, CAST(sum(greatest(stored - delivered, 0)) AS BIGINT) AS surplus
FROM times GROUP BY 1"""

SHAREABLE_TRIPS_BY_ZONE_SQL = f"""WITH {CLEAN_TRIPS_CTE},
once AS (SELECT *, row_number() OVER () AS n FROM (SELECT DISTINCT * FROM clean)),
judged AS (
  SELECT PULocationID, EXISTS (
    SELECT 1 FROM once o WHERE o.PULocationID = t.PULocationID AND o.DOLocationID = t.DOLocationID AND o.n <> t.n
      AND o.tpep_pickup_datetime BETWEEN t.tpep_pickup_datetime - INTERVAL 5 MINUTE AND t.tpep_pickup_datetime + INTERVAL 5 MINUTE
      AND o.passenger_count + t.passenger_count <= 4
  ) AS shareable FROM once t
)
SELECT PULocationID, count(*) AS trips, count(*) FILTER (shareable) AS shareable_trips, count(*) FILTER (shareable) / count(*) AS shareable_share
FROM judged GROUP BY 1"""


def reconcile_deliveries(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Trip records delivered and stored per drop-off day, with those missing
    from the table and those it has too many of.

    Records are matched by their exact drop-off time, which is all that both
    tables have.  Times whose numbers differ go to ``output/differences``, the
    days to ``output/days``; returns the days.
    """
    arrivals = spark.read.parquet(table_path(data_dir, "trip_arrivals"))
    both = arrivals.select(DROPOFF, F.lit(1).alias("delivered"), F.lit(0).alias("stored")).unionByName(
        TripTables(spark, data_dir).trips().select(DROPOFF, F.lit(0).alias("delivered"), F.lit(1).alias("stored"))
    )
    times = both.groupBy(DROPOFF).agg(F.sum("delivered").alias("delivered"), F.sum("stored").alias("stored"))
    none, difference = F.lit(0).cast("long"), F.col("delivered") - F.col("stored")
    judged = times.withColumns({"missing": F.greatest(difference, none), "surplus": F.greatest(-difference, none)})
    output = output or new_run_dir(spark, "reconcile_deliveries")
    write_result(judged.where("delivered <> stored").hint("rebalance"), f"{output}/differences")
    days = judged.groupBy(F.to_date(DROPOFF).alias("dropoff_date")).agg(*[F.sum(c).alias(c) for c in ("delivered", "stored", "missing", "surplus")])
    write_result(days.hint("rebalance"), f"{output}/days")
    return read_result(spark, f"{output}/days", schema=days.schema)


MONEY_COLUMNS = TRIP_COLUMNS[TRIP_COLUMNS.index("fare_amount") :]


def cancel_refunds(trips: DataFrame, cancelled: str) -> DataFrame:
    """``trips`` without the charges that were refunded in full and without
    their refunds, which are written to ``cancelled``.

    A refund (a negative total) cancels one charge that has the same amounts with
    the other sign and is equal to it otherwise; NULL equals NULL and NaN equals
    NaN.  Copies of a row are counted, not moved one by one, so a row stored a
    million times is one row here; a zero comes back without a sign.
    """
    spark = trips.sparkSession
    sign = F.when(F.col("total_amount") < 0, -1).otherwise(1)
    # 0 - x has no negative zero, which would keep equal rows apart
    charged = {c: F.when(F.col("total_amount") < 0, 0.0 - F.col(c)).otherwise(F.col(c) + 0.0) for c in MONEY_COLUMNS}
    others = [c for c in trips.columns if c not in MONEY_COLUMNS]
    keyed = trips.select(*others, *[x.alias(c) for c, x in charged.items()], sign.alias("sign"))
    counts = in_even_parts(keyed).groupBy(*trips.columns).agg(F.count_if(F.col("sign") > 0).alias("charges"), F.count_if(F.col("sign") < 0).alias("refunds"))
    # a total of zero, NaN or NULL is no charge, and no refund can have it
    counted = counts.withColumn("pairs", F.least("charges", "refunds"))

    def rows(df: DataFrame, charges: str, refunds: str) -> DataFrame:
        """Every row as often as its two counts say, refunds with their sign."""
        kinds = F.array(F.struct(F.lit(1.0).alias("sign"), F.expr(charges).alias("n")), F.struct(F.lit(-1.0).alias("sign"), F.expr(refunds).alias("n")))
        each = df.select("*", F.explode(kinds).alias("kind")).where("kind.n > 0").select("*", F.explode(F.sequence(F.lit(1).cast("long"), "kind.n")).alias("copy"))
        amounts = {c: F.when(F.col("kind.sign") < 0, 0.0 - F.col(c)).otherwise(F.col(c)).alias(c) for c in MONEY_COLUMNS}
        return each.select(*[amounts.get(c, F.col(c)) for c in trips.columns])

    path = new_run_dir(spark, "cancel_refunds")
    counted.write.parquet(path)
    stored = spark.read.parquet(path)
    write_result(rows(stored.where("pairs > 0"), "pairs", "pairs").hint("rebalance"), cancelled)
    return rows(stored, "charges - pairs", "refunds - pairs")


def with_shareable(trips: DataFrame, minutes: int = 5, seats: int = 4) -> DataFrame:
    """``trips`` with ``shareable``: whether another trip on the same route was
    picked up at most ``minutes`` earlier or later and both parties, in whole
    passengers, fit into ``seats``; a NaN or NULL count fits with none.

    Routes are cut by day, so a busy one is shared out.  Trips near midnight also
    stand by in the day next to theirs.
    """
    reach = minutes * 60
    span = F.expr(f"INTERVAL '{minutes}' MINUTE")
    days = F.array_distinct(F.array(F.to_date(PICKUP), F.to_date(F.col(PICKUP) - span), F.to_date(F.col(PICKUP) + span)))
    placed = (
        trips.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("id"), F.explode(days).alias("day"))
        .select("*", F.col(f"row.{PICKUP}").alias("at"), F.col("row.passenger_count").alias("party"))
    )
    route = Window.partitionBy("row.PULocationID", "row.DOLocationID", "day")
    before = Window.unboundedPreceding, -1
    near = F.lit(False)
    for order in ((F.asc("at"), F.asc("id")), (F.desc("at"), F.desc("id"))):
        # the nearest trip on this side with so many passengers at most
        nearest = F.array(*[F.last(F.when(F.col("party") <= n, F.col("at")), ignorenulls=True).over(route.orderBy(*order).rowsBetween(*before)) for n in range(seats + 1)])
        fitting = F.get(nearest, F.when(F.col("party") <= seats, seats - F.col("party")).cast("int"))
        near = near | F.coalesce(F.abs(seconds_between("at", fitting)) <= reach, F.lit(False))
    own = F.col("day").eqNullSafe(F.to_date("at"))
    return placed.withColumn("shareable", near).where(own).select("row.*", "shareable")


def shareable_trips_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pick-up zone, the clean trips that could have shared a taxi with
    another on the same route; a row stored repeatedly is one trip."""
    judged = with_shareable(in_even_parts(clean(spark, data_dir)).distinct())
    counts = judged.groupBy("PULocationID").agg(F.count(F.lit(1)).alias("trips"), F.count_if("shareable").alias("shareable_trips"))
    return counts.withColumn("shareable_share", F.col("shareable_trips") / F.col("trips"))
