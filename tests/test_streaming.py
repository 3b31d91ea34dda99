"""Streaming jobs: same answers as the batch jobs, and restarts lose or
repeat nothing."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Window
from pyspark.sql import functions as F

from farelens.operators.cleaning import clean_trips
from farelens.plans import questions
from farelens.schema import TRIP_COLUMNS, TRIP_SCHEMA
from farelens.sources.tables import read_trip_files
from farelens.streaming import jobs as S
from farelens.streaming.sources import trip_stream
from farelens.streaming.state import VersionedTable
from tests.conftest import normalise, trip


def _arrivals(spark, source: str, folder: str, parts: int = 4) -> list:
    """Cut the stored rows into ``parts`` slices by drop-off order; return a
    function that writes slice ``i`` as one more arrival file."""
    trips = read_trip_files(spark, source).withColumn(
        "__slice", F.ntile(parts).over(Window.orderBy("tpep_dropoff_datetime"))
    )

    def arrive(i: int) -> None:
        trips.filter(F.col("__slice") == i + 1).drop("__slice").coalesce(1).write.mode("append").parquet(folder)

    return arrive


def test_ingest_resumes_without_loss_or_repeats(spark, tmp_path, data_root):
    source = f"{data_root}/sf0.001/taxi_trips.parquet"
    incoming = str(tmp_path / "incoming")
    arrive = _arrivals(spark, source, incoming)
    table, quarantine, ck = str(tmp_path / "clean"), str(tmp_path / "q"), str(tmp_path / "ck")
    arrive(0)
    arrive(1)
    S.run_until_caught_up(*S.start_clean_ingest(trip_stream(spark, incoming, max_files=1), table, quarantine, ck, available_now=True))
    first = spark.read.parquet(table).count()
    arrive(2)
    arrive(3)
    S.run_until_caught_up(*S.start_clean_ingest(trip_stream(spark, incoming, max_files=1), table, quarantine, ck, available_now=True))
    S.run_until_caught_up(*S.start_clean_ingest(trip_stream(spark, incoming, max_files=1), table, quarantine, ck, available_now=True))
    raw = read_trip_files(spark, source)
    got = spark.read.parquet(table).select(*TRIP_COLUMNS)
    assert 0 < first < got.count()
    assert sorted(map(repr, got.collect())) == sorted(map(repr, clean_trips(raw).collect()))
    assert got.count() + spark.read.parquet(quarantine).count() == raw.count()


def test_maintained_max_tolls_match_batch_after_restart(spark, tmp_path, data_root):
    source = f"{data_root}/sf0.01/taxi_trips.parquet"
    incoming = str(tmp_path / "incoming")
    arrive = _arrivals(spark, source, incoming)
    result = VersionedTable(spark, str(tmp_path / "result"), S.TOLL_WINNERS_SCHEMA)
    ck = str(tmp_path / "ck")
    arrive(0)
    S.run_until_caught_up(S.start_max_tolls_per_month(trip_stream(spark, incoming, max_files=1), result, ck, available_now=True))
    for i in (1, 2, 3):
        arrive(i)
    S.run_until_caught_up(S.start_max_tolls_per_month(trip_stream(spark, incoming, max_files=1), result, ck, available_now=True))
    batch = questions.trips_at_month_max_toll(clean_trips(read_trip_files(spark, source)), None)
    assert normalise(result.read().select(*TRIP_COLUMNS).collect()) == normalise(batch.collect())


def test_window_averages_and_peak_hours_match_batch(spark, tmp_path, data_root):
    data_dir = f"{data_root}/sf0.01"
    incoming = str(tmp_path / "incoming")
    arrive = _arrivals(spark, f"{data_dir}/taxi_trips.parquet", incoming)
    for i in range(4):
        arrive(i)
    windows = VersionedTable(spark, str(tmp_path / "w"), S.WINDOW_AVERAGES_SCHEMA)
    peaks = VersionedTable(spark, str(tmp_path / "p"), S.PEAK_HOURS_SCHEMA)
    from farelens.sources.tables import TripTables

    zones = TripTables(spark, data_dir).zones()
    q1 = S.start_window_averages(trip_stream(spark, incoming, max_files=1), zones, windows, str(tmp_path / "ck1"), available_now=True)
    q2 = S.start_peak_hours(trip_stream(spark, incoming, max_files=1), peaks, str(tmp_path / "ck2"), available_now=True)
    S.run_until_caught_up(q1, q2)
    assert normalise(windows.read().collect()) == normalise(questions.window_averages(spark, data_dir).collect())
    assert normalise(peaks.read().collect()) == normalise(questions.peak_hours(spark, data_dir).collect())


def test_daily_counts_and_late_report_account_for_every_clean_trip(spark, tmp_path, data_root):
    """For every final day, counted and late trips add up to its clean trips."""
    source = f"{data_root}/sf0.01/taxi_trips.parquet"
    incoming = str(tmp_path / "incoming")
    raw = read_trip_files(spark, source)
    # Arrival in stored order (not sorted), so late rows stay late.
    with_pos = raw.withColumn("__pos", F.monotonically_increasing_id())
    n = raw.count()
    for i in range(12):
        lo, hi = i * n // 12, (i + 1) * n // 12
        with_pos.filter((F.col("__pos") >= lo) & (F.col("__pos") < hi)).drop("__pos").write.mode("append").parquet(incoming)
    daily_out = str(tmp_path / "daily")
    arrivals = VersionedTable(spark, str(tmp_path / "arrivals"), S.DAILY_ARRIVALS_SCHEMA)
    stream = trip_stream(spark, incoming, max_files=1)
    q1 = S.start_daily_counts(stream, daily_out, str(tmp_path / "ck1"), delay="1 hour", available_now=True)
    q2 = S.start_daily_arrivals(stream, arrivals, str(tmp_path / "ck2"), available_now=True)
    S.run_until_caught_up(q1, q2)
    daily = {r["dropoff_date"]: r["trips"] for r in S.read_daily_counts(spark, daily_out).collect()}
    late = dict(S.late_trip_report(spark, arrivals, daily_out).collect())
    exact = {r[0]: r[1] for r in clean_trips(raw).groupBy(F.to_date("tpep_dropoff_datetime")).count().collect()}
    assert daily, "the watermark should finalise days"
    assert late, "stored order holds rows that arrive after their day closed"
    for day, trips in daily.items():
        assert trips + late.get(day, 0) == exact[day]


def test_late_trips_are_reported_across_scheduled_runs(spark, tmp_path):
    """Each run takes one file and stops; 5 January is final after the second,
    3 January never had a trip in time."""
    incoming, daily_out = str(tmp_path / "incoming"), str(tmp_path / "daily")
    arrivals = VersionedTable(spark, str(tmp_path / "arrivals"), S.DAILY_ARRIVALS_SCHEMA)
    assert S.late_trip_report(spark, arrivals, daily_out).collect() == []
    for days in [(5,), (20,), (5, 3, 20)]:
        rows = [trip(tpep_dropoff_datetime=datetime(2022, 1, d, 12)) for d in days]
        spark.createDataFrame(rows, TRIP_SCHEMA).coalesce(1).write.mode("append").parquet(incoming)
        stream = trip_stream(spark, incoming)
        S.run_until_caught_up(
            S.start_daily_counts(stream, daily_out, str(tmp_path / "ck1"), available_now=True),
            S.start_daily_arrivals(stream, arrivals, str(tmp_path / "ck2"), available_now=True),
        )
    assert [(r.dropoff_date, r.trips) for r in S.read_daily_counts(spark, daily_out).collect()] == [(date(2022, 1, 5), 1)]
    late = S.late_trip_report(spark, arrivals, daily_out).collect()
    assert sorted(map(tuple, late)) == [(date(2022, 1, 3), 1), (date(2022, 1, 5), 1)]


def test_versioned_table_replays_rebuild_the_same_version(spark, tmp_path):
    schema = "k string, v long"
    table = VersionedTable(spark, str(tmp_path / "t"), spark.createDataFrame([], schema).schema)
    assert table.latest() is None and table.read().count() == 0
    table.write(spark.createDataFrame([("a", 1)], schema), 0)

    def step(batch_id: int, rows: list) -> None:
        previous = table.read_before(batch_id)
        table.write(previous.unionByName(spark.createDataFrame(rows, schema)), batch_id)

    step(1, [("b", 2)])
    step(2, [("c", 3)])
    step(2, [("c", 3)])  # a replayed batch starts again from version 1
    assert table.latest() == 2
    assert sorted(tuple(r) for r in table.read().collect()) == [("a", 1), ("b", 2), ("c", 3)]
    assert sorted(tuple(r) for r in table.read_before(2).collect()) == [("a", 1), ("b", 2)]
