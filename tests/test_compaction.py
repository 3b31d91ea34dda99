"""Compaction of trip files: sizes, order and content."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from farelens.plans.compaction import compact_trip_files
from farelens.schema import DROPOFF, TRIP_SCHEMA
from farelens.sources.tables import TripTables
from tests.conftest import trip


def check(stored, compacted, rows_per_file: int) -> int:
    """Files are even, without gaps, and in order; returns their number."""
    assert compacted.drop("file_number").exceptAll(stored).count() == 0 == stored.count() - compacted.count()
    files = compacted.groupBy("file_number").agg(F.count(F.lit(1)).alias("n"), F.min(DROPOFF).alias("a"), F.max(DROPOFF).alias("b")).orderBy("file_number").collect()
    assert [f.file_number for f in files] == list(range(1, len(files) + 1))
    assert all(f.n <= 2 * rows_per_file for f in files) and all(f.n >= rows_per_file / 2 for f in files[:-1])
    assert all(x.b <= y.a for x, y in zip(files, files[1:], strict=False))
    return len(files)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_trips_are_compacted(spark, data_root, tmp_path, folder):
    source = f"{data_root}/{folder}"
    compacted = compact_trip_files(spark, source, str(tmp_path / "new"), rows_per_file=5000)
    assert check(TripTables(spark, source).trips(), compacted, 5000) >= 6
    assert len(compacted.inputFiles()) == compacted.select("file_number").distinct().count()


def test_a_very_frequent_time_fills_several_files(spark, tmp_path):
    start = datetime(2022, 3, 10)
    rows = [trip(tpep_dropoff_datetime=start + timedelta(hours=i)) for i in range(900)] + [trip(tpep_dropoff_datetime=start + timedelta(hours=300))] * 5000
    spark.createDataFrame(rows, TRIP_SCHEMA).repartition(5).write.parquet(f"{tmp_path}/taxi_trips.parquet")
    compacted = compact_trip_files(spark, str(tmp_path), rows_per_file=1000)
    assert check(TripTables(spark, str(tmp_path)).trips(), compacted, 1000) == 6


def test_no_trips_no_files(dataset, spark):
    assert compact_trip_files(spark, dataset([])).count() == 0
