"""Schema checks of whole folders of trip files."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from farelens.schema import TRIP_COLUMNS, TRIP_SCHEMA
from farelens.sources import file_checks
from farelens.sources.file_checks import SchemaMismatchError, bad_columns, check_parquet_schema
from tests.conftest import trip


@pytest.fixture
def trips(spark):
    return spark.createDataFrame([trip()] * 120, TRIP_SCHEMA)


def jobs_of(spark, name: str, action) -> int:
    """Spark jobs that an action starts."""
    spark.sparkContext.setJobGroup(name, name)
    action()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))


def test_jobs_do_not_grow_with_the_number_of_files(spark, trips, tmp_path, monkeypatch):
    monkeypatch.setattr(file_checks, "CLOCK_DIFFERENCE", -60)
    counts = []
    for files in (3, 120):
        path = str(tmp_path / f"{files} files")
        trips.repartition(files).write.parquet(path)
        counts.append(jobs_of(spark, f"check {files}", lambda: check_parquet_schema(spark, path, TRIP_SCHEMA)))
        assert jobs_of(spark, f"again {files}", lambda: check_parquet_schema(spark, path, TRIP_SCHEMA)) == 0
    assert counts[0] == counts[1] <= 5


@pytest.mark.parametrize("column", ["tpep_dropoff_datetime", "passenger_count", "store_and_fwd_flag", "VendorID"])
def test_one_file_without_a_column_fails(spark, trips, tmp_path, column):
    path = str(tmp_path / "trips")
    trips.repartition(4).write.parquet(path)
    trips.drop(column).coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatchError, match=column):
        check_parquet_schema(spark, path, TRIP_SCHEMA)


def test_files_that_change_are_checked_again(spark, trips, tmp_path, monkeypatch):
    monkeypatch.setattr(file_checks, "CLOCK_DIFFERENCE", -3600)  # nothing counts as changed within the hour
    path = str(tmp_path / "trips")
    trips.coalesce(1).write.parquet(path)
    check_parquet_schema(spark, path, TRIP_SCHEMA)
    trips.drop("extra").coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatchError, match="extra"):  # a new file
        check_parquet_schema(spark, path, TRIP_SCHEMA)

    def deliver(rows, at: float) -> None:
        """Put the rows into the folder's only file, as written at a given time."""
        stored = tempfile.mkdtemp(dir=tmp_path)
        rows.coalesce(1).write.mode("overwrite").parquet(stored)
        file = next(f for f in os.listdir(stored) if f.endswith(".parquet"))
        shutil.copyfile(f"{stored}/{file}", tmp_path / "other" / "january.parquet")
        os.utime(tmp_path / "other" / "january.parquet", (at, at))

    (tmp_path / "other").mkdir()
    deliver(trips, 1e9)
    check_parquet_schema(spark, str(tmp_path / "other"), TRIP_SCHEMA)
    deliver(trips.drop("extra"), 4e9)  # the same name, written again
    with pytest.raises(SchemaMismatchError, match="extra"):
        check_parquet_schema(spark, str(tmp_path / "other"), TRIP_SCHEMA)


def test_undeclared_columns_fail_and_partition_folders_do_not(spark, trips, tmp_path):
    trips.withColumn("part", F.lit(3)).write.partitionBy("part").parquet(str(tmp_path / "a"))
    check_parquet_schema(spark, str(tmp_path / "a"), TRIP_SCHEMA)
    trips.withColumn("part", F.lit(3)).write.parquet(str(tmp_path / "b"))
    with pytest.raises(SchemaMismatchError, match="part"):
        check_parquet_schema(spark, str(tmp_path / "b"), TRIP_SCHEMA)


def test_each_bad_file_is_found_with_its_column(spark, trips, tmp_path):
    cases = {
        "good": trips,
        "reordered": trips.select(*reversed(TRIP_COLUMNS)).withColumn("more", F.lit(1)),
        "missing": trips.drop("passenger_count"),
        "text": trips.withColumn("fare_amount", F.col("fare_amount").cast("string")),
        "fine": trips,
    }
    files = {}
    for name, rows in cases.items():
        rows.coalesce(1).write.parquet(str(tmp_path / name))
        files[name] = spark.read.parquet(str(tmp_path / name)).inputFiles()[0]
    assert bad_columns(spark, list(files.values()), TRIP_SCHEMA) == {files["missing"]: "passenger_count", files["text"]: "fare_amount"}
    assert bad_columns(spark, [], TRIP_SCHEMA) == {}


def test_a_large_file_is_checked_by_many_tasks(spark, trips, tmp_path):
    path = str(tmp_path / "one file")
    trips.coalesce(1).write.parquet(path)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    jobs_of(spark, "one file", lambda: file_checks.missing_columns(session, [path], TRIP_SCHEMA).collect())
    tracker = spark.sparkContext.statusTracker()
    stages = [s for j in tracker.getJobIdsForGroup("one file") for s in tracker.getJobInfo(j).stageIds]
    assert max(tracker.getStageInfo(s).numTasks for s in stages if tracker.getStageInfo(s)) > 4
