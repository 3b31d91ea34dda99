"""Ingest that judges whole files: restarts and the order of arrival change
nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from farelens.schema import TRIP_COLUMNS, TRIP_SCHEMA
from farelens.sources import sinks
from farelens.streaming import checked_ingest
from farelens.streaming.jobs import run_until_caught_up
from tests.conftest import normalise, trip


@pytest.fixture
def arrivals(spark, tmp_path):
    """Made-up deliveries: a function that lets the one with a given name arrive."""
    good = [trip(fare_amount=1.0), trip(fare_amount=2.0), trip(fare_amount=-3.0)]
    rows = {name: spark.createDataFrame(r, TRIP_SCHEMA) for name, r in {"a": good, "b": good[:1], "c": good, "d": good[1:], "e": []}.items()}
    rows["b"] = rows["b"].drop("passenger_count")
    rows["c"] = rows["c"].withColumn("fare_amount", F.col("fare_amount").cast("string"))
    rows["d"] = rows["d"].withColumn("remark", F.lit("x"))
    return lambda folder, name: rows[name].coalesce(1).write.parquet(f"{tmp_path}/{folder}/delivery {name}")


def ingest(spark, base: str, files_per_batch: int = 2) -> None:
    places = [f"{base}/{p}" for p in ("table", "quarantine", "report", "checkpoint")]
    run_until_caught_up(
        checked_ingest.start_checked_ingest(spark, f"{base}/delivery*", *places, files_per_batch=files_per_batch, available_now=True)
    )


def outcome(spark, base: str) -> tuple:
    report = checked_ingest.read_report(spark, f"{base}/report").withColumn("file", F.regexp_extract("file", "delivery (.)", 1))
    return tuple(normalise(df.collect()) for df in (
        report, spark.read.parquet(f"{base}/table").select(*TRIP_COLUMNS), spark.read.parquet(f"{base}/quarantine").select(*TRIP_COLUMNS, "reject_reason")
    ))


def test_bad_files_are_set_aside_whole(spark, arrivals, tmp_path, monkeypatch):
    for name in "abcde":
        arrivals("one", name)
    ingest(spark, f"{tmp_path}/one")
    report, clean, rejected = outcome(spark, f"{tmp_path}/one")
    assert report == [
        ("a", True, None, 3, 2, 1), ("b", False, "passenger_count", 1, 0, 0), ("c", False, "fare_amount", 3, 0, 0), ("d", True, None, 2, 1, 1), ("e", True, None, 0, 0, 0)
    ]
    assert clean == normalise([trip(fare_amount=1.0), trip(fare_amount=2.0), trip(fare_amount=2.0)])
    assert rejected == normalise([(*trip(fare_amount=-3.0), "fare_amount")] * 2)

    # another order, one file at a time, with a failure half-way through a batch
    write, failures = sinks.write_result, []

    def fails_once(df, path):
        if "/report" in path and not failures:
            failures.append(path)
            raise RuntimeError("stopped before the report was written")
        return write(df, path)

    monkeypatch.setattr(checked_ingest, "write_result", fails_once)
    for name in "dcb":
        arrivals("two", name)
    with pytest.raises(Exception, match="stopped before"):
        ingest(spark, f"{tmp_path}/two", files_per_batch=1)
    for name in "ea":
        arrivals("two", name)
    ingest(spark, f"{tmp_path}/two", files_per_batch=1)
    ingest(spark, f"{tmp_path}/two", files_per_batch=1)  # nothing new
    assert failures and outcome(spark, f"{tmp_path}/two") == (report, clean, rejected)


def test_no_report_before_the_first_batch(spark, tmp_path):
    assert checked_ingest.read_report(spark, f"{tmp_path}/report").count() == 0
