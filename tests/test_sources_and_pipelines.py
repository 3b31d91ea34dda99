"""Readers, writers and the curating pipelines."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from farelens.plans import pipelines
from farelens.schema import TRIP_SCHEMA, ZONE_TEXT_SCHEMA
from farelens.sources.file_checks import SchemaMismatchError
from farelens.sources.sinks import read_result, write_result
from farelens.sources.tables import read_trip_files, read_zone_lookup, read_zone_lookup_typed
from tests.conftest import normalise, trip


def test_trip_files_with_other_types_fail(spark, tmp_path, sf001):
    folder = str(tmp_path / "trips")
    good = read_trip_files(spark, f"{sf001}/taxi_trips.parquet")
    good.limit(10).write.parquet(folder)
    good.limit(10).withColumn("passenger_count", F.col("passenger_count").cast("int")).write.mode("append").parquet(folder)
    with pytest.raises(Exception):
        read_trip_files(spark, folder)


def test_trip_files_missing_a_column_fail(spark, tmp_path, sf001):
    folder = str(tmp_path / "trips")
    read_trip_files(spark, f"{sf001}/taxi_trips.parquet").drop("airport_fee").limit(5).write.parquet(folder)
    with pytest.raises(SchemaMismatchError):
        read_trip_files(spark, folder)


def test_folder_of_monthly_files_reads_as_one_table(spark, tmp_path, sf001):
    folder = str(tmp_path / "months")
    trips = read_trip_files(spark, f"{sf001}/taxi_trips.parquet")
    for m in (1, 2, 3):
        trips.filter(F.month("tpep_dropoff_datetime") == m).write.mode("append").parquet(folder)
    expected = trips.filter(F.month("tpep_dropoff_datetime").isin(1, 2, 3)).count()
    assert read_trip_files(spark, folder).count() == expected


def test_zone_csv_reads_text_and_keeps_nulls(spark, tmp_path):
    path = tmp_path / "zones.csv"
    # Made-up lookup rows for the test: a trailing space, a typographic
    # apostrophe, the text NULL and empty fields.
    path.write_text('LocationID,Borough,Zone,service_zone\n1,Queens,Corona ,Boro Zone\nx,,Saint Anne\u2019s Park,NULL\n3,Queens,,\n')
    rows = read_zone_lookup(spark, str(path)).collect()
    assert [tuple(r) for r in rows] == [
        ("1", "Queens", "Corona ", "Boro Zone"),
        ("x", None, "Saint Anne\u2019s Park", "NULL"),
        ("3", "Queens", None, None),
    ]
    typed = read_zone_lookup_typed(spark, str(path)).collect()
    assert [r["LocationID"] for r in typed] == [1, None, 3]
    assert read_zone_lookup(spark, str(path)).schema == ZONE_TEXT_SCHEMA


def test_csv_round_trip_keeps_values_and_nulls(spark, tmp_path):
    rows = [
        trip(),
        trip(store_and_fwd_flag=None, passenger_count=None, RatecodeID=None),
        trip(store_and_fwd_flag="", tip_amount=0.1 + 0.2, fare_amount=1e-7, total_amount=123456789.123456),
        trip(trip_distance=float("nan"), tpep_dropoff_datetime=datetime(2022, 2, 3, 4, 5, 6, 789012)),
        trip(store_and_fwd_flag='say "hi", ok', extra=-0.5),
    ]
    df = spark.createDataFrame(rows, TRIP_SCHEMA)
    out = str(tmp_path / "csv")
    write_result(df, out, "csv")
    back = read_result(spark, out, "csv", TRIP_SCHEMA)
    assert normalise(back.collect()) == normalise(df.collect())
    flags = sorted((r[0] is None, r[0]) for r in back.select("store_and_fwd_flag").collect())
    assert (True, None) in flags and (False, "") in flags


def test_export_csv_round_trip_on_odd_data(spark, odd):
    exported = pipelines.export_clean_trips_csv(spark, odd)
    direct = read_trip_files(spark, f"{odd}/taxi_trips.parquet")
    from farelens.operators.cleaning import clean_trips

    assert sorted(map(repr, exported.collect())) == sorted(map(repr, clean_trips(direct).collect()))


def test_load_twice_leaves_the_same_table(spark, tmp_path, sf001):
    table, quarantine = str(tmp_path / "clean"), str(tmp_path / "quarantine")
    first = pipelines.load_clean_trips(spark, sf001, table, quarantine).count()
    second = pipelines.load_clean_trips(spark, sf001, table, quarantine).count()
    rejected = spark.read.parquet(quarantine).count()
    total = read_trip_files(spark, f"{sf001}/taxi_trips.parquet").count()
    assert first == second and first + rejected == total


def test_backfill_replaces_only_its_month(spark, tmp_path, sf001):
    table = str(tmp_path / "by_month")
    pipelines.write_trips_by_month(spark, sf001, table)
    before = {
        (r[0], r[1]): r[2]
        for r in spark.read.parquet(table).groupBy("dropoff_year", "dropoff_month").count().collect()
    }
    files_before = {p.name for p in (tmp_path / "by_month" / "dropoff_year=2022" / "dropoff_month=1").iterdir()}
    again = pipelines.backfill_month(spark, sf001, 2022, 3, table).count()
    again2 = pipelines.backfill_month(spark, sf001, 2022, 3, table).count()
    after = {
        (r[0], r[1]): r[2]
        for r in spark.read.parquet(table).groupBy("dropoff_year", "dropoff_month").count().collect()
    }
    files_after = {p.name for p in (tmp_path / "by_month" / "dropoff_year=2022" / "dropoff_month=1").iterdir()}
    assert again == again2 == before[(2022, 3)]
    assert after == before
    assert files_after == files_before


def test_rewrite_by_month_replaces_rather_than_appends(spark, tmp_path, sf001):
    table = str(tmp_path / "by_month")
    n1 = pipelines.write_trips_by_month(spark, sf001, table).count()
    n2 = pipelines.write_trips_by_month(spark, sf001, table).count()
    assert n1 == n2


def test_question_set_saves_each_result_and_log(spark, tmp_path, sf001):
    out = str(tmp_path / "run")
    summary = pipelines.run_question_set(spark, sf001, out).collect()
    assert [r["question"] for r in summary] == list(pipelines.QUESTION_SET)
    for r in summary:
        assert spark.read.parquet(r["output"]).count() == r["rows"]
        assert spark.read.json(r["log"]).count() == 1


def test_one_monthly_file_missing_a_column_fails(spark, tmp_path, sf001):
    folder = str(tmp_path / "months")
    trips = read_trip_files(spark, f"{sf001}/taxi_trips.parquet")
    trips.filter(F.month("tpep_dropoff_datetime") == 1).write.mode("append").parquet(folder)
    trips.filter(F.month("tpep_dropoff_datetime") == 2).drop("airport_fee").write.mode("append").parquet(folder)
    with pytest.raises(SchemaMismatchError):
        read_trip_files(spark, folder)


def test_a_column_missing_from_one_of_many_files_fails_every_job(spark, tmp_path):
    from farelens.plans import summaries

    folder = str(tmp_path / "data")
    january = spark.createDataFrame([trip(tpep_dropoff_datetime=datetime(2022, 1, 2, 3, 4))] * 299, TRIP_SCHEMA)
    january.repartition(299).write.parquet(f"{folder}/taxi_trips.parquet")
    february = spark.createDataFrame([trip(tpep_dropoff_datetime=datetime(2022, 2, 2, 3, 4))], TRIP_SCHEMA)
    february.drop("passenger_count").write.mode("append").parquet(f"{folder}/taxi_trips.parquet")
    with pytest.raises(SchemaMismatchError):
        summaries.monthly_trip_summary(spark, folder)
    with pytest.raises(SchemaMismatchError):
        pipelines.load_clean_trips(spark, folder)


def test_csv_keeps_every_text_value(spark, tmp_path):
    # made-up values that a CSV file could confuse
    values = ["line\nbreak", "\r", "\r\n", "\\N", "\\", "\\n", 'a "quoted", value', '"', "", " x ", None, "a\\"]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    write_result(rows, str(tmp_path / "csv"), "csv")
    back = read_result(spark, str(tmp_path / "csv"), "csv", rows.schema)
    assert {r["i"]: r["v"] for r in back.collect()} == dict(enumerate(values))


def test_ranked_results_come_back_in_order(spark, sf001):
    from farelens.plans import questions

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        windows = [r["window_start"] for r in questions.window_averages(spark, sf001).collect()]
        peaks = [(r["dropoff_day"], -r["max_passenger_count"], r["dropoff_hour"]) for r in questions.peak_hours(spark, sf001).collect()]
        days = [(r["dropoff_month"], -r["avg_tip_to_fare_pct"]) for r in questions.top_tip_days(spark, sf001).collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert windows == sorted(windows) and peaks == sorted(peaks) and days == sorted(days)


def test_question_set_logs_a_failure_and_runs_the_rest(spark, tmp_path, sf001, monkeypatch):
    def broken(spark, data_dir, output=None):
        raise ValueError("made-up failure for the test")

    monkeypatch.setitem(pipelines.QUESTION_SET, "q2_max_tolls_per_month", broken)
    out = str(tmp_path / "run")
    with pytest.raises(pipelines.QuestionSetError, match="q2_max_tolls_per_month"):
        pipelines.run_question_set(spark, sf001, out)
    logs = {r["question"]: r for r in spark.read.json(f"{out}/summary").collect()}
    assert logs["q2_max_tolls_per_month"]["status"] == "failed"
    assert "made-up failure" in logs["q2_max_tolls_per_month"]["error"]
    assert all(r["status"] == "ok" for q, r in logs.items() if q != "q2_max_tolls_per_month")
