"""The command line runs a job by name and saves its result."""

from __future__ import annotations

from farelens.__main__ import main
from farelens.plans import questions, summaries
from tests.conftest import normalise


def test_run_saves_a_question_result(spark, sf001, tmp_path):
    out = str(tmp_path / "q4")
    main(["run", "peak_hours", "--data", sf001, "--output", out])
    assert normalise(spark.read.parquet(out).collect()) == normalise(questions.peak_hours(spark, sf001).collect())


def test_run_saves_a_summary_as_csv(spark, sf001, tmp_path):
    out = str(tmp_path / "routes")
    main(["run", "route_trip_counts", "--data", sf001, "--output", out, "--format", "csv"])
    back = spark.read.option("header", "true").csv(out)
    assert back.count() == summaries.route_trip_counts(spark, sf001).count()


def test_list_names_every_job(capsys):
    main(["list"])
    names = capsys.readouterr().out.split()
    assert "window_averages_local" in names and "backfill_month" in names


def test_ingest_once_takes_new_files_on_each_run(spark, data_root, tmp_path):
    from pyspark.sql import functions as F

    from farelens.operators.cleaning import clean_trips
    from farelens.sources.tables import read_trip_files

    trips = read_trip_files(spark, f"{data_root}/sf0.001/taxi_trips.parquet")
    landing = str(tmp_path / "landing")
    args = ["ingest", "--source", landing, "--table", str(tmp_path / "clean"), "--quarantine",
            str(tmp_path / "q"), "--checkpoint", str(tmp_path / "ck"), "--once"]
    trips.filter(F.month("tpep_dropoff_datetime") <= 3).write.mode("append").parquet(landing)
    main(args)
    trips.filter(~(F.month("tpep_dropoff_datetime") <= 3) | F.col("tpep_dropoff_datetime").isNull()).write.mode("append").parquet(landing)
    main(args)
    got = spark.read.parquet(str(tmp_path / "clean"))
    assert sorted(map(repr, got.collect())) == sorted(map(repr, clean_trips(trips).collect()))
