"""Jobs that compare whole rows hold even parts of a table, however much a task reads."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from farelens.operators.dedupe import dedupe_rows, in_even_parts, repeated_rows
from farelens.plans import audits
from farelens.plans.fares import revenue_statement
from farelens.schema import TRIP_SCHEMA


def test_rows_of_one_task_are_dealt_out(spark):
    rows = spark.range(20_000).coalesce(1)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # small parts stay apart
    try:
        parts = in_even_parts(rows).groupBy(F.spark_partition_id()).agg(F.count("id").alias("n"), F.sum("id").alias("ids")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(p["n"] for p in parts) < 5_000
    assert sum(p["ids"] for p in parts) == sum(range(20_000))


@pytest.mark.parametrize("job", [dedupe_rows, repeated_rows, revenue_statement], ids=lambda job: job.__name__)
def test_whole_rows_are_grouped_in_even_parts(spark, sf001, capsys, job):
    job(spark.read.schema(TRIP_SCHEMA).parquet(f"{sf001}/taxi_trips.parquet")).explain("extended")
    assert "RebalancePartitions" in capsys.readouterr().out


def test_refunds_are_matched_in_even_parts(spark, sf001, tmp_path, monkeypatch):
    dealt = []
    monkeypatch.setattr(audits, "in_even_parts", lambda rows: dealt.append(rows.columns) or in_even_parts(rows))
    audits.cancel_refunds(spark.read.schema(TRIP_SCHEMA).parquet(f"{sf001}/taxi_trips.parquet"), str(tmp_path / "cancelled"))
    assert dealt == [[*TRIP_SCHEMA.names, "sign"]]
