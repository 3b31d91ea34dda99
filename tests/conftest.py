"""Shared fixtures: one local Spark session, dataset folders, DuckDB views."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import duckdb
import pytest
from pyspark.sql import SparkSession

from farelens.schema import TRIP_COLUMNS, TRIP_SCHEMA, ZONE_TEXT_SCHEMA

TABLES = ["taxi_trips", "taxi_zones", "payment_types", "rate_codes", "trip_arrivals"]


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="farelens-test-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("farelens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(checkpoints)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return f"{data_root}/odd"


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = f"{data_dir}/{t}.parquet"
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def normalise(rows) -> list:
    """Rows as sorted tuples, doubles to 9 significant digits, NaN as text."""
    out = []
    for r in rows:
        vals = []
        for v in r:
            if isinstance(v, float):
                v = "NaN" if v != v else float(f"{v:.9g}")
            vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=repr)


# A made-up clean trip for the tests; each test overrides only what it exercises.
BASE_TRIP = {
    "VendorID": 1,
    "tpep_pickup_datetime": datetime(2022, 3, 10, 11, 50),
    "tpep_dropoff_datetime": datetime(2022, 3, 10, 12, 0),
    "passenger_count": 1.0,
    "trip_distance": 2.0,
    "RatecodeID": 1.0,
    "store_and_fwd_flag": "N",
    "PULocationID": 4,
    "DOLocationID": 1,
    "payment_type": 1,
    "fare_amount": 10.0,
    "extra": 0.0,
    "mta_tax": 0.5,
    "tip_amount": 2.0,
    "tolls_amount": 0.0,
    "improvement_surcharge": 0.3,
    "total_amount": 12.8,
    "congestion_surcharge": 2.5,
    "airport_fee": 0.0,
}

# Made-up zones for hand-built cases: two ids share 'Corona', one has no name.
BASE_ZONES = [
    ("1", "Manhattan", "Battery Park", "Yellow Zone"),
    ("2", "Queens", "Corona", "Boro Zone"),
    ("3", "Queens", "Corona", "Boro Zone"),
    ("4", "Brooklyn", "Homecrest", "Boro Zone"),
    ("5", "Unknown", None, None),
]


def trip(**overrides) -> tuple:
    row = dict(BASE_TRIP)
    row.update(overrides)
    return tuple(row[c] for c in TRIP_COLUMNS)


@pytest.fixture
def dataset(spark, tmp_path):
    """Write hand-built trips (and zones) as a dataset folder."""

    def make(trips: list[tuple], zones: list[tuple] | None = None) -> str:
        folder = str(tmp_path / "data")
        spark.createDataFrame(trips, TRIP_SCHEMA).coalesce(1).write.parquet(f"{folder}/taxi_trips.parquet")
        spark.createDataFrame(zones or BASE_ZONES, ZONE_TEXT_SCHEMA).coalesce(1).write.parquet(
            f"{folder}/taxi_zones.parquet"
        )
        return folder

    return make
