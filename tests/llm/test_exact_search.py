"""Exact search for the largest inner products, held against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from farelens.llm import exact_search

SCHEMA = "vec_id long, embedding array<double>, score string"


def by_brute_force(rows: list, every: int, k: int, scale: int) -> list[tuple]:
    units = {i: [int(np.floor(scale * x)) for x in v] for i, v in rows}
    out = []
    for query in units:
        if query % every == 0:
            scores = sorted((-sum(a * b for a, b in zip(units[query], v, strict=True)), i) for i, v in units.items() if i != query)
            out += [(query, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("small_blocks", [False, True])
def test_products_match_brute_force(spark, monkeypatch, small_blocks):
    if small_blocks:  # several blocks, parts and steps
        for name, value in [("BLOCK_COMPONENTS", 500), ("QUERY_COMPONENTS", 60), ("STEP_VECTORS", 16), ("STEP_QUERIES", 3), ("HEAD_VECTORS", 10)]:
            monkeypatch.setattr(exact_search, name, value)
    rng = np.random.default_rng(6)
    points = rng.normal(size=(400, 7)) * rng.exponential(size=(400, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(points)] + [(1000 + i, points[3].tolist()) for i in range(30)] + [(2000, [0.0] * 7)]
    odd = [(3000, None), (3010, [float("nan")] * 7), (3020, [None] * 7), (3030, [float("inf")] * 7), (3040, [1.0]), (3050, []), (None, [9.0] * 7), rows[10]]
    table = spark.createDataFrame([(*r, "extra") for r in rows + odd], SCHEMA)
    found = exact_search.largest_products(table, F.col("vec_id") % 10 == 0, k=4, scale=100).collect()
    assert sorted(map(tuple, found)) == by_brute_force(rows, 10, 4, 100)


def test_large_components_and_few_candidates(spark):
    rows = [(0, [3e7, -1.0]), (1, [3e7, 2.0]), (2, [3e7, 1.0])]
    table = spark.createDataFrame([(*r, "") for r in rows], SCHEMA)
    found = exact_search.largest_products(table, F.col("vec_id") == 0, k=5, scale=10).collect()
    assert sorted(map(tuple, found)) == [r for r in by_brute_force(rows, 5, 5, 10) if r[0] == 0]


def test_no_vectors_no_products(spark):
    assert exact_search.largest_products(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
