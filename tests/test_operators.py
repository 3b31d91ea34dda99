"""Operators against brute-force Python on small generated tables, and the
fallback paths taken when a side is too big to broadcast."""

from __future__ import annotations

import contextlib
import io
import math
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farelens.operators import lookups
from farelens.operators.dedupe import dedupe_rows
from farelens.operators.lookups import bounded_broadcast
from farelens.operators.ranking import rows_at_group_max, rows_at_max, top_k_per_group, with_group_max

VALUES = st.one_of(st.none(), st.just(float("nan")), st.sampled_from([0.0, -0.0, 1.0, 2.5, 2.5, 7.0]))
ROWS = st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), VALUES), min_size=0, max_size=12)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _key(v):
    if v is None:
        return (0, 0.0)
    if math.isnan(v):
        return (2, 0.0)
    return (1, v)


def _same(a, b) -> bool:
    return (a is None and b is None) or (
        a is not None and b is not None and (a == b or (math.isnan(a) and math.isnan(b)))
    )


def _canon(rows):
    return sorted(((g, "nan" if v is not None and math.isnan(v) else v) for g, v in rows), key=repr)


@SETTINGS
@given(ROWS)
def test_rows_at_group_max_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "g string, v double")
    best = {}
    for g, v in rows:
        if v is not None and (g not in best or _key(v) > _key(best[g])):
            best[g] = v
    expected = [(g, v) for g, v in rows if v is not None and _same(v, best[g]) or (v is not None and v == best.get(g))]
    got = [tuple(r) for r in rows_at_group_max(df, ["g"], "v", max_groups=4).collect()]
    assert _canon(got) == _canon(expected)


@SETTINGS
@given(ROWS)
def test_rows_at_max_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "g string, v double")
    values = [v for _, v in rows if v is not None]
    top = max(values, key=_key) if values else None
    expected = [(g, v) for g, v in rows if top is not None and v is not None and (_same(v, top) or v == top)]
    got = [tuple(r) for r in rows_at_max(df, "v").collect()]
    assert _canon(got) == _canon(expected)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from([1, 2]), st.integers(0, 5), st.sampled_from([None, 1.0, 2.0, 3.0])), max_size=14))
def test_top_k_per_group_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "g int, item int, score double")
    order = [F.col("score").desc_nulls_last(), F.col("item").asc()]
    got = sorted((tuple(r) for r in top_k_per_group(df, ["g"], order, 2).collect()), key=repr)
    groups = defaultdict(list)
    for g, item, score in rows:
        groups[g].append((g, item, score))
    expected = []
    for g, members in groups.items():
        members.sort(key=lambda r: (r[2] is None, -(r[2] or 0.0), r[1]))
        expected += members[:2]
    assert got == sorted(expected, key=repr)


@SETTINGS
@given(ROWS)
def test_dedupe_counts_every_copy(spark, rows):
    df = spark.createDataFrame(rows, "g string, v double")
    out = dedupe_rows(df).collect()
    assert sum(r["copies"] for r in out) == len(rows)
    assert len(out) == len({(g, "nan" if v is not None and math.isnan(v) else (0.0 if v == 0 else v)) for g, v in rows})


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_lookup_past_the_bound_is_joined_without_broadcast(spark, sf001, monkeypatch):
    from farelens.sources.tables import TripTables

    tables = TripTables(spark, sf001)
    expected = lookups.cross_zone_trips(tables.trips(), tables.zones()).count()
    monkeypatch.setattr(lookups, "LOOKUP_BROADCAST_ROWS", 10)
    assert not lookups.ZoneNames(tables.zones()).small
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = lookups.cross_zone_trips(tables.trips(), tables.zones())
        assert "BroadcastHashJoin" not in _plan(got)
        assert got.count() == expected
        hinted_plan = _plan(bounded_broadcast(tables.zones()).join(tables.zones(), "LocationID"))
        assert "BroadcastHashJoin" not in hinted_plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_group_maxima_without_a_bound_are_checkpointed_and_checked(spark):
    rows = [("a", 1.0), ("a", 3.0), ("a", 3.0), ("b", None), ("c", 2.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = sorted(tuple(r) for r in rows_at_group_max(df, ["g"], "v").collect())
    assert got == [("a", 3.0), ("a", 3.0), ("c", 2.0)]
    attached = sorted(tuple(r) for r in with_group_max(df, ["g"], "v", "top").collect())
    assert attached == [("a", 1.0, 3.0), ("a", 3.0, 3.0), ("a", 3.0, 3.0), ("b", None, None), ("c", 2.0, 2.0)]
