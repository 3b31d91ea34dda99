"""Operators on embeddings, pages and URLs, on rows made up here."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from farelens.llm import neighbours, url_lists, warc


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(900, 9)).round(3)
    rows = [(i, v.tolist()) for i, v in enumerate(points)] + [(2000 + i, points[0].tolist()) for i in range(60)]
    odd = [(3000, None), (3020, [0.0] * 9), (3040, [float("nan")] * 9), (3060, [None] * 9), (None, points[1].tolist()), (3080, [1.0]), rows[40]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=20).collect():
        found[r.query_id].append((r.rank, r.vec_id, r.score))
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    assert set(found) == {i for i, _ in rows if i % 20 == 0}
    hits = 0
    for query, answer in found.items():
        scores = vectors @ vectors[ids == query][0]
        order = [i for i in ids[np.lexsort((ids, -scores.round(9)))] if i != query][:20]
        assert [r for r, *_ in sorted(answer)] == list(range(1, 21))
        hits += len({i for _, i, _ in answer} & set(order))
        assert all(np.isclose(s, scores[ids == i][0]) for _, i, s in answer)
    assert hits >= 0.9 * 20 * len(found)


def test_multi_index_walks_all_cells_in_order():
    rng = np.random.default_rng(0)
    index = neighbours.Index(rng.normal(size=(7, 3)), rng.normal(size=(5, 3)), np.ones(35, int))
    query = rng.normal(size=6)
    sums = ((index.first @ query[:3])[:, None] + index.second @ query[3:]).ravel()
    walked = list(index.walk(query))
    assert sorted(walked) == list(range(35)) and (np.diff(sums[walked]) <= 1e-12).all()


def test_no_vectors_no_neighbours(spark):
    assert neighbours.nearest_neighbours(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0


def test_archived_pages_are_read_from_rebuilt_records(spark, tmp_path, monkeypatch):
    html = ["<p>short</p>", "<p>long</p>" * 20, "<p>long</p>" * 20, None]
    spark.createDataFrame([(i, f"http://a/{i}", h) for i, h in enumerate(html)], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    out = warc.archive_pages(spark, str(tmp_path)).orderBy("page_id").collect()
    payloads = [(h or "").encode() for h in html]
    assert [(r.payload_bytes, r.payload_digest) for r in out] == [(len(p), hashlib.sha256(p).hexdigest()) for p in payloads]
    read = warc.read_archive
    monkeypatch.setattr(warc, "read_archive", lambda *a: read(*a).withColumn("record", F.expr("substring(record, 1, octet_length(record) - 1)")))
    with pytest.raises(Exception, match="incomplete record"):
        warc.archive_pages(spark, str(tmp_path)).collect()


def test_archive_gives_back_every_record(spark, tmp_path):
    long, short = "<p>" + "é" * 100, "<p>"
    rows = [(5, "http://a/x", long), (2, "http://b/", long), (9, None, short), (1, "http://c/\r\nX: y", short), (7, "u", None), (8, "v", ""), (None, "w", long)]
    pages = spark.createDataFrame([(*r, "extra") for r in rows], "page_id long, url string, html string, digest string")
    warc.write_archive(pages, str(tmp_path), "2024-01-01T00:00:00Z")
    out = {r.page_id: r for r in warc.read_archive(spark, str(tmp_path)).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in out.items()} == {
        **{i: ("response", None) for i in (2, 9, 1, 7, 8)}, 5: ("revisit", 2), None: ("revisit", 2)
    }
    assert {i: bytes(r.payload).decode() for i, r in out.items()} == {i: h or "" for i, _, h in rows}
    assert bytes(out[2].record) == out[2].header.encode() + long.encode() + b"\r\n\r\n"
    assert out[1].url == "http://c/%0D%0AX: y" and "Content-Length: 0\r\n" in out[5].header
    assert spark.read.parquet(f"{tmp_path}/payloads").count() == 3


def test_urls_are_judged_by_the_lists_of_their_day(spark):
    def day(n: int) -> datetime:
        return datetime(2024, 1, n)

    changes = [("spam", "Bad.example", True, day(5)), ("spam", "bad.example", False, day(10)), ("spam", "bad.example", True, day(20)),
               ("other", "example", True, day(8)), ("other", "example", True, day(8)), ("spam", None, True, day(1)), ("spam", "bad.example", None, day(6))]
    captures = [(1, "http://www.bad.example/x", day(4)), (2, "https://u@BAD.example.:80/", day(5)), (3, "http://bad.example", day(10)),
                (4, "http://notbad.example2/", day(25)), (5, "http://bad.example/", day(21)), (6, None, day(21)), (7, "http://bad.example/", None), (8, "junk", day(9))]
    rows = spark.createDataFrame([(*c, "mine") for c in captures], "page_id long, url string, fetched_at timestamp, host string")
    out = url_lists.filter_by_lists(rows, spark.createDataFrame(changes, "list_name string, domain string, listed boolean, changed_at timestamp"))
    found = {r.page_id: [m.list_name for m in r.matches] for r in out.collect()}
    assert found == {1: [], 2: ["spam"], 3: ["other"], 4: [], 5: ["other", "spam"], 6: [], 7: [], 8: []}
    assert out.columns == [*rows.columns, "blocked", "matches"]


def test_hosts_of_urls(spark):
    hosts = {
        "http://[2001:DB8::1]/x": "[2001:db8::1]", "https://u:p@[::1]:8080?q": "[::1]", "http://a.example:80/": "a.example", "http://[::1": None,
        "http://b.example./": "b.example", "ftp://:80/": None, "mailto:x@y": None, "": None,
    }
    rows = spark.createDataFrame([(u,) for u in hosts], "url string")
    assert {r[0]: r[1] for r in rows.select("url", url_lists.host_of(F.col("url"))).collect()} == hosts


def test_numeric_hosts_are_told_apart(spark):
    rows = spark.createDataFrame([(1, "http://[2001:db8::1]/"), (2, "http://[2001:db8::2]/")], "page_id long, url string").withColumn("fetched_at", F.lit(datetime(2024, 1, 2)))
    changes = spark.createDataFrame([("spam", "[2001:db8::1]", True, datetime(2024, 1, 1))], "list_name string, domain string, listed boolean, changed_at timestamp")
    assert {r.page_id: r.blocked for r in url_lists.filter_by_lists(rows, changes).collect()} == {1: True, 2: False}


def test_no_captures_no_verdicts_and_no_pages_no_archive(spark, tmp_path):
    captures = spark.createDataFrame([], "url string, fetched_at timestamp")
    assert url_lists.filter_by_lists(captures, spark.createDataFrame([], "list_name string, domain string, listed boolean, changed_at timestamp")).count() == 0
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    assert warc.archive_pages(spark, str(tmp_path)).count() == 0
