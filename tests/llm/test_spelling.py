"""Spelling variants, held against brute force over all pairs of words."""

from __future__ import annotations

import random

import pytest

from farelens.llm.spelling import letter_runs, one_edit_neighbours, spelling_variants


def is_near(a: str, b: str) -> bool:
    """Whether one insertion, deletion or replacement turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def by_brute_force(counts: dict[str, int]) -> list[tuple]:
    forms, near = {}, {w: [v for v in counts if is_near(w, v)] for w in counts}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        forms[word] = best if best and counts[best] >= 2 * counts[word] else None

    def root(word: str) -> str:
        return root(forms[word]) if forms[word] else word

    return sorted((w, forms[w], root(w), n, len(near[w]), counts.get(forms[w])) for w, n in counts.items())


def test_variants_match_brute_force(spark):
    draw = random.Random(3)
    words = {"".join(draw.choice("abé") for _ in range(draw.randint(3, 9))) for _ in range(900)}
    words |= {"long" * 400, "long" * 400 + "x", "long" * 200 + "y" + "long" * 200, "aaaaa", "aaaaaa", "aaaaaaa", "ÿaaaaa"}
    counts = {w: draw.choice([1, 2, 3, 4, 7, 9, 20, 50]) for w in sorted(words)}
    rows = [(w, "extra") for w, n in counts.items() for _ in range(n)] + [(None, "extra")] * 5
    out = spelling_variants(spark.createDataFrame(rows, "word string, n string"))
    kept = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    assert sorted(map(tuple, out.collect()), key=lambda r: r[0]) == by_brute_force(kept)
    assert out.columns == ["word", "form", "root", "n", "n_near", "form_n"]


def test_short_words_and_many_levels(spark):
    words = ["abc", "abd", "ab-", "xbc", "abcd", "bcd", "acd", *("q" * n for n in range(3, 40))]
    found = {tuple(r) for r in one_edit_neighbours(spark.createDataFrame([(w,) for w in words], "word string")).collect()}
    assert found == {(a, b) for a in words for b in words if is_near(a, b)}


def test_no_table_of_words_is_broadcast(spark):
    words = spark.createDataFrame([(w,) for w in ("words", "word", "sword", "swords") for _ in range(3)], "word string")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")  # a broadcast of any row fails
    try:
        found = {r["word"]: r["n_near"] for r in spelling_variants(words, least_length=4).collect()}
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    assert found == {"words": 2, "word": 2, "sword": 2, "swords": 2}


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Été ÀB_c d9e"), (2, None), (3, ""), (4, "…Ω")], "doc_id long, text string")
    assert [tuple(r) for r in letter_runs(docs).collect()] == [(1, "Été"), (1, "Àb"), (1, "c"), (1, "d"), (1, "e")]


def test_no_words_no_variants(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0
    with pytest.raises(ValueError, match="three"):
        spelling_variants(spark.createDataFrame([], "word string"), least_length=2)
