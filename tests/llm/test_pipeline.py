"""The corpus pipeline on made-up documents with awkward columns."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import types as T

import corpus_pipeline

ENGLISH = "the quick brown fox jumps over a lazy dog while seven old men watch from their garden and talk about rain in spring".split()
GERMAN = "der schnelle braune fuchs springt über einen faulen hund während sieben alte männer im garten sitzen und vom regen reden".split()


def prose(seed: int, words: list[str], size: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(words) for _ in range(size)) + "."


def test_stages_keep_clean_documents_and_all_columns(spark, tmp_path):
    leak = prose(99, ENGLISH, 30)
    texts = {i: (prose(i, (ENGLISH, GERMAN)[i % 2]), ("en", "de")[i % 2]) for i in range(40)}
    odd = {
        100: (None, "en"), 101: ("", "en"), 102: ("1234 !!", None), 103: (texts[4][0], "en"), 104: (texts[4][0] + " rain", None),
        105: (leak, "en"), 106: (prose(7, ENGLISH, 30_000), "en"), 107: ("Word", None),
    }
    names = ["lang_pred", "n_words", "spans", "contaminated", "decoded_text", "a.b"]
    schema = T.StructType([T.StructField("doc_id", T.LongType()), *[T.StructField(c, T.StringType()) for c in ("text", "lang", *names)]])
    rows = [(i, text, lang, *(f"{c} {i}" for c in names)) for i, (text, lang) in {**texts, **odd}.items()]
    spark.createDataFrame([*rows, rows[0]], schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("item", leak)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.columns == [*schema.names, "token_ids", "n_tokens"]
    found = out.collect()
    assert sorted(r.doc_id for r in found) == sorted([*texts, 106, 107])
    for r in found:
        assert tuple(r)[:-2] == next(row for row in rows if row[0] == r.doc_id)
        assert len(np.frombuffer(r.token_ids, "<u4")) == r.n_tokens > 0
