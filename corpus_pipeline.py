"""Prepares a table of documents for language-model training.

``documents`` (doc_id, text, lang, source, n_chars) pass through the stages in
order; each works on all that the one before it kept.  The last stage adds the
token ids.  Run with ``run(spark, folder)``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.bpe import encode_and_decode, read_vocabulary
from farelens.llm.decontamination import find_contamination, is_contaminated
from farelens.llm.language_id import UNDETERMINED, fit, identify
from farelens.llm.near_duplicates import drop_near_duplicates
from farelens.sources.workspace import new_run_dir

#: Documents whose best language has a smaller mean probability are rejected.
LEAST_LANGUAGE_SCORE = 0.3


def _packed(docs: DataFrame) -> DataFrame:
    """The documents with all columns but the text in one, ``document``, so that
    no operator can mistake any of them for a column of its own."""
    others = [F.col(_quoted(c)) for c in docs.columns if c != "text"]
    return docs.select("doc_id", "text", "lang", F.struct(*others).alias("document"))


def _unpacked(packed: DataFrame, columns: list[str]) -> list[Column]:
    """``columns`` of the documents as they were before ``_packed``."""
    return [packed["text"] if c == "text" else packed["document"].getField(c).alias(c) for c in columns]


def _quoted(column: str) -> str:
    return f"`{column.replace('`', '``')}`"


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in one of the languages of the table's ``lang`` column.

    Only undetermined texts, which are null or have no letter, are rejected,
    besides nearly even mixtures of four or more languages.  Other mixtures are
    kept, and so are texts in a language that the column does not name.
    """
    judged = identify(_packed(docs), fit(docs))
    known = (F.col("lang_pred") != UNDETERMINED) & (F.col("lang_score") >= LEAST_LANGUAGE_SCORE)
    return judged.where(known).select(*_unpacked(judged, docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates (5-word shingles, a
    similarity of 0.8)."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    found = is_contaminated(find_contamination(_packed(docs), spark.read.parquet(f"{data_dir}/benchmark.parquet")))
    return found.where("NOT contaminated").select(*_unpacked(found, docs.columns))


def add_token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with ``token_ids`` (little-endian unsigned 32-bit) and
    ``n_tokens``, which replace columns of those names.  The vocabulary lies in the folder that TOKENIZER_DIR names.
    A text that its ids do not give back stops the run."""
    coded = encode_and_decode(_packed(docs), read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
    same = F.col("decoded_text").eqNullSafe(F.coalesce("text", F.lit("")))
    n_tokens = F.when(same, (F.octet_length("token_ids") / 4).cast("long")).otherwise(
        F.raise_error(F.lit("token ids do not give back their text")).cast("long")
    )
    kept = [c for c in docs.columns if c not in ("token_ids", "n_tokens")]
    return coded.select(*_unpacked(coded, kept), "token_ids", n_tokens.alias("n_tokens"))


STAGES = [
    ("language ID", keep_known_languages),
    ("MinHash near-dedup", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("BPE encoding and decoding", add_token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass ``documents`` through all stages, writing what each one keeps."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        path = new_run_dir(spark, "corpus_pipeline")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
