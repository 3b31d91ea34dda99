"""Token ids of a corpus in compressed, ordered files.

Texts are sorted by document and tokenised, and the ids are written in
sections.  A section has one frequency table, shared by its blocks.  Each block
is entropy-coded on its own by a range asymmetric numeral system of many
interleaved lanes: it carries the lanes' states as a checkpoint to start from
and a checksum, so any number of tasks can decode blocks independently.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelens.sources.workspace import new_run_dir

LANES = 2048
BLOCK_IDS = 1 << 19
#: A section ends with the document that brings it to this many ids.
SECTION_IDS = 1 << 21
#: A lane's state lies between 2**31 and 2**63 and gives off 32 bits at a time.
LOWEST = 1 << 31

#: Texts are cut at spaces, and where a run of Latin letters meets a space or
#: ASCII punctuation; tokenizers that work on words never merge across these.
#: The letter İ is left out, since it becomes two characters in lower case.
CHUNKS = re.compile(r"[A-Za-zÀ-ÖØ-öø-įı-ſ]++(?=[^\w\x80-\U0010ffff]|\Z)|[^ ]+")
REMEMBERED_CHUNKS = 1_000_000
REMEMBERED_CHARS = 64
#: Stands between words that are encoded in one call.
MARK = "\x01"


class WordTokenizer:
    """Encodes texts with a ``tokenizers`` file whose pre-tokenizer drops white
    space, remembering the ids of words."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[str, bytes] = {}
        self._mark = self._tokenizer.encode(MARK, add_special_tokens=False).ids

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Packed ids of each word."""
        if len(self._mark) != 1 or any(MARK in w for w in words):
            return [np.array(e.ids, "<u4").tobytes() for e in self._tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        ids = np.array(self._tokenizer.encode_batch_fast([f" {MARK} ".join(words)], add_special_tokens=False)[0].ids, "<u4")
        marks, packed = (4 * np.flatnonzero(ids == self._mark[0])).tolist(), ids.tobytes()
        return [packed[a:b] for a, b in zip([0, *[m + 4 for m in marks]], [*marks, len(packed)], strict=True)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        if len(self._known) > REMEMBERED_CHUNKS:
            self._known.clear()
        known, passing = self._known, {}
        found = [CHUNKS.findall(text) for text in texts]
        new = list({c for chunks in found for c in chunks if c not in known})
        for at in range(0, len(new), 1000):
            some = new[at : at + 1000]
            for chunk, ids in zip(some, self._encode_words(some), strict=True):
                (known if len(chunk) <= REMEMBERED_CHARS else passing)[chunk] = ids
        if passing:
            return [b"".join([passing[c] if c in passing else known[c] for c in chunks]) for chunks in found]
        return [b"".join(map(known.__getitem__, chunks)) for chunks in found]


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)  # a worker's later tasks find the words of the earlier ones


@dataclass
class Table:
    """Static frequencies that add up to ``2**bits``, and their running sums."""

    symbols: np.ndarray
    frequencies: np.ndarray
    bits: int

    @classmethod
    def of(cls, ids: np.ndarray) -> tuple[Table, np.ndarray]:
        """The table of some ids, and each id's place in it."""
        counts = np.bincount(ids)
        symbols = np.flatnonzero(counts)
        places, counts = (np.cumsum(counts > 0) - 1)[ids], counts[symbols]
        bits = max(16, int(len(symbols)).bit_length() + 2)
        spare = (1 << bits) - len(symbols)  # every symbol has a frequency of one at least
        frequencies = 1 + (counts * spare // counts.sum())
        frequencies[counts.argmax()] += (1 << bits) - frequencies.sum()
        return cls(symbols, frequencies.astype(np.uint64), bits), places

    @property
    def below(self) -> np.ndarray:
        return np.cumsum(self.frequencies) - self.frequencies


def encode_block(places: np.ndarray, table: Table) -> tuple[bytes, bytes]:
    """The lanes' last states and the words that they gave off, in the order
    in which decoding takes them in."""
    steps = -(-len(places) // LANES)
    grid = np.zeros(steps * LANES, np.int64)
    grid[: len(places)] = places
    frequency, below = table.frequencies[grid].reshape(steps, LANES), table.below[grid].reshape(steps, LANES)
    state, words = np.full(LANES, LOWEST, np.uint64), []
    bits, limit, half = np.uint64(table.bits), np.uint64(63 - table.bits), np.uint64(32)
    for f, c in zip(frequency[::-1], below[::-1], strict=True):
        full = state >= f << limit
        words.append(state[full].astype("<u4"))
        state[full] >>= half
        quotient, rest = np.divmod(state, f)
        state = (quotient << bits) + rest + c
    return state.astype("<u8").tobytes(), b"".join(w.tobytes() for w in reversed(words))


def decode_block(count: int, checkpoint: bytes, words: bytes, table: Table) -> np.ndarray:
    """The places of a block's ids in the table."""
    steps = -(-count // LANES)
    state, stream = np.frombuffer(checkpoint, "<u8").astype(np.uint64), np.frombuffer(words, "<u4")
    place_of = np.repeat(np.arange(len(table.symbols)), table.frequencies.astype(np.int64))
    out, at, below = np.empty((steps, LANES), np.int64), 0, table.below
    bits, mask, half = np.uint64(table.bits), np.uint64((1 << table.bits) - 1), np.uint64(32)
    for row in out:
        low = state & mask
        row[:] = place_of[low]
        state = table.frequencies[row] * (state >> bits) + low - below[row]
        empty = np.flatnonzero(state < LOWEST)
        state[empty] = (state[empty] << half) | stream[at : at + len(empty)]
        at += len(empty)
    return out.reshape(-1)[:count]


BLOCKS = "array<struct<n_ids: long, crc32: long, checkpoint: binary, words: binary>>"


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Write the ids of every row of ``docs`` (doc_id, text), each document
    followed by ``end_id``, in ascending doc_id order.

    Null ids come first; rows with the same doc_id are ordered by a hash of
    their text.  A null text has the end id only.  ``tokenizer`` is the text
    of a ``tokenizers`` JSON file.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer)
    ordered = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("tie", F.xxhash64("text"))
    ordered = ordered.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, number = _tokenizer(shared.value), TaskContext.get().partitionId(), 0
        doc_ids: list[pa.Array] = []
        ids: list[bytes] = []
        waiting = 0

        def section() -> pa.RecordBatch:
            values = np.frombuffer(b"".join(ids), "<u4")
            table, places = Table.of(values)
            blocks = []
            for at in range(0, len(values), BLOCK_IDS):
                checkpoint, words = encode_block(places[at : at + BLOCK_IDS], table)
                some = values[at : at + BLOCK_IDS]
                blocks.append({"n_ids": len(some), "crc32": zlib.crc32(some), "checkpoint": checkpoint, "words": words})
            columns = {
                "part": [part],
                "section": [number],
                "doc_ids": [pa.concat_arrays(doc_ids).to_pylist()],
                "doc_sizes": [[len(x) // 4 for x in ids]],
                "symbols": [table.symbols.astype("<u4").tobytes()],
                "frequencies": [table.frequencies.astype("<u4").tobytes()],
                "blocks": [blocks],
            }
            return pa.RecordBatch.from_pydict(columns, schema=section_schema)

        section_schema = pa.schema(
            [("part", pa.int32()), ("section", pa.int32()), ("doc_ids", pa.list_(id_type)), ("doc_sizes", pa.list_(pa.int64()))]
            + [("symbols", pa.binary()), ("frequencies", pa.binary())]
            + [("blocks", pa.list_(pa.struct([("n_ids", pa.int64()), ("crc32", pa.int64()), ("checkpoint", pa.binary()), ("words", pa.binary())])))]
        )
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                some = batch.slice(at, 256)
                coded = [x + end for x in tokenizer.encode(some.column(1).to_pylist())]
                doc_ids.append(some.column(0))
                ids += coded
                waiting += sum(map(len, coded)) // 4
                if waiting >= SECTION_IDS:
                    yield section()
                    number += 1
                    doc_ids, ids, waiting = [], [], 0
        if ids:
            yield section()

    id_type = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[dict(ordered.dtypes)["doc_id"]]
    kind = dict(ordered.dtypes)["doc_id"]
    schema = (
        f"part int, section int, doc_ids array<{kind}>, doc_sizes array<long>, symbols binary, frequencies binary, blocks {BLOCKS}"
    )
    ordered.select("doc_id", "text").mapInArrow(run, schema).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of ``path`` in no fixed order: doc_id, start (ids of all
    documents before it), n_tokens and token_ids (little-endian unsigned
    32-bit).  Reading fails if a block does not match its checksum."""
    stored = spark.read.parquet(path)
    sizes = stored.select("part", "section", F.aggregate("doc_sizes", F.lit(0).cast("long"), lambda a, b: a + b).alias("size"))

    def before(*keys: str) -> Window:
        return Window.partitionBy(*keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, -1)

    # files are few, so one task can add them up; sections are added up file by file
    parts = sizes.groupBy("part").agg(F.sum("size").alias("size"))
    parts = parts.select("part", F.coalesce(F.sum("size").over(before("part")), F.lit(0)).alias("part_start"))
    sections = sizes.select("part", "section", F.coalesce(F.sum("size").over(before("part", "section")), F.lit(0)).alias("start"))
    starts = sections.join(parts, "part").select("part", "section", (F.col("part_start") + F.col("start")).alias("section_start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                one = {name: batch.column(name)[i] for name in batch.schema.names}
                frequencies = np.frombuffer(one["frequencies"].as_py(), "<u4").astype(np.uint64)
                symbols = np.frombuffer(one["symbols"].as_py(), "<u4")
                table = Table(symbols, frequencies, int(frequencies.sum()).bit_length() - 1)
                blocks = []
                for block in one["blocks"].as_py():
                    ids = table.symbols[decode_block(block["n_ids"], block["checkpoint"], block["words"], table)]
                    if zlib.crc32(ids) != block["crc32"]:
                        raise ValueError(f"damaged block in part {one['part']}, section {one['section']}")
                    blocks.append(ids)
                ids = np.concatenate(blocks)
                sizes = one["doc_sizes"].values.to_numpy()
                ends = np.cumsum(sizes)
                packed = [ids[a:b].tobytes() for a, b in zip((ends - sizes).tolist(), ends.tolist(), strict=True)]
                n = len(sizes)
                yield pa.RecordBatch.from_arrays(
                    [
                        one["doc_ids"].values,
                        pa.array(np.full(n, one["part"].as_py()), pa.int32()),
                        pa.array(np.full(n, one["section"].as_py()), pa.int32()),
                        pa.array(ends - sizes),
                        pa.array(sizes),
                        pa.array(packed, pa.binary()),
                    ],
                    names=["doc_id", "part", "section", "start", "n_tokens", "token_ids"],
                )

    schema = StructType().add("doc_id", stored.schema["doc_ids"].dataType.elementType)
    schema = schema.add("part", "integer").add("section", "integer").add("start", "long").add("n_tokens", "long").add("token_ids", "binary")
    return (
        stored.mapInArrow(run, schema)
        .join(F.broadcast(starts), ["part", "section"])  # one short row for each two million ids
        .select("doc_id", (F.col("section_start") + F.col("start")).alias("start"), "n_tokens", "token_ids")
    )


def token_file_contents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, output: str | None = None) -> DataFrame:
    """Write the ids of all documents, with end id 2, and read them back:
    doc_id, start, n_tokens, ids_crc32."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        tokenizer = f.read()
    path = output or new_run_dir(spark, "token_files")
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), path, tokenizer, end_id=2)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))
