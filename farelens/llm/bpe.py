"""Byte-level BPE encoding by dynamic programming over prefixes, and decoding.

For every prefix of a piece of text the codec stores the one token that ends
the prefix's encoding.  A suffix-linked automaton over the vocabulary lists
the tokens ending at a position; of those, exactly one can follow the token
stored for the prefix before it, which a pair test on the merge ranks tells.
Following the stored tokens back from the end gives the piece's ids, equal to
those that applying the merges in order would give, in linear time.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: The Unicode white space characters.
SPACE = r"\s"

#: How byte-level vocabularies of this kind split text before merging.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^" + SPACE + r"\p{L}\p{N}]+"
    r"|[" + SPACE + r"]+(?![^" + SPACE + r"])|[" + SPACE + r"]+"
)

#: A piece always begins where one space precedes a visible character and ends
#: where a run of letters ends, so text can be cut there first and the cuts
#: remembered: a word, or all else up to the next such space.
CHUNKS = re.compile(r"(?s) ?[A-Za-zÀ-ÖØ-öø-ſ]++(?!\w)|.[^ ]*(?: (?!\S)[^ ]*)*")

#: Chunks whose ids a task remembers, and the longest that it remembers.
REMEMBERED_CHUNKS = 1_000_000
REMEMBERED_CHARS = 64


def byte_alphabet() -> dict[int, int]:
    """Byte to code point: visible Latin-1 characters stand for themselves,
    the other bytes for the code points from 256 on, in order."""
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {b: b for b in visible} | {b: 256 + i for i, b in enumerate(hidden)}


class BytePairCodec:
    """Encodes and decodes text with a byte-level BPE vocabulary file in the
    ``tokenizers`` JSON format (no normaliser, no prefix space)."""

    def __init__(self, definition: str):
        model = json.loads(definition)
        vocabulary: dict[str, int] = model["model"]["vocab"]
        self._alphabet = byte_alphabet()
        to_byte = {chr(c): b for b, c in self._alphabet.items()}
        self._special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self._split_special = (
            re.compile("(" + "|".join(map(re.escape, sorted(self._special, key=len, reverse=True))) + ")")
            if self._special
            else None
        )
        size = max([*vocabulary.values(), *self._special.values()]) + 1
        self._bytes = [b""] * size
        automaton = ahocorasick.Automaton()
        for token, i in vocabulary.items():
            self._bytes[i] = bytes(to_byte[c] for c in token)
            automaton.add_word(token, (i, len(token)))
        automaton.make_automaton()
        self._automaton = automaton
        for token, i in self._special.items():
            self._bytes[i] = token.encode()
        self._merge_rank: dict[tuple[int, int], int] = {}
        self._made_at = [-1] * size  # rank of the merge that makes a token; -1 for single bytes
        self._halves: list[tuple[int, int] | None] = [None] * size
        for rank, merge in enumerate(model["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            a, b, whole = vocabulary[left], vocabulary[right], vocabulary[left + right]
            self._merge_rank[a, b] = rank
            self._made_at[whole], self._halves[whole] = rank, (a, b)
        self._letters = np.array([self._alphabet.get(b, 0) for b in range(255)] + [0], np.uint16)
        self._sizes = [len(b) for b in self._bytes] + [1]  # the last is for the mark between pieces
        self._byte_sizes = np.array(self._sizes[:-1], np.int64)
        self._byte_starts = np.cumsum(self._byte_sizes) - self._byte_sizes
        self._all_bytes = np.frombuffer(b"".join(self._bytes), np.uint8)
        self._fits: dict[int, bool] = {}
        self._chunks: dict[str, bytes] = {}

    def _can_follow(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens gives just these two.

        At any moment one part touches the border from each side.  The pair
        stays apart if no merge of the touching parts comes before the merge
        that takes one of them into a larger part; equal merges apply from
        left to right.
        """
        a_parts = [(left, 1 << 60)]  # parts that touch the border, with the rank that absorbs them
        while (halves := self._halves[a_parts[-1][0]]) is not None:
            a_parts.append((halves[1], self._made_at[a_parts[-1][0]]))
        b_parts = [(right, 1 << 60)]
        while (halves := self._halves[b_parts[-1][0]]) is not None:
            b_parts.append((halves[0], self._made_at[b_parts[-1][0]]))
        i, j, fits = len(a_parts) - 1, len(b_parts) - 1, True
        while True:
            (a, a_until), (b, b_until) = a_parts[i], b_parts[j]
            rank = self._merge_rank.get((a, b))
            if rank is not None and rank < a_until and rank <= b_until:
                fits = False
                break
            if i == 0 and j == 0:
                break
            if a_until <= b_until:
                i -= 1
            else:
                j -= 1
        if len(self._fits) >= 1_000_000:
            self._fits.clear()
        self._fits[left << 20 | right] = fits
        return fits

    def _encode_pieces(self, pieces: list[str]) -> tuple[bytes, np.ndarray]:
        """Packed ids of all pieces, and how many ids each piece has."""
        # 0xFF is no part of UTF-8, so it can part the pieces
        joined = np.frombuffer(b"\xff" + b"\xff".join([p.encode() for p in pieces]), np.uint8)
        letters = self._letters[joined].tobytes().decode("utf-16-le")
        last = [-1] * len(letters)  # -1: nothing before, a piece begins here
        fits, can_follow = self._fits, self._can_follow
        done = 0
        for end, (token, length) in self._automaton.iter(letters):
            if end == done:
                continue
            before = last[end - length]
            if before >= 0:
                known = fits.get(before << 20 | token)
                if not (can_follow(before, token) if known is None else known):
                    continue
            last[end] = token
            done = end
        ids, at, sizes = [], len(letters) - 1, self._sizes
        while at >= 0:
            token = last[at]
            ids.append(token)
            at -= sizes[token]
        found = np.array(ids, np.int64)[::-1]
        begins = np.flatnonzero(found < 0)
        return found[found >= 0].astype("<u4").tobytes(), np.diff(np.append(begins, len(found))) - 1

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        """Packed ids of each chunk."""
        split = [[c] if c.removeprefix(" ").isalpha() else PIECES.findall(c) for c in chunks]
        packed, counts = self._encode_pieces([p for pieces in split for p in pieces])
        borders = [0, *(4 * np.cumsum(counts)[np.cumsum([len(pieces) for pieces in split]) - 1]).tolist()]
        return [packed[a:b] for a, b in zip(borders, borders[1:], strict=False)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        if len(self._chunks) > REMEMBERED_CHUNKS:
            self._chunks.clear()
        known, passing = self._chunks, {}
        split = self._split_special.split if self._split_special else lambda text: [text]
        found = []
        for text in texts:
            parts = []
            for part in split(text):
                if part in self._special:
                    parts.append([part])
                    passing[part] = np.array([self._special[part]], "<u4").tobytes()
                elif part:
                    chunks = CHUNKS.findall(part)
                    parts.append(chunks)
            found.append([c for chunks in parts for c in chunks])
        new = list({c for chunks in found for c in chunks if c not in known and c not in passing})
        for at in range(0, len(new), 4096):
            some = new[at : at + 4096]
            for chunk, ids in zip(some, self._encode_chunks(some), strict=True):
                (known if len(chunk) <= REMEMBERED_CHARS else passing)[chunk] = ids
        if passing:
            return [b"".join([passing[c] if c in passing else self._chunks[c] for c in chunks]) for chunks in found]
        return [b"".join(map(known.__getitem__, chunks)) for chunks in found]

    def decode(self, ids: bytes) -> str:
        """The text of packed ids; bytes that are no UTF-8 become U+FFFD."""
        tokens = np.frombuffer(ids, "<u4")
        sizes = self._byte_sizes[tokens]
        ends = np.cumsum(sizes)
        if not len(tokens):
            return ""
        source = np.repeat(self._byte_starts[tokens] - (ends - sizes), sizes)
        source += np.arange(len(source))
        return self._all_bytes[source].tobytes().decode("utf-8", errors="replace")


def read_vocabulary(path: str) -> str:
    """The vocabulary file's text; the file is read where the job starts."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode_and_decode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Every row of ``docs`` with its text's token ids and their decoding.

    Adds ``token_ids`` (binary: little-endian unsigned 32-bit ids) and
    ``decoded_text``, which replace columns of those names.  A null text is
    taken as empty and gives no ids.  Rows are independent, so repeated rows
    and ids give repeated results and an empty table gives an empty one.

    ``vocabulary`` is the text of a ``tokenizers`` JSON file, a few MB at
    most; it goes to each executor once.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    kept = docs.drop("token_ids", "decoded_text")
    rows = kept.select(F.struct(*[F.col(f"`{c}`") for c in kept.columns]).alias("row"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = BytePairCodec(shared.value)  # goes with the task, and so do the chunks it remembers
        for batch in batches:
            texts = pc.fill_null(batch.column(0).field("text"), "")
            for at in range(0, len(texts), 256):
                ids = codec.encode(texts[at : at + 256].to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[at : at + 256], pa.array(ids, pa.binary()), pa.array(map(codec.decode, ids), pa.string())],
                    names=["row", "token_ids", "decoded_text"],
                )

    schema = StructType([*rows.schema]).add("token_ids", "binary").add("decoded_text", "string")
    return rows.mapInArrow(run, schema).select("row.*", "token_ids", "decoded_text")


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document, its token count and digests of its ids and of their
    decoding: doc_id, n_tokens, ids_sha256, decoded_sha256."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    coded = encode_and_decode(docs, read_vocabulary(path))
    return coded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded_text").cast("binary"), 256).alias("decoded_sha256"),
    )
