"""Finds benchmark text inside training documents with an FM-index.

The documents are indexed shard by shard: the Burrows-Wheeler transform of all
words of a shard in a wavelet matrix, with every sixteenth suffix position
kept.  The benchmark's windows are searched backwards, all at once, and their
occurrences, walked back to the nearest kept position, merge into the spans to
remove.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.words import ALPHANUMERIC, LOWER, text_buffer, word_hashes, word_spans
from farelens.sources.workspace import new_run_dir

#: Words in a window; a shorter benchmark text is one window.
WINDOW_WORDS = 13
#: Benchmark text that tasks hold at a time; more is searched in several passes.
BENCHMARK_BYTES = 16_000_000
#: Text that one index covers; a longer document has an index of its own.
SHARD_BYTES = 4_000_000
#: One suffix position in so many is kept.
KEPT_POSITIONS = 16
#: Numbers in an indexed shard: its end, a break after each text, then words.
END, BREAK, FIRST_WORD = 0, 1, 2


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes in order.  ``text`` ends with its only
    zero.

    Suffixes are sorted by as many numbers as fit into 64 bits; those that tie
    are then sorted by twice as many, and so on, until none do.
    """
    n = len(text)
    bits = int(text.max()).bit_length() or 1
    length = 63 // bits
    key = np.zeros(n, np.int64)
    for i in range(length):
        key <<= bits
        key[: max(0, n - i)] |= text[i:]
    order, rank, slots = np.empty(n, np.int64), np.empty(n, np.int64), np.arange(n)
    suffixes = slots
    while len(slots):
        by_key = np.argsort(key)
        key, suffixes = key[by_key], suffixes[by_key]
        order[slots] = suffixes
        first = np.concatenate([[True], key[1:] != key[:-1], [True]])
        # suffixes that tie share the rank of the first of them
        rank[suffixes] = slots[np.maximum.accumulate(np.where(first[:-1], np.arange(len(slots)), 0))]
        slots = slots[~(first[:-1] & first[1:])]
        suffixes = order[slots]
        key = rank[suffixes] * n + rank[np.minimum(suffixes + length, n - 1)]
        length *= 2
    return order


class WaveletMatrix:
    """Counts the occurrences of a value before a position."""

    def __init__(self, values: np.ndarray):
        highest = int(values.max(initial=0))
        self._zeros = []
        self._bits = range(max(1, highest.bit_length()) - 1, -1, -1)
        for bit in self._bits:
            ones = (values >> bit) & 1 == 1
            zeros = np.zeros(len(values) + 1, np.int32)
            np.cumsum(~ones, out=zeros[1:])
            self._zeros.append(zeros)
            values = np.concatenate([values[~ones], values[ones]])
        self._begin = self._descend(np.arange(highest + 1), np.zeros(highest + 1, np.int64))

    def _descend(self, value: np.ndarray, position: np.ndarray) -> np.ndarray:
        for bit, zeros in zip(self._bits, self._zeros, strict=True):
            before = zeros[position]
            position = np.where((value >> bit) & 1 == 1, zeros[-1] + position - before, before)
        return position

    def rank(self, value: np.ndarray, end: np.ndarray) -> np.ndarray:
        return self._descend(value, end) - self._begin[value]


class FmIndex:
    """Searches a sequence of numbers that ends with its only ``END``."""

    def __init__(self, text: np.ndarray):
        order = suffix_array(text)
        self._last = text[order - 1]  # the number before each suffix
        self._ranks = WaveletMatrix(self._last)
        self._first = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self._kept = np.where(order % KEPT_POSITIONS == 0, order, -1)

    def __len__(self) -> int:
        return len(self._last)

    def _back(self, value: np.ndarray, row: np.ndarray) -> np.ndarray:
        return self._first[value] + self._ranks.rank(value, row)

    def search(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows from .. to of the suffixes that begin with each pattern, the
        patterns being right-aligned in their matrix and made of numbers that
        the text has."""
        low, high = self._first[patterns[:, -1]], self._first[patterns[:, -1] + 1]
        for i in range(2, patterns.shape[1] + 1):
            going = np.flatnonzero((lengths >= i) & (low < high))
            value = patterns[going, -i]
            low[going], high[going] = self._back(value, low[going]), self._back(value, high[going])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Where the suffixes of these rows start."""
        found, steps = self._kept[rows], 0
        going = np.flatnonzero(found < 0)
        rows = rows[going]
        while len(going):
            steps += 1
            rows = self._back(self._last[rows], rows)
            kept = self._kept[rows]
            found[going[kept >= 0]] = kept[kept >= 0] + steps
            going, rows = going[kept < 0], rows[kept < 0]
        return found


@dataclass
class Windows:
    """Distinct windows of some benchmark texts."""

    vocabulary: np.ndarray  # sorted word hashes
    patterns: np.ndarray  # right-aligned places of each window's words in the vocabulary
    lengths: np.ndarray
    items: list[list[str]]  # ids of the texts that have each window


def cut_windows(items: list[tuple[str, str]], size: int = WINDOW_WORDS) -> Windows:
    """The windows of (id, text) pairs; a text without words has none."""
    data, offsets = text_buffer(pa.array([text for _, text in items], pa.string()))
    data = LOWER[data]
    starts, ends = word_spans(data, offsets, ALPHANUMERIC)
    vocabulary, numbers = np.unique(word_hashes(data, starts, ends), return_inverse=True)
    borders = np.searchsorted(starts, offsets)
    found: dict[tuple[int, ...], set[str]] = {}
    for (item, _), a, b in zip(items, borders, borders[1:], strict=False):
        words = numbers[a:b].tolist()
        for i in range(max(1, len(words) - size + 1) if words else 0):
            found.setdefault(tuple(words[i : i + size]), set()).add(item)
    patterns = np.array([[0] * (size - len(w)) + list(w) for w in found], np.int64).reshape(-1, size)
    return Windows(vocabulary, patterns, np.array([len(w) for w in found], np.int64), [sorted(x) for x in found.values()])


def index_shard(hashes: np.ndarray, offsets: np.ndarray) -> tuple[FmIndex, np.ndarray, np.ndarray]:
    """The index of all words of some texts, the sorted word hashes (a word's
    number is its place there + ``FIRST_WORD``) and where each word stands in
    the indexed sequence."""
    vocabulary, numbers = np.unique(hashes, return_inverse=True)
    counts = np.diff(offsets)
    positions = np.arange(len(hashes)) + np.repeat(np.arange(len(counts)), counts)
    text = np.full(len(hashes) + len(counts) + 1, BREAK)
    text[positions] = numbers + FIRST_WORD
    text[-1] = END
    return FmIndex(text), vocabulary, positions


def find_windows(hashes: np.ndarray, offsets: np.ndarray, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """Occurrences of windows in texts given as word hashes: the first word
    of each, and its window."""
    if not len(hashes) or not len(windows.patterns):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    index, vocabulary, positions = index_shard(hashes, offsets)
    place = np.minimum(np.searchsorted(vocabulary, windows.vocabulary), len(vocabulary) - 1)
    absent = vocabulary[place] != windows.vocabulary
    possible = np.ones(len(windows.patterns), bool)
    for i in range(1, windows.patterns.shape[1] + 1):
        possible &= ~absent[windows.patterns[:, -i]] | (windows.lengths < i)
    possible = np.flatnonzero(possible)
    low, high = index.search(place[windows.patterns[possible]] + FIRST_WORD, windows.lengths[possible])
    counts = high - low
    rows = np.arange(counts.sum()) + np.repeat(low - (np.cumsum(counts) - counts), counts)
    return np.searchsorted(positions, index.locate(rows)), np.repeat(possible, counts)


SPANS = "array<struct<first_word: int, end_word: int, start_byte: int, end_byte: int>>"


def _search_texts(texts: pa.Array, windows: Windows) -> tuple[np.ndarray, list[list[tuple]], list[list[str]]]:
    """Word counts, merged spans and benchmark ids of each text."""
    data, offsets = text_buffer(texts)
    data = LOWER[data]
    starts, ends = word_spans(data, offsets, ALPHANUMERIC)
    borders = np.searchsorted(starts, offsets)
    first, window = find_windows(word_hashes(data, starts, ends), borders, windows)
    text_of = np.searchsorted(borders, first, side="right") - 1
    spans: list[list[tuple]] = [[] for _ in texts]
    items: list[list[str]] = [[] for _ in texts]
    order = np.lexsort((first, text_of))
    cuts = np.flatnonzero(np.diff(text_of[order])) + 1
    for group in np.split(order, cuts) if len(order) else []:
        i = int(text_of[group[0]])
        begin, end = first[group], np.maximum.accumulate(first[group] + windows.lengths[window[group]])
        new = np.concatenate([[True], begin[1:] > end[:-1]])
        last = np.append(np.flatnonzero(new)[1:], len(new)) - 1
        for a, b in zip(begin[new].tolist(), end[last].tolist(), strict=True):
            spans[i].append(
                (a - int(borders[i]), b - int(borders[i]), int(starts[a] - offsets[i]), int(ends[b - 1] - offsets[i]))
            )
        items[i] = sorted({x for w in np.unique(window[group]).tolist() for x in windows.items[w]})
    return np.diff(borders), spans, items


def _shards(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch, cut where their texts reach ``SHARD_BYTES``."""
    begins = text_buffer(batch.column("row").field("text"))[1][:-1]
    cuts = np.flatnonzero(np.diff(begins // SHARD_BYTES, prepend=-1)).tolist()
    for a, b in zip(cuts, [*cuts[1:], batch.num_rows], strict=True):
        yield batch.slice(a, b - a)


def _merged(spans: list[tuple]) -> list[tuple]:
    out: list[tuple] = []
    for s in sorted(spans):
        if out and s[0] <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], s[1]), out[-1][2], max(out[-1][3], s[3]))
        else:
            out.append(s)
    return out


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every row of ``docs`` with what its text shares with ``benchmark``
    (item_id, text).

    Adds ``n_words``, ``spans`` (merged word and byte ranges that any window
    of the benchmark covers) and ``items`` (ids of the benchmark texts with a
    window in the document, as sorted text); columns of those names are
    replaced.  Words are runs of digits, letters and non-ASCII characters,
    with A-Z lower-cased.  Texts that are null or without words have no words,
    no spans and no windows.  Rows of the benchmark that share an id count as
    one item; a null id is ''.
    """
    spark = docs.sparkSession
    kept = docs.drop("n_words", "spans", "items")
    found = kept.select(
        F.struct(*[F.col(f"`{c}`") for c in kept.columns]).alias("row"),
        F.lit(0).cast("long").alias("n_words"),
        F.expr(f"cast(array() as {SPANS})").alias("spans"),
        F.expr("cast(array() as array<string>)").alias("items"),
    )
    texts = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text").dropna()
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = size // BENCHMARK_BYTES + 1
    for i in range(passes):
        some = texts.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i).collect()
        windows = spark.sparkContext.broadcast(cut_windows([(r["item_id"], r["text"]) for r in some]))

        def run(batches: Iterator[pa.RecordBatch], windows=windows) -> Iterator[pa.RecordBatch]:
            for batch in (shard for whole in batches for shard in _shards(whole)):
                counts, spans, items = _search_texts(batch.column("row").field("text"), windows.value)
                if passes > 1:
                    names = ("first_word", "end_word", "start_byte", "end_byte")
                    before = [[tuple(s[n] for n in names) for s in x] for x in batch.column("spans").to_pylist()]
                    spans = [_merged(a + b) for a, b in zip(before, spans, strict=True)]
                    items = [sorted({*a, *b}) for a, b in zip(batch.column("items").to_pylist(), items, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row"), pa.array(counts, pa.int64())]
                    + [pa.array(x, batch.schema.field(n).type) for n, x in (("spans", spans), ("items", items))],
                    names=["row", "n_words", "spans", "items"],
                )

        found = found.mapInArrow(run, found.schema)
        if i < passes - 1:  # so that a task holds the windows of one pass only
            path = new_run_dir(spark, "decontamination")
            found.write.parquet(path)
            found = spark.read.parquet(path)
    return found.select("row.*", "n_words", "spans", "items")


def is_contaminated(docs: DataFrame) -> DataFrame:
    """Adds ``n_hit``, the words that benchmark windows cover, and
    ``contaminated``: at least a twentieth of a document's words are hit."""
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end_word"] - s["first_word"])
    return docs.withColumn("n_hit", hit).withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark text in every document: doc_id, n_words, n_hit, n_items,
    items_sha256 (of the comma-joined ids), contaminated."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = is_contaminated(find_contamination(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )
