"""Language identification of running text, word by word.

A linear-chain conditional random field labels every word with a language.
Words are described by their character 3-grams, their endings and their place
in a lexicon of frequent words; learned transitions tell how readily a text
switches language.  Forward-backward gives each word's probabilities, so mixed
texts are labelled where they switch, and their mean is the text's language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelens.llm.words import LOWER, doc_remainder, text_buffer, word_hashes, word_spans

#: Letters: a-z and every byte of a non-ASCII character.
LETTERS = np.zeros(256, dtype=bool)
LETTERS[97:123] = True
LETTERS[128:] = True

GRAM_ROWS = 1 << 15
#: Words that occur this often in the training sample make up the lexicon.
LEXICON_COUNT = 5
#: Mean length, in words, of the runs that training texts are mixed from.
RUN_WORDS = 15
#: Steps that forward-backward takes one after another; blocks of so many
#: words are worked on side by side.
BLOCK = 64

UNDETERMINED = "und"


@dataclass
class Words:
    """Features of the words of some texts."""

    grams: np.ndarray  # table row of the 3-gram ending at each byte of a word
    begins: np.ndarray  # where each word begins in ``grams``
    hashes: np.ndarray
    offsets: np.ndarray  # first word of each text, and the number of words
    has_letter: np.ndarray  # whether each text has a letter


def describe(texts: pa.Array) -> Words:
    data, offsets = text_buffer(texts)
    data = LOWER[data]
    starts, ends = word_spans(data, offsets, LETTERS)
    # lower-case the accented capitals of Latin-1, two bytes each in UTF-8
    capital = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)) + 1
    data[capital] += 32
    lengths = ends - starts
    begins = np.cumsum(lengths) - lengths
    letters = data[LETTERS[data]].astype(np.uint32)
    before = np.concatenate([[0], letters[:-1]]).astype(np.uint32)
    before2 = np.concatenate([[0], before[:-1]]).astype(np.uint32)
    before[begins] = 0
    before2[begins] = 0
    before2[begins[lengths > 1] + 1] = 0
    grams = (letters * np.uint32(0x9E3779B1) + before * np.uint32(0x85EBCA77) + before2 * np.uint32(0xC2B2AE3D)) >> np.uint32(17)
    ascii_letters = np.concatenate([[0], np.cumsum((data >= 97) & (data < 123))])[offsets]
    has_letter = np.diff(ascii_letters) > 0
    for i in np.flatnonzero(~has_letter & (np.diff(offsets) > 0)):
        has_letter[i] = any(map(str.isalpha, texts[int(i)].as_py()))
    return Words(grams.astype(np.int64), begins, word_hashes(data, starts, ends), np.searchsorted(starts, offsets), has_letter)


@dataclass
class Model:
    languages: list[str]
    lexicon: np.ndarray  # sorted hashes of frequent words
    grams: np.ndarray  # weights of each 3-gram row for each language
    endings: np.ndarray
    words: np.ndarray  # weights of each lexicon word; the last row is for other words
    switches: np.ndarray  # log weights of moving from one language to another

    def lexicon_rows(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.lexicon):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.lexicon, hashes), len(self.lexicon) - 1)
        return np.where(self.lexicon[at] == hashes, at, len(self.lexicon))

    def scores(self, words: Words) -> np.ndarray:
        """Weight of each language for each word on its own."""
        last = np.append(words.begins[1:], len(words.grams)) - 1
        return (
            np.add.reduceat(self.grams[words.grams], words.begins, axis=0)
            + self.endings[words.grams[last]]
            + self.words[self.lexicon_rows(words.hashes)]
        )


def _scaled(x: np.ndarray, axes: int | tuple[int, ...]) -> np.ndarray:
    return x / x.sum(axis=axes, keepdims=True)


def forward_backward(scores: np.ndarray, first: np.ndarray, switches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's language probabilities, and the expected number of moves
    between languages.  ``first`` marks the first word of each text.

    The chain is cut into blocks.  The product of a block's step matrices is
    the same whatever comes before, so all blocks are multiplied out side by
    side, then linked, then filled in; the result is that of one long pass.
    """
    n, k = scores.shape
    blocks = -(-n // BLOCK)
    emit = np.ones((blocks * BLOCK, k), np.float32)
    emit[:n] = np.exp(scores - scores.max(axis=1, keepdims=True))
    start = np.ones(blocks * BLOCK, bool)
    start[:n] = first
    emit = emit.reshape(blocks, BLOCK, k)
    start = start.reshape(blocks, BLOCK)
    move = np.exp(switches).astype(np.float32)

    def step(state: np.ndarray, t: int) -> np.ndarray:
        """Rows of languages before word t, moved on to word t."""
        moved = (state.reshape(-1, k) @ move).reshape(state.shape)
        fresh = start[:, t].reshape(-1, *[1] * (state.ndim - 1))
        return np.where(fresh, state.sum(axis=-1, keepdims=True), moved) * emit[:, t].reshape(blocks, *[1] * (state.ndim - 2), k)

    products = np.broadcast_to(np.eye(k, dtype=np.float32), (blocks, k, k))
    for t in range(BLOCK):
        products = _scaled(step(products, t), (1, 2))
    enter = np.full((blocks, k), 1 / k, np.float32)  # state before each block
    leave = np.full((blocks, k), 1 / k, np.float32)  # weight of all that comes after it
    for b in range(1, blocks):
        x = enter[b - 1] @ products[b - 1]
        enter[b] = x / x.sum()
    for b in range(blocks - 2, -1, -1):
        x = products[b + 1] @ leave[b + 1]
        leave[b] = x / x.sum()
    ahead = np.empty((BLOCK + 1, blocks, k), np.float32)
    ahead[0] = enter
    for t in range(BLOCK):
        ahead[t + 1] = _scaled(step(ahead[t], t), 1)
    behind = leave
    found = np.empty((blocks, BLOCK, k), np.float32)
    moves = np.zeros((k, k))
    for t in range(BLOCK - 1, -1, -1):
        found[:, t] = _scaled(ahead[t + 1] * behind, 1)
        here = emit[:, t] * behind
        back = here @ move.T
        inner = ~start[:, t]
        total = (ahead[t] * back).sum(axis=1)[inner, None]
        moves += (ahead[t][inner] / total).T @ here[inner]
        behind = _scaled(np.where(start[:, t, None], here.sum(axis=1, keepdims=True), back), 1)
    return found.reshape(-1, k)[:n], moves * move


def train(texts: list[str], languages: list[str], steps: int = 20, seed: int = 0) -> Model:
    """Fit the field to texts of known languages by gradient ascent.

    Runs of words from different texts are strung together, so the field sees
    texts that switch language and learns how to tell where.
    """
    names = sorted(set(languages))
    words = describe(pa.array(texts, pa.string()))
    sizes = np.diff(words.offsets)
    truth = np.repeat([names.index(x) for x in languages], sizes)
    k, n = len(names), len(truth)
    seen, counts = np.unique(words.hashes, return_counts=True)
    lexicon = seen[counts >= LEXICON_COUNT]
    shapes = [(GRAM_ROWS, k), (GRAM_ROWS, k), (len(lexicon) + 1, k), (k, k)]
    weights = [np.zeros(s, np.float32) for s in shapes]
    model = Model(names, lexicon, *weights)
    if not n:
        return model

    random = np.random.default_rng(seed)
    cuts = np.union1d(np.flatnonzero(random.random(n) < 1 / RUN_WORDS), words.offsets[:-1][sizes > 0])
    runs = np.split(np.arange(n), cuts[cuts > 0])
    order = np.concatenate([runs[i] for i in random.permutation(len(runs))])
    first = np.zeros(n, bool)
    first[0] = True
    gold = np.eye(k, dtype=np.float32)[truth]
    gold_moves = np.zeros((k, k))
    np.add.at(gold_moves, (truth[order][:-1], truth[order][1:]), 1)
    lengths = np.diff(np.append(words.begins, len(words.grams)))
    last = words.begins + lengths - 1
    rows = model.lexicon_rows(words.hashes)
    means = [np.zeros(s) for s in shapes]
    squares = [np.zeros(s) for s in shapes]
    for i in range(1, steps + 1):
        found, moves = forward_backward(model.scores(words)[order], first, model.switches)
        error = np.empty_like(gold)
        error[order] = gold[order] - found
        per_letter = np.repeat(error, lengths, axis=0)

        def gather(index: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
            return np.stack([np.bincount(index, values[:, j], size) for j in range(k)], axis=1)

        slopes = [
            gather(words.grams, per_letter, GRAM_ROWS),
            gather(words.grams[last], error, GRAM_ROWS),
            gather(rows, error, len(lexicon) + 1),
            gold_moves - moves,
        ]
        for weight, slope, mean, square in zip(weights, slopes, means, squares, strict=True):
            slope = slope / n - 1e-6 * weight
            mean += 0.1 * (slope - mean)
            square += 0.05 * (slope**2 - square)
            weight += 0.1 * (mean / (1 - 0.9**i)) / (np.sqrt(square / (1 - 0.95**i)) + 1e-7)
    return model


def training_sample(docs: DataFrame, language: str, docs_per_language: int, max_chars: int) -> tuple[list[str], list[str]]:
    """At most ``docs_per_language`` distinct texts for each language, with
    their languages, picked by a hash of their text among those of at most
    ``max_chars`` characters."""
    known = docs.select("text", F.col(language).alias("language")).where(
        "text IS NOT NULL AND language IS NOT NULL"
    ).where(F.length("text") <= max_chars)
    # repeats collapse as hashes, so that no whole text is shuffled for them
    hashed = known.withColumn("hash", F.xxhash64("text"))
    mixed = Window.partitionBy("language").orderBy("hash")
    places = hashed.select("language", "hash").distinct().withColumn("place", F.row_number().over(mixed))
    picked = F.broadcast(places.where(F.col("place") <= docs_per_language))
    rows = hashed.join(picked, ["language", "hash"]).select("language", "hash", "text").distinct().orderBy("language", "hash").collect()
    return [r["text"] for r in rows], [r["language"] for r in rows]


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """Every row of ``docs`` with ``lang_pred`` and ``lang_score``, the mean
    probability of that language over the words of the whole text.

    A null text, one without a letter, or any text when the model knows no
    language is ``und`` with score 0.  Columns of those names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop("lang_pred", "lang_score")
    rows = kept.select(F.struct(*[F.col(f"`{c}`") for c in kept.columns]).alias("row"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                names, scores = predict(shared.value, part.column(0).field("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                    names=["row", "lang_pred", "lang_score"],
                )

    schema = StructType([*rows.schema]).add("lang_pred", "string").add("lang_score", "double")
    return rows.mapInArrow(run, schema).select("row.*", "lang_pred", "lang_score")


def label_words(model: Model, words: Words) -> np.ndarray:
    """Language probabilities of every word."""
    if not len(words.hashes):
        return np.empty((0, len(model.languages)))
    first = np.zeros(len(words.hashes), bool)
    first[words.offsets[:-1][np.diff(words.offsets) > 0]] = True
    return forward_backward(model.scores(words), first, model.switches)[0]


def predict(model: Model, texts: pa.Array) -> tuple[list[str], np.ndarray]:
    """The language of each text and its mean probability."""
    n = len(texts)
    names, scores = [UNDETERMINED] * n, np.zeros(n)
    if not model.languages or not n:
        return names, scores
    words = describe(texts)
    found, offsets = label_words(model, words), words.offsets
    known = np.flatnonzero((np.diff(offsets) > 0) & words.has_letter)
    for i in known:
        mean = found[offsets[i] : offsets[i + 1]].mean(axis=0, dtype=np.float64)
        names[i] = model.languages[int(mean.argmax())]
        scores[i] = min(1.0, float(mean.max()))
    return names, scores


def fit(docs: DataFrame, language: str = "lang", docs_per_language: int = 60, max_chars: int = 20_000) -> Model:
    """A model of the languages in ``docs``, from a bounded sample of rows
    whose ``language`` is known."""
    return train(*training_sample(docs, language, docs_per_language, max_chars))


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, never learned from."""
    return doc_remainder(doc_id, 4) == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the documents that are
    not held out: doc_id, held_out, lang_pred, score."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = fit(docs.where(~held_out(F.col("doc_id"))))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", F.col("lang_score").alias("score")
    )
