"""Scores texts with a log-bilinear neural language model.

The model predicts a word's unit from the units of the two words before it.
Every word that training meets often enough to learn from is a unit of its
own, so the vocabulary grows with the documents; rarer words share units by
their endings, and their counts in the training documents tell them apart
there.  Every document takes part in training: tasks start from the same
weights, run noise-contrastive estimation over their own documents, and each
unit's results are averaged over the tasks that met it.

Scores are normalised.  Units are dealt into classes by frequency, and a
unit's probability is that of its class times its own within the class, so a
token needs sums over the classes and over one class only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.words import LOWER, NOT_SPACE, doc_remainder, text_buffer, word_hashes, word_spans
from farelens.sources.workspace import new_run_dir

#: Words that occur so often in training have vectors of their own.
LEAST_COUNT = 20
#: Units for all rarer words that share an ending.
ENDING_UNITS = 256
DIMENSIONS = 24
#: Columns of the weights: a unit's vectors as the word before, as the word two
#: before and as the predicted one, the last with its bias.
ONE, TWO, OUTCOME = slice(0, DIMENSIONS), slice(DIMENSIONS, 2 * DIMENSIONS), slice(2 * DIMENSIONS, 3 * DIMENSIONS + 1)
COLUMNS = OUTCOME.stop
#: Tokens to a training step, and noise words that they share.
STEP_TOKENS = 2048
NOISE = 64
#: Tokens that one task trains on: enough to learn from, and to keep the weights
#: that it sends small beside the texts that it reads.
TASK_TOKENS = 16_000_000
#: Units whose weights travel together when tasks are averaged, and how many
#: tasks' weights are averaged at a time.
BLOCK = 4096
MERGED = 64
#: Numbers worked on at a time, so that they stay in the CPU's cache.
SLICE = 1 << 16
#: Stands for the end of a text, which is a token of its own.
END_OF_TEXT = np.uint64(1)


@dataclass
class Tokens:
    """The words of some texts, each text followed by its end."""

    hashes: np.ndarray
    endings: np.ndarray  # a number below ENDING_UNITS for each token's last letters
    offsets: np.ndarray


def tokenize(texts: pa.Array) -> Tokens:
    data, offsets = text_buffer(texts)
    data = LOWER[data]
    starts, ends = word_spans(data, offsets, NOT_SPACE)
    borders = np.searchsorted(starts, offsets)
    # the last three bytes that are letters of some kind, punctuation left out
    last = ends - 1
    for _ in range(2):
        last = np.where((data[last] < 48) & (last > starts), last - 1, last)
    before, before2 = np.maximum(last - 1, starts), np.maximum(last - 2, starts)
    a, b, c = (data[at].astype(np.int64) for at in (last, before, before2))
    endings = (a * 31 + b * 1009 + c * 65537) % 65521 % ENDING_UNITS
    return Tokens(
        np.insert(word_hashes(data, starts, ends), borders[1:], END_OF_TEXT),
        np.insert(endings, borders[1:], 0),
        borders + np.arange(len(borders)),
    )


def look_up(ordered: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of values in a sorted array, and which of them are there."""
    if not len(ordered):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return at, ordered[at] == values


@dataclass
class Vocabulary:
    """Units by falling frequency, cut into classes.

    ``words`` are sorted hashes, ``logs`` the log10 of their counts plus one,
    and ``word_units`` and ``ending_units`` say which unit each one is.
    ``shares`` has the share of each unit among all tokens, and ``borders`` the
    first unit of each class and the number of units.
    """

    words: np.ndarray
    logs: np.ndarray
    word_units: np.ndarray
    ending_units: np.ndarray
    shares: np.ndarray
    borders: np.ndarray

    @classmethod
    def build(cls, words: np.ndarray, counts: np.ndarray, ending_counts: np.ndarray) -> Vocabulary:
        """From the frequent words and what the rarer ones of each ending count."""
        order = np.argsort(words)
        sizes = np.concatenate([counts[order], ending_counts]) + 1.0
        ranked = np.argsort(-sizes, kind="stable")
        units = np.empty(len(sizes), np.int32)
        units[ranked] = np.arange(len(sizes))
        shares = sizes[ranked] / sizes.sum()
        # equal sums of square roots keep the classes of frequent units small
        roots = np.cumsum(np.sqrt(shares))
        classes = np.ceil(roots / roots[-1] * np.ceil(np.sqrt(len(sizes)) / 2) - 1e-9)
        borders = np.flatnonzero(np.diff(classes, prepend=-1, append=-1))
        return cls(words[order], np.log10(counts[order] + 1.0), units[: len(words)], units[len(words) :], shares, borders)

    @property
    def before(self) -> int:
        """Stands before the first word of a text."""
        return len(self.shares)

    def look_up(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each token's unit, whether that is its own, and then its ``logs``."""
        at, known = look_up(self.words, tokens.hashes)
        if not len(self.words):
            return self.ending_units[tokens.endings], known, np.zeros(len(at))
        return np.where(known, self.word_units[at], self.ending_units[tokens.endings]), known, np.where(known, self.logs[at], 0.0)

    def with_starts(self, units: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The units of some texts with ``before`` twice ahead of each text."""
        return np.insert(units, np.repeat(offsets[:-1], 2), self.before)


def climb(weights: np.ndarray, squares: np.ndarray, rows: np.ndarray, slopes: np.ndarray) -> None:
    """Move ``rows`` of the weights, which may repeat, up their slopes.
    ``squares`` keeps the sums that scale the steps."""
    rows, places = np.unique(rows, return_inverse=True)
    width = slopes.shape[1]
    cells = places[:, None] * width + np.arange(width)
    slopes = np.bincount(cells.ravel(), slopes.ravel(), len(rows) * width).reshape(-1, width).astype(np.float32)
    scale = squares[rows] + slopes**2
    squares[rows] = scale
    weights[rows] += 0.1 * slopes / np.sqrt(scale + 1)


class LogBilinearModel:
    """Weights with a row for each unit, one for ``before`` and one for each
    class, which has a predicted vector only."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        shares, borders = vocabulary.shares, vocabulary.borders
        self.class_shares = np.add.reduceat(shares, borders[:-1])
        self.class_of = np.repeat(np.arange(len(borders) - 1, dtype=np.int32), np.diff(borders))
        self.first_class = len(shares) + 1
        random = np.random.default_rng(11)
        self.weights = random.standard_normal((self.first_class + len(self.class_shares), COLUMNS), np.float32)
        self.weights *= 0.1
        self.weights[:, -1] = np.log(np.concatenate([shares, [1], self.class_shares]))

    def train(self, texts: np.ndarray) -> np.ndarray:
        """Noise-contrastive estimation over units ``with_starts``: tell each
        unit, and each class, from those of noise words drawn by their shares.
        Returns how often each row was met."""
        if not hasattr(self, "squares"):
            self.squares, self.random = np.zeros_like(self.weights), np.random.default_rng(12)
            self.reach = np.cumsum(self.vocabulary.shares)
            self.expected = np.log(NOISE * np.append(self.vocabulary.shares, 1)).astype(np.float32)
            self.class_expected = np.log(NOISE * self.class_shares).astype(np.float32)
        for at in range(0, len(texts) - 2, STEP_TOKENS):
            self.step(texts[at : at + STEP_TOKENS + 2])
        units = texts[texts != self.vocabulary.before]
        met = np.bincount(texts, minlength=len(self.weights))
        met[self.first_class :] = np.bincount(self.class_of[units], minlength=len(self.class_shares))
        return met

    def step(self, rows: np.ndarray) -> None:
        values = self.weights[rows]
        context = np.ones((len(rows) - 2, DIMENSIONS + 1), np.float32)
        np.add(values[1:-1, ONE], values[:-2, TWO], out=context[:, :-1])
        predicted = np.flatnonzero(rows[2:] != self.vocabulary.before)
        context, units = context[predicted], rows[2:][predicted]
        noise = np.minimum(np.searchsorted(self.reach, self.random.random(NOISE)), len(self.reach) - 1)

        def slopes(outcome: np.ndarray, expected: np.ndarray, others: np.ndarray, others_expected: np.ndarray) -> tuple:
            real = 1 / (1 + np.exp(np.einsum("ij,ij->i", context, outcome) - expected))
            false = -1 / (1 + np.exp(others_expected - context @ others.T))
            return real[:, None] * context, false.T @ context, real[:, None] * outcome + false @ others

        classes, noise_classes = self.class_of[units], self.class_of[noise]
        by_class, squares = self.weights[self.first_class :, OUTCOME], self.squares[self.first_class :, OUTCOME]
        to_units, to_noise, pull = slopes(values[2:, OUTCOME][predicted], self.expected[units], self.weights[noise, OUTCOME], self.expected[noise])
        to_classes, to_noise_classes, class_pull = slopes(
            by_class[classes], self.class_expected[classes], by_class[noise_classes], self.class_expected[noise_classes]
        )
        pull = (pull + class_pull)[:, :-1]
        moves = np.zeros((len(rows) + NOISE, COLUMNS), np.float32)
        moves[predicted + 1, ONE], moves[predicted, TWO], moves[predicted + 2, OUTCOME] = pull, pull, to_units
        moves[len(rows) :, OUTCOME] = to_noise
        climb(self.weights, self.squares, np.concatenate([rows, noise]), moves)
        climb(by_class, squares, np.concatenate([classes, noise_classes]), np.concatenate([to_classes, to_noise_classes]))

    def log_probabilities(self, texts: np.ndarray) -> np.ndarray:
        """Natural logarithm of each unit's probability after the two before
        it, for units ``with_starts``; without the starts."""
        predicted = np.flatnonzero(texts != self.vocabulary.before)
        units = texts[predicted]
        # many pairs of words come again, and their sums with them
        pairs, pair_of = np.unique(texts[predicted - 1].astype(np.int64) * len(self.weights) + texts[predicted - 2], return_inverse=True)
        one, two = np.divmod(pairs, len(self.weights))
        context = np.ones((len(pairs), DIMENSIONS + 1), np.float32)
        np.add(self.weights[one, ONE], self.weights[two, TWO], out=context[:, :-1])
        # sorted by class, the pairs before a class are one product of matrices
        by_class, classes = self.weights[self.first_class :, OUTCOME], self.class_of[units]
        cases, case_of = np.unique(classes.astype(np.int64) * len(pairs) + pair_of, return_inverse=True)
        case_classes, case_pairs = np.divmod(cases, max(len(pairs), 1))
        room = np.empty(max(SLICE, 16 * int(np.diff(self.vocabulary.borders).max())), np.float32)

        def log_sums(context: np.ndarray, outcomes: np.ndarray) -> np.ndarray:
            found = np.empty(len(context), np.float32)
            size = max(SLICE // len(outcomes), 16)
            for at in range(0, len(context), size):
                part = context[at : at + size]
                sums = room[: len(part) * len(outcomes)].reshape(-1, len(outcomes))
                np.matmul(part, outcomes.T, out=sums)
                found[at : at + size] = np.log(np.exp(sums, out=sums) @ np.ones(len(outcomes), np.float32))
            return found

        within = np.empty(len(cases), np.float32)
        places = np.searchsorted(case_classes, np.arange(len(by_class) + 1))
        for k in np.flatnonzero(np.diff(places)):
            here, members = slice(*places[k : k + 2]), slice(*self.vocabulary.borders[k : k + 2])
            within[here] = log_sums(context[case_pairs[here]], self.weights[members, OUTCOME])
        out = np.einsum("ij,ij->i", context[pair_of], self.weights[units, OUTCOME] + by_class[classes])
        return out - log_sums(context, by_class)[pair_of] - within[case_of]


def count_words(docs: DataFrame) -> DataFrame:
    """How often each token occurs in all texts of ``docs``: word (its hash),
    ending and n."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                tokens = tokenize(batch.column(0).slice(at, 2048))
                words, first, counts = np.unique(tokens.hashes, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words.view(np.int64)), pa.array(tokens.endings[first].astype(np.int32)), pa.array(counts)],
                    names=["word", "ending", "n"],
                )

    counted = docs.select("text").mapInArrow(run, "word long, ending int, n long")
    return counted.groupBy("word", "ending").agg(F.sum("n").alias("n"))


def train_model(docs: DataFrame, vocabulary: Vocabulary, total: int) -> LogBilinearModel:
    """Average of the models that tasks train on their share of ``docs``,
    which have ``total`` tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    tasks = ceil(total / TASK_TOKENS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LogBilinearModel(shared.value)
        met = np.zeros(len(model.weights), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                tokens = tokenize(batch.column(0).slice(at, 512))
                met += model.train(shared.value.with_starts(shared.value.look_up(tokens)[0], tokens.offsets))
        for block in range(0, len(met), BLOCK):
            rows = block + np.flatnonzero(met[block : block + BLOCK])
            if len(rows):
                parts = rows.astype(np.int32), met[rows], model.weights[rows].astype(np.float16)
                yield pa.RecordBatch.from_arrays([pa.array([block]), *(pa.array([p.tobytes()]) for p in parts)], names=["block", "rows", "met", "weights"])

    def averaging(kind: type) -> Callable[[pa.Table], pa.Table]:
        def average(parts: pa.Table) -> pa.Table:
            block = parts["block"][0].as_py()
            sums, total = np.zeros((BLOCK, COLUMNS)), np.zeros(BLOCK, np.int64)
            for rows, met, weights in zip(parts["rows"], parts["met"], parts["weights"], strict=True):
                at, n = np.frombuffer(rows.as_buffer(), np.int32) - block, np.frombuffer(met.as_buffer(), np.int64)
                sums[at] += n[:, None] * np.frombuffer(weights.as_buffer(), kind).reshape(-1, COLUMNS)
                total[at] += n
            rows = np.flatnonzero(total)
            means = (sums[rows] / total[rows, None]).astype(np.float32)
            found = (block + rows).astype(np.int32), total[rows], means
            merged = [pa.array([block]), pa.array([parts["part"][0].as_py() // MERGED], pa.int32()), *(pa.array([x.tobytes()]) for x in found)]
            return pa.table(merged, names=["block", "part", "rows", "met", "weights"])

        return average

    sent = "rows binary, met binary, weights binary"
    means = docs.select("text").coalesce(tasks).mapInArrow(run, f"block long, {sent}").withColumn("part", F.spark_partition_id())
    kind = np.float16
    while tasks > 1 or kind is np.float16:
        merged = means.groupBy("block", F.floor(F.col("part") / MERGED))
        means = merged.applyInArrow(averaging(kind), f"block long, part int, {sent}")
        tasks, kind = ceil(tasks / MERGED), np.float32
    model = LogBilinearModel(vocabulary)
    for rows, weights in means.select("rows", "weights").toLocalIterator():
        model.weights[np.frombuffer(rows, np.int32)] = np.frombuffer(weights, np.float32).reshape(-1, COLUMNS)
    return model


def score_texts(docs: DataFrame, is_training: Column) -> DataFrame:
    """Every row of ``docs`` (doc_id, text and any others) with the log10
    probability of its whole text in the text's place, under a model of the
    rows that ``is_training`` holds for.

    Adds n_tokens, n_known (tokens that occur in training), train_tokens,
    base_score (add-one unigram model) and score (log-bilinear model); columns
    of those names are replaced.  A null text is empty and has its end only.
    Without training rows every token is unknown and both scores come from
    equal shares.
    """
    spark = docs.sparkSession

    def stored(rows: DataFrame, step: str) -> DataFrame:
        path = new_run_dir(spark, f"language_model/{step}")
        rows.write.parquet(path)
        return spark.read.parquet(path)

    training = docs.where(is_training)
    counts = stored(count_words(training), "counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = counts.where(F.col("n") >= LEAST_COUNT).select("word", "n").toPandas()
    endings = counts.where(F.col("n") < LEAST_COUNT).groupBy("ending").agg(F.sum("n").alias("n"), F.sum(F.col("n") + 1).alias("smoothed")).toPandas()
    rest, smoothed = np.zeros(ENDING_UNITS), np.zeros(ENDING_UNITS)
    rest[endings["ending"]], smoothed[endings["ending"]] = endings["n"], endings["smoothed"]
    vocabulary = Vocabulary.build(frequent["word"].to_numpy(np.int64).view(np.uint64), frequent["n"].to_numpy(np.int64), rest)
    model = train_model(training, vocabulary, total) if total else LogBilinearModel(vocabulary)
    shared = spark.sparkContext.broadcast((model, np.log10(smoothed + 1)))
    kept = docs.drop("text", "n_tokens", "n_known", "train_tokens", "base_score", "score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, ending_logs = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                tokens = tokenize(part.column(2))
                own, found, logs_here = model.vocabulary.look_up(tokens)
                scores = model.log_probabilities(model.vocabulary.with_starts(own, tokens.offsets)) / np.log(10)
                scores = scores - np.where(found, 0, ending_logs[tokens.endings])
                rare = np.cumsum(~found)
                ends = np.concatenate([[0], rare])[tokens.offsets]
                starts = tokens.offsets[:-1]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        part.column(1),
                        pa.array(np.diff(tokens.offsets)),
                        pa.array(np.add.reduceat(found.astype(np.int64), starts)),
                        pa.array(np.add.reduceat(logs_here, starts)),
                        pa.array(np.add.reduceat(scores.astype(np.float64), starts)),
                        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(tokens.hashes[~found].view(np.int64))),
                    ],
                    names=["number", "row", "n_tokens", "n_common", "common_logs", "unit_score", "rare"],
                )

    others = F.struct(*[F.col(f"`{c}`") for c in kept.columns]).alias("row")
    numbered = docs.select(F.monotonically_increasing_id().alias("number"), others, "text")
    kind = numbered.schema["row"].dataType.simpleString()
    schema = f"number long, row {kind}, n_tokens long, n_common long, common_logs double, unit_score double, rare array<long>"
    scored = stored(numbered.mapInArrow(run, schema), "scores")
    looked_up = (
        scored.select("number", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word")
        .groupBy("number").agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_logs"))
    )
    rare_logs, n_rare = F.coalesce("rare_logs", F.lit(0.0)), F.coalesce("n_rare", F.lit(0))
    return scored.join(looked_up, "number", "left").select(
        "row.*",
        "n_tokens",
        (F.col("n_common") + n_rare).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("common_logs") + rare_logs - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))).alias("base_score"),
        (F.col("unit_score") + rare_logs).alias("score"),
    )


def held_out(doc_id: Column) -> Column:
    """A seventh of the documents, never learned from."""
    return doc_remainder(doc_id, 7) == 2


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every document: doc_id, held_out, n_tokens,
    n_known, train_tokens, base_score, score."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    scored = score_texts(docs, ~held_out(F.col("doc_id")))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
