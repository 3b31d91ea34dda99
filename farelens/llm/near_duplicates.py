"""Near-duplicate documents by banded MinHash, odd sketches and exact checks.

A document is the set of its word shingles.  Documents that agree on a band of
MinHash values are candidates.  Odd sketches, parity bitmaps of the MinHash
values whose XOR counts the differing ones, dismiss most false candidates;
the full sets decide on the rest.

Groups of copies can be huge, so no step lists all pairs of a group.  Equal
sets are one node from the start.  In each bucket the best-connected node
stands in for the group and is compared with every other.  Only nodes of one
bucket that this leaves in different components are then compared with each
other, so that no link between different texts is lost.  In large buckets their
differences from a common stand-in settle this without the texts, once for each
pair however many buckets it shares.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, exp, log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from farelens.llm.components import connected_components
from farelens.llm.words import NOT_SPACE, hashed_words, mix
from farelens.sources.workspace import new_run_dir

#: Candidates get sketches of so many MinHash samples, folded into so many bits.
SKETCH_SAMPLES = 768
SKETCH_BITS = 2048
#: Pairs whose sketches could still belong to a link are checked: so many standard
#: deviations of the differing samples leave room for samples that share a bit, too.
DEVIATIONS = 7
#: Nodes in buckets of more than ``SMALL_BUCKET`` carry their differences from the
#: stand-in, if these are at most ``MOST_DIFFERENCES`` shingles; for others the
#: full sets decide.
SMALL_BUCKET, MOST_DIFFERENCES = 32, 256
#: Bitmap bits that tell which texts are candidates: 2048 bitmaps of 4 KB.
BITMAP_BITS = 32768
#: Chance that the bands miss a pair of just the wanted similarity.
MISSED = 1e-5


@dataclass(frozen=True)
class Rule:
    """Documents are linked if the Jaccard similarity of their sets of
    ``words``-word shingles is at least ``percent`` / 100."""

    words: int = 5
    percent: int = 80

    @property
    def band_rows(self) -> int:
        return 6 if self.percent >= 85 else 5

    @property
    def bands(self) -> int:
        return ceil(log(MISSED) / log(1 - (self.percent / 100) ** self.band_rows))

    def most_bits(self, deviations: float) -> int:
        """Sketch bits that differ between two sets of just the wanted
        similarity if so many standard deviations more MinHash samples than
        expected differ."""
        samples, apart = SKETCH_SAMPLES, 1 - self.percent / 100
        differing = samples * apart + deviations * sqrt(samples * apart * (1 - apart))
        return ceil(SKETCH_BITS / 2 * (1 - exp(-4 * differing / SKETCH_BITS)))


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text.  Words are parted by
    white space, A-Z lower-cased; a text of fewer words is one shingle, one
    without words has none."""
    hashes, offsets = hashed_words(texts, NOT_SPACE)
    n = len(hashes)
    counts = np.diff(offsets)
    left = np.repeat(offsets[1:], counts) - np.arange(n)  # words from here to the end of the text
    shingles = np.zeros(n, np.uint64)
    for i in range(words):
        following = np.zeros(n, np.uint64)
        following[: n - i] = hashes[i:]
        following[left <= i] = i
        shingles = mix(shingles + following)
    first = np.zeros(n, bool)
    first[offsets[:-1][counts > 0]] = True
    shingles, whole = shingles[(left >= words) | first], np.maximum(counts - words + 1, np.minimum(counts, 1))
    ends = np.cumsum(whole)
    return [np.unique(shingles[a:b]) for a, b in zip(ends - whole, ends, strict=True)]


def set_key(shingles: np.ndarray) -> bytes | None:
    """128 bits that stand for a set; None for the empty one."""
    if not len(shingles):
        return None
    return np.array([shingles.sum(), mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum()], ">u8").tobytes()


class MinHash:
    """The least of a set under many hash functions."""

    def __init__(self, samples: int):
        random = np.random.default_rng(7)
        self._factors = random.integers(0, 2**63, samples, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self._salts = random.integers(0, 2**63, samples, dtype=np.uint64)

    def samples(self, shingles: np.ndarray) -> np.ndarray:
        least = np.full(len(self._factors), 2**64 - 1, np.uint64)
        for at in range(0, len(shingles), 256):
            np.minimum(least, (shingles[at : at + 256] * self._factors[:, None]).min(axis=1), out=least)
        return mix(least ^ self._salts)


def band_keys(samples: np.ndarray, rule: Rule) -> np.ndarray:
    """One key for each band of samples."""
    return mix(samples.reshape(rule.bands, rule.band_rows).sum(axis=1, dtype=np.uint64)).view(np.int64)


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """The parity of how many samples fall on each bit, as 64-bit integers."""
    odd = np.bincount((samples >> np.uint64(20)) % np.uint64(SKETCH_BITS), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def sign_documents(docs: DataFrame, rule: Rule) -> DataFrame:
    """doc_id, text_key, n_shingles, set_key and bands of every row."""
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        minhash = MinHash(rule.bands * rule.band_rows)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                sets = shingle_sets(part.column(2), rule.words)
                bands = [band_keys(minhash.samples(s), rule) if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        part.column(1),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(map(set_key, sets), pa.binary()),
                        pa.array(bands, pa.list_(pa.int64())),
                    ],
                    names=["doc_id", "text_key", "n_shingles", "set_key", "bands"],
                )

    schema = rows.select("doc_id", "text_key").schema.add("n_shingles", "long").add("set_key", "binary")
    return rows.mapInArrow(run, schema.add("bands", ArrayType(LongType())))


def sketch_texts(texts: DataFrame, rule: Rule) -> DataFrame:
    """``texts`` (set_key, text) with their odd sketches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        minhash = MinHash(SKETCH_SAMPLES)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                sketches = [odd_sketch(minhash.samples(s)) for s in shingle_sets(part.column(1), rule.words)]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(sketches, pa.list_(pa.int64()))], names=["set_key", "text", "sketch"]
                )

    return texts.mapInArrow(run, "set_key binary, text string, sketch array<long>")


def differing_bits(a: Column, b: Column) -> Column:
    """Population count of the XOR of two sketches."""
    words = SKETCH_BITS // 64
    return sum((F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(1, words)), F.bit_count(a[0].bitwiseXOR(b[0])))


def with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``pairs`` with the texts of their set keys a and b."""
    return pairs.join(texts.select(F.col("set_key").alias("a"), F.col("text").alias("a_text")), "a").join(
        texts.select(F.col("set_key").alias("b"), F.col("text").alias("b_text")), "b"
    )


def confirmed(pairs: DataFrame, texts: DataFrame, rule: Rule) -> DataFrame:
    """The ``pairs`` (a, b) of set keys whose full sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                similar = []
                for x, y in zip(shingle_sets(part.column(2), rule.words), shingle_sets(part.column(3), rule.words), strict=True):
                    common = len(np.intersect1d(x, y, assume_unique=True))
                    similar.append(100 * common >= rule.percent * (len(x) + len(y) - common))
                keep = pa.array(similar, pa.bool_())
                yield pa.RecordBatch.from_arrays([part.column(0).filter(keep), part.column(1).filter(keep)], names=["a", "b"])

    return with_texts(pairs, texts).select("a", "b", "a_text", "b_text").mapInArrow(run, "a binary, b binary")


def compared_with_hubs(pairs: DataFrame, texts: DataFrame, rule: Rule) -> DataFrame:
    """``pairs`` (a, b) of a node and its stand-in with ``linked``, ``n``, the size
    of a's set, and the shingles that it lacks and adds, null if they are many."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                linked, sizes, lacks, adds = [], [], [], []
                for x, y in zip(shingle_sets(part.column(2), rule.words), shingle_sets(part.column(3), rule.words), strict=True):
                    lack, add = np.setdiff1d(y, x, assume_unique=True), np.setdiff1d(x, y, assume_unique=True)
                    few = len(lack) + len(add) <= MOST_DIFFERENCES
                    linked.append(100 * (len(x) - len(add)) >= rule.percent * (len(y) + len(add)))
                    sizes.append(len(x))
                    lacks.append(lack.view(np.int64) if few else None)
                    adds.append(add.view(np.int64) if few else None)
                shingles = pa.list_(pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:2], pa.array(linked, pa.bool_()), pa.array(sizes, pa.int64()), pa.array(lacks, shingles), pa.array(adds, shingles)],
                    names=["a", "b", "linked", "n", "lacks", "adds"],
                )

    both = with_texts(pairs, texts).select("a", "b", "a_text", "b_text")
    return both.mapInArrow(run, "a binary, b binary, linked boolean, n long, lacks array<long>, adds array<long>")


def are_linked(a: dict[str, Column], b: dict[str, Column], rule: Rule) -> Column:
    """Whether two nodes are linked, by their differences (n, lacks, adds) from
    the same stand-in."""
    shared = (
        a["n"] - F.size(a["adds"]) - F.size(b["lacks"])
        + F.size(F.array_intersect(a["lacks"], b["lacks"]))
        + F.size(F.array_intersect(a["adds"], b["adds"]))
    )
    return (100 + rule.percent) * shared >= rule.percent * (a["n"] + b["n"])


def candidate_texts(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """set_key and text of the ``ids`` (set_key, id, key).

    Bitmaps of the candidates' text keys, 8 MB whatever the number of documents,
    keep most other texts out of the join's shuffle.
    """
    bitmap = F.shiftrightunsigned("key", 53).alias("bitmap")
    bits = F.bitmap_construct_agg(F.col("key").bitwiseAND(BITMAP_BITS - 1)).alias("bits")
    bitmaps = ids.groupBy(bitmap).agg(bits)
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    position = F.col("text_key").bitwiseAND(BITMAP_BITS - 1)
    byte = F.conv(F.hex(F.substring("bits", (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.getbit(byte, F.pmod(position, F.lit(8)).cast("int")) == 1
    likely = keyed.join(F.broadcast(bitmaps), (F.shiftrightunsigned("text_key", 53) == F.col("bitmap")) & is_set, "left_semi")
    found = likely.join(ids, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")))
    return found.select("set_key", "text").dropDuplicates(["set_key"])


def link_near_duplicates(docs: DataFrame, rule: Rule | None = None) -> DataFrame:
    """The component of every row of ``docs`` (doc_id, text): doc_id,
    text_key (``xxhash64`` of the text), n_shingles, component_id and kept.

    Links lead from document to document; a component's id is the smallest
    doc_id in it.  ``kept`` marks the rows to keep: those of the component's
    smallest doc_id with, of different texts under that id, the smallest
    text_key.  A null or blank text has an empty set, is linked with nothing
    and is kept.  Repeated ids are separate documents.
    """
    rule = rule or Rule()
    spark = docs.sparkSession

    def stored(rows: DataFrame, step: str) -> DataFrame:
        path = new_run_dir(spark, f"near_duplicates/{step}")
        rows.write.parquet(path)
        return spark.read.parquet(path)

    signed = stored(sign_documents(docs, rule), "signatures")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_key")).alias("first")
    nodes = signed.where("set_key IS NOT NULL").groupBy("set_key").agg(first, F.first("bands").alias("bands"))
    nodes = stored(nodes, "nodes")

    in_buckets = nodes.select("set_key", F.explode("bands").alias("bucket"))
    shared = in_buckets.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(in_buckets.join(shared, "bucket"), "members")

    standing = members.groupBy("set_key").agg(F.sum("size").alias("standing"))
    standing = stored(standing.join(nodes.select("set_key", "first"), "set_key"), "standing")
    ids = standing.select("set_key", F.col("first.doc_id").alias("id"), F.col("first.text_key").alias("key"))
    texts = stored(sketch_texts(candidate_texts(docs, ids), rule), "texts")
    sketches = texts.select("set_key", "sketch")

    # the best-connected node of each bucket stands in for it; every node is
    # compared with the best of those that it meets
    hubs = (
        members.join(standing.select("set_key", "standing"), "set_key")
        .groupBy("bucket").agg(F.max(F.struct("standing", "set_key")).alias("hub"))
        .select("bucket", "hub.standing", F.col("hub.set_key").alias("b"))
    )
    best = F.max(F.struct("standing", "b")).alias("best")
    pairs = members.join(hubs, "bucket").where("set_key <> b").groupBy(F.col("set_key").alias("a")).agg(best).select("a", "best.b")
    sketches_a = sketches.select(F.col("set_key").alias("a"), F.col("sketch").alias("a_sketch"))
    sketches_b = sketches.select(F.col("set_key").alias("b"), F.col("sketch").alias("b_sketch"))

    alike = differing_bits(F.col("a_sketch"), F.col("b_sketch")) <= rule.most_bits(DEVIATIONS)
    pairs = pairs.join(sketches_a, "a").join(sketches_b, "b").where(alike).select("a", "b")

    compared = stored(compared_with_hubs(pairs, texts, rule), "compared")
    roots = connected_components(compared.where("linked").select("a", "b"))
    differences = compared.where("lacks IS NOT NULL").select(
        F.col("a").alias("set_key"), F.struct(F.col("b").alias("hub"), "n", "lacks", "adds").alias("differences")
    )

    # then nodes of one bucket that are still in different components
    placed = members.join(roots, F.col("set_key") == F.col("node"), "left").select(
        "bucket", "size", "set_key", F.coalesce("root", "set_key").alias("root")
    )
    split = placed.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    known = differences.select("set_key", "differences.hub")
    apart = placed.join(split.select("bucket"), "bucket").join(sketches, "set_key").join(known, "set_key", "left")
    apart = stored(apart.withColumn("hub", F.expr(f"IF(size > {SMALL_BUCKET}, hub, NULL)")), "apart")

    def pairs_apart(rows: DataFrame, group: str, condition: Column) -> DataFrame:
        """Pairs of one group in different components that meet the condition."""
        a, b = (rows.select(F.col(group).alias(f"{side}_group"), *[F.col(c).alias(f"{side}_{c}") for c in rows.columns]) for side in "ab")
        return a.join(b, (F.col("a_group") == F.col("b_group")) & (F.col("a_root") < F.col("b_root")) & condition)

    # with a common stand-in, one link is enough to join two components
    with_hub = apart.where("hub IS NOT NULL").select("set_key", "root").distinct().join(differences, "set_key")
    with_hub = with_hub.select("set_key", "root", "differences.*")
    by_hub = pairs_apart(with_hub, "hub", are_linked(*[{c: F.col(f"{side}_{c}") for c in ("n", "lacks", "adds")} for side in "ab"], rule))
    by_hub = by_hub.groupBy("a_root", "b_root").agg(F.min(F.struct(F.col("a_set_key").alias("a"), F.col("b_set_key").alias("b"))).alias("pair"))
    no_common_hub = F.coalesce(F.col("a_hub") != F.col("b_hub"), F.lit(True))
    by_bucket = pairs_apart(apart.drop("size"), "bucket", no_common_hub & alike)
    rest = by_bucket.select(F.col("a_set_key").alias("a"), F.col("b_set_key").alias("b")).distinct()
    found = stored(confirmed(rest.unionByName(by_hub.select("pair.*")), texts, rule), "more_links")
    if not found.isEmpty():  # the known components are stars by now, which need few rounds
        stars = roots.select(F.col("node").alias("a"), F.col("root").alias("b"))
        roots = connected_components(stars.unionByName(found))

    placed = nodes.join(roots, F.col("set_key") == F.col("node"), "left").select(
        "set_key", "first", F.coalesce("root", "set_key").alias("root")
    )
    chosen = placed.groupBy("root").agg(F.min("first").alias("chosen"))
    chosen = placed.join(chosen, "root").select("set_key", "chosen")
    blank = F.col("chosen").isNull()
    return signed.join(chosen, "set_key", "left").select(
        "doc_id",
        "text_key",
        "n_shingles",
        F.when(blank, F.col("doc_id")).otherwise(F.col("chosen.doc_id")).alias("component_id"),
        (
            blank
            | F.col("doc_id").eqNullSafe(F.col("chosen.doc_id")) & (F.col("text_key") == F.col("chosen.text_key"))
        ).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, rule: Rule | None = None) -> DataFrame:
    """One document of each component, with all its columns; of rows that
    repeat both id and text, one."""
    kept = link_near_duplicates(docs.select("doc_id", "text"), rule).where("kept").select(
        F.col("doc_id").alias("kept_id"), F.col("text_key").alias("kept_key")
    ).distinct()
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("kept_id")) & (F.xxhash64("row.text") == F.col("kept_key"))
    return keyed.join(kept, same).dropDuplicates(["kept_id", "kept_key"]).select("row.*")


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of every document, by 3-word shingles and
    a similarity of 0.85: doc_id, n_shingles, component_id, kept."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return link_near_duplicates(docs, Rule(words=3, percent=85)).select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    )
