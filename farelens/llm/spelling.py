"""Grouping of spelling variants.

Words one edit apart are found by walking a trie with joins.  A row of the
frontier says how much of a word is read, at which node, and with how many edits;
each level joins it with the table of edges.  A word that ends at the end of
another with one edit has found a neighbour.

Two words one edit apart agree in the first half of one of them, read forwards or
backwards.  So there is a trie for each direction, and a walk starts at the node
of the word's own first half, where few branches are left.  There is also one for
each length of word, so that a walk knows which kind of edit to expect.  Edges
skip nodes without a branch, which keeps the number of levels low even for very
long words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.sources.workspace import new_run_dir

#: Letters from A to z and from À to ÿ.
LETTERS = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Nodes are named by a polynomial hash of the text that leads to them.
PRIME = (1 << 61) - 1
BASE = 0x16A09E667F3BCC9
BATCH_ROWS = 50_000


def letter_runs(docs: DataFrame) -> DataFrame:
    """doc_id and word for every run of letters in the texts of ``docs``, with
    A-Z in lower case; a null text has none."""
    runs = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(LETTERS), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def _batch(rows: list[tuple], columns: dict[str, pa.DataType]) -> pa.RecordBatch:
    values = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, columns.values(), strict=True)], names=list(columns))


def _root(length: int, back: bool) -> int:
    """The root of the trie for words of one length and direction."""
    return 2 * length + back + 1


def _child(node: int, letter: str) -> int:
    return (node * BASE + ord(letter) + 1) % PRIME


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of each word from just before its middle to its end, in both
    directions: id, back, position, node, next (null at the end), fixed (whether
    a walk can start there, or the word ends)."""
    columns = {"id": pa.int64(), "back": pa.bool_(), "position": pa.int32(), "node": pa.int64(), "next": pa.string(), "fixed": pa.bool_()}
    rows: list[tuple] = []
    for batch in batches:
        for number, word in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            middle = len(word) // 2
            for back in (False, True):
                node = _root(len(word), back)
                for position, letter in enumerate(word[::-1] if back else word):
                    if position >= middle - 1:
                        rows.append((number, back, position, node, letter, position <= middle + 1))
                        if len(rows) >= BATCH_ROWS:
                            yield _batch(rows, columns)
                            rows.clear()
                    node = _child(node, letter)
                rows.append((number, back, len(word), node, None, True))
    if rows:
        yield _batch(rows, columns)


def _starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where the walks of each word start: back, reading, position, node and
    longer, how many characters the words looked for have more (-1 to 1)."""
    columns = {"back": pa.bool_(), "reading": pa.string(), "position": pa.int32(), "node": pa.int64(), "longer": pa.int32()}
    for batch in batches:
        for at in range(0, batch.num_rows, BATCH_ROWS // 6):
            rows = []
            for word in batch.column(0)[at : at + BATCH_ROWS // 6].to_pylist():
                for back in (False, True):
                    reading = word[::-1] if back else word
                    start = (len(word) + back) // 2
                    for longer in (-1, 0, 1):
                        node = _root(len(word) + longer, back)
                        for letter in reading[:start]:
                            node = _child(node, letter)
                        rows.append((back, reading, start, node, longer))
            yield _batch(rows, columns)


def _stored(rows: DataFrame, step: str) -> DataFrame:
    spark = rows.sparkSession
    path = new_run_dir(spark, f"spelling/{step}")
    rows.write.parquet(path)
    return spark.read.parquet(path)


def _merged(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join by sorting both sides.  Files of words are several times larger in
    memory, so that Spark would broadcast tables too large for its driver."""
    return left.join(right.hint("merge"), key, how)


def _in_direction(word: Column) -> Column:
    return F.when(F.col("back"), F.reverse(word)).otherwise(word)


def _trie(words: DataFrame) -> DataFrame:
    """Each of ``words`` (id, word) in both directions with the nodes on its way
    that matter: back, reading, nodes (an array of position and node)."""
    prefixes = _stored(
        words.mapInArrow(_prefixes, "id long, back boolean, position int, node long, next string, fixed boolean"), "prefixes"
    )
    branching = prefixes.groupBy("node").agg(F.min("next").alias("a"), F.max("next").alias("b")).where("a <> b").select("node")
    nodes = prefixes.where("fixed").unionByName(_merged(prefixes.where("NOT fixed"), branching, "node", "left_semi"))
    ways = nodes.groupBy("id", "back").agg(F.sort_array(F.collect_list(F.struct("position", "node"))).alias("nodes"))
    return _stored(_merged(ways, words, "id").select("back", _in_direction(F.col("word")).alias("reading"), "nodes"), "ways")


def _edges(ways: DataFrame) -> DataFrame:
    """node, label, child and either the word that ends at the child (found) or
    the letters that may follow it (after)."""
    steps = F.transform(
        F.sequence(F.lit(1), F.size("nodes") - 1),
        lambda i: F.struct(
            F.get("nodes", i - 1)["node"].alias("node"),
            F.substring(
                "reading", F.get("nodes", i - 1)["position"] + 1, F.get("nodes", i)["position"] - F.get("nodes", i - 1)["position"]
            ).alias("label"),
            F.get("nodes", i)["node"].alias("child"),
            F.when(i == F.size("nodes") - 1, F.col("reading")).alias("found"),
        ),
    )
    edges = ways.select(F.explode(steps).alias("edge")).select("edge.*").distinct()
    letters = edges.groupBy(F.col("node").alias("child")).agg(F.array_join(F.collect_set(F.left("label", F.lit(1))), "").alias("after"))
    return _merged(edges, letters, "child", "left")


def one_edit_neighbours(words: DataFrame) -> DataFrame:
    """word and near for all ordered pairs of ``words`` (a column ``word`` of
    distinct texts of three characters or more) that differ by exactly one
    inserted, deleted or replaced character."""
    numbered = _stored(words.select(F.monotonically_increasing_id().alias("id"), "word"), "words")
    ways = _trie(numbered)
    edges = _stored(_edges(ways), "edges")
    ended = F.col("position") == F.char_length("reading")
    following = F.substring(F.col("reading"), F.col("position") + 1, F.lit(1))

    starts = numbered.select("word").mapInArrow(_starts, "back boolean, reading string, position int, node long, longer int")
    frontier = starts.withColumn("edited", F.lit(False))

    def read(size: Column, fits: Callable[[Column], Column], edited: Column) -> Column:
        """The state after reading ``size`` characters if they fit the label."""
        text = F.substring(F.col("reading"), F.col("position") + 1, size)
        found = (F.char_length(text) == size) & fits(text)
        return F.when(found, F.struct((F.col("position") + size).alias("position"), edited.alias("edited")))

    size = F.char_length("label")
    exactly = read(size, lambda text: text == F.col("label"), F.col("edited"))
    with_edit = read(size - F.col("longer"), lambda text: ~F.col("edited") & (F.levenshtein(text, F.col("label"), 1) == 1), F.lit(True))

    pairs = None
    while True:
        reached = (
            _merged(frontier, edges, "node")
            .select("back", "reading", "longer", "child", "found", "after", F.explode(F.array(exactly, with_edit)).alias("state"))
            .where("state IS NOT NULL")
            .select("back", "reading", "state.position", F.col("child").alias("node"), "longer", "state.edited", "found", "after")
            .where(F.when(F.col("found").isNotNull(), F.col("edited") & ended).otherwise(~F.col("edited") | ~ended & F.contains("after", following)))
            .drop("after")
        )
        level = _stored(reached, "frontier")
        met = level.where("found IS NOT NULL").select(
            _in_direction(F.col("reading")).alias("word"), _in_direction(F.col("found")).alias("near")
        )
        pairs = met if pairs is None else pairs.unionByName(met)
        frontier = level.where("found IS NULL").drop("found")
        if level.isEmpty():
            break
    # nodes share a name only if two hashes collide, which this would notice
    return pairs.distinct().where(F.levenshtein("word", "near", 1) == 1)


def follow_forms(forms: DataFrame) -> DataFrame:
    """word and root for each row of ``forms`` (word, form): the end of the
    chain of forms.  Every round doubles the length of chain that is known; a
    chain must not lead back to itself."""
    known = forms.select("word", F.col("form").alias("root"))
    while True:
        ahead = known.select(F.col("word").alias("root"), F.col("root").alias("further"))
        known = _stored(
            _merged(known, ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")),
            "roots",
        )
        moved = not known.where("moved").isEmpty()
        known = known.select("word", "root")
        if not moved:
            return known


def spelling_variants(occurrences: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """The words of ``occurrences`` (a column ``word``, a row each time one
    occurs) grouped by spelling: word, form, root, n, n_near, form_n.

    Words of ``least_length`` characters or more that occur ``least_count`` times
    or more take part.  ``n_near`` counts those one edit away.  ``form`` is the
    most frequent of them (ties: the first in code-point order) if it occurs at
    least twice as often as the word itself, and ``form_n`` its count; ``root``
    is where forms lead in the end, the word itself if it has none.  Null words
    and other columns play no part.
    """
    if least_length < 3:
        raise ValueError("words of fewer than three characters have too many neighbours")
    words = _stored(
        occurrences.where(F.char_length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count),
        "counts",
    )
    near = _merged(one_edit_neighbours(words), words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    is_form = -F.col("best.col1") >= 2 * F.col("n")
    judged = _stored(
        _merged(words, best, "word", "left").select(
            "word",
            F.when(is_form, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(is_form, -F.col("best.col1")).alias("form_n"),
        ),
        "forms",
    )
    roots = follow_forms(judged.where("form IS NOT NULL"))
    return _merged(judged, roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
