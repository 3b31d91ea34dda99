"""Repair of chat transcripts into alternating user and assistant turns.

A transcript may hold blank, repeated or cut-off turns and turns in the wrong
order.  It is repaired by the cheapest edits that leave either nothing or an
optional system turn followed by pairs of a user and an assistant turn.

The edits of each conversation are found by depth-first branch and bound.  The
search reads one letter a turn, so texts never gather in memory: they are joined
to their edits afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelens.sources.workspace import new_run_dir

DELETE_COST = 2
RENAME_COST = 1
INSERT_COST = 5
#: Added to the cost of a cut-off turn that stays.
CUT_OFF_COST = 5

#: ASCII white space; any other character makes a text more than blank.
SPACE = " \t\n\x0b\x0c\r"

#: What a partly repaired conversation ends with.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: What it ends with after one more user or assistant turn.
NEXT = (USER, USER, ASSISTANT, USER)
#: More than it costs to complete any conversation whose last pair is open.
COMPLETION_LIMIT = 2 * INSERT_COST + 1

#: Rows that a task hands over at a time.
BATCH_ROWS = 10_000


def _kept(letter: str, last: int) -> int | None:
    """What a conversation ends with after a turn that keeps its role."""
    if letter == "s":
        return SYSTEM if last == NOTHING else None
    if letter == "u":
        return USER if last != USER else None
    return ASSISTANT if letter == "a" and last == USER else None


def _suffix_bounds(turns: str) -> list[tuple[int, ...]]:
    """For each turn, the least cost of editing it and all after it, by what
    stands before it, if a conversation might end with any turn."""
    after = (0, 0, 0, 0)
    bounds = [after]
    for turn in reversed(turns):
        least = [DELETE_COST + cost for cost in after]
        if turn != "-":
            extra = CUT_OFF_COST if turn.isupper() else 0
            for last in range(4):
                least[last] = min(least[last], RENAME_COST + extra + after[NEXT[last]])
                kept = _kept(turn.lower(), last)
                if kept is not None:
                    least[last] = min(least[last], extra + after[kept])
        user, assistant = least[USER], least[ASSISTANT]
        least[USER] = min(user, INSERT_COST + assistant)
        least[ASSISTANT] = min(assistant, INSERT_COST + user)
        for last in (NOTHING, SYSTEM):
            least[last] = min(least[last], INSERT_COST + least[USER])
        after = tuple(least)
        bounds.append(after)
    bounds.reverse()
    return bounds


@lru_cache(maxsize=10_000)
def cheapest_edits(turns: str) -> str:
    """The cheapest edits that repair a conversation, one letter each: D
    (delete), I (insert), K (keep), R (rename the role); of equally cheap ones
    those that come first in the alphabet.

    ``turns`` has one letter a turn: its role's initial, in upper case if the
    turn is cut off, or ``-`` if it has to go.

    Branches are taken in alphabetical order.  A branch ends where its cost and
    the bound of what follows reach the best result so far, or where an earlier
    branch came to the same place as cheaply; the search ends when none is left.
    """
    n = len(turns)
    bounds = _suffix_bounds(turns)
    best, answer = bounds[0][NOTHING] + COMPLETION_LIMIT, ""
    reached = [[best] * 4 for _ in range(n + 1)]
    path: list[str] = []
    stack = [(0, NOTHING, 0, 0, "")]
    while stack:
        at, last, cost, depth, edit = stack.pop()
        del path[depth:]
        path.append(edit)
        if cost + bounds[at][last] >= best or reached[at][last] <= cost:
            continue
        reached[at][last] = cost
        if at == n and last in (NOTHING, ASSISTANT):
            best, answer = cost, "".join(path)
            continue
        depth += 1
        if at < n and turns[at] != "-":
            extra = CUT_OFF_COST if turns[at].isupper() else 0
            stack.append((at + 1, NEXT[last], cost + RENAME_COST + extra, depth, "R"))
            kept = _kept(turns[at].lower(), last)
            if kept is not None:
                stack.append((at + 1, kept, cost + extra, depth, "K"))
        stack.append((at, NEXT[last], cost + INSERT_COST, depth, "I"))
        if at < n:
            stack.append((at + 1, last, cost + DELETE_COST, depth, "D"))
    return answer


def mark_faults(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) in order, with their first fault:
    conv_id, position (from 0), turn, role, text, fault.

    A turn is ``blank`` without any character but white space, a ``duplicate``
    if an earlier turn has its role and text, and ``truncated`` if its last
    character, white space aside, is none of ``.!?``.  Turns are ordered by
    number, nulls first, then by role and text.  A null role or text is empty;
    a null conversation id is a conversation like any other.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text")).repartition("conv_id")
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    alike = Window.partitionBy("conv_id", "role", "text").orderBy("position")
    end = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    fault = (
        F.when(end == "", "blank")
        .when(F.row_number().over(alike) > 1, "duplicate")
        .when(~end.isin(".", "!", "?"), "truncated")
    )
    placed = rows.withColumn("position", (F.row_number().over(in_order) - 1).cast("long"))
    return placed.select("conv_id", "position", "turn", "role", "text", fault.alias("fault"))


def _letters(batch: pa.RecordBatch) -> Iterator[tuple[object, str]]:
    """Conversation and search letter of each turn."""
    for conv, initial, fault in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "initial", "fault")), strict=True):
        letter = initial if initial in ("s", "u", "a") else "x"
        yield conv, "-" if fault in ("blank", "duplicate") else letter.upper() if fault else letter


def _edit_rows(conv: object, turns: str) -> Iterator[tuple]:
    """conv_id, place, position (null: inserted), edit, new_role (null: as it
    was), cost."""
    at, last = 0, NOTHING
    for place, edit in enumerate(cheapest_edits(turns)):
        turn = turns[at] if edit != "I" else ""
        role, cost = None, DELETE_COST
        if edit == "K":
            last, cost = _kept(turn.lower(), last), 0
        elif edit != "D":
            last = NEXT[last]
            role, cost = ("assistant" if last == ASSISTANT else "user"), (INSERT_COST if edit == "I" else RENAME_COST)
        if edit in "KR" and turn.isupper():
            cost += CUT_OFF_COST
        yield conv, place, None if edit == "I" else at, edit, role, cost
        at += edit != "I"


def repair_turns(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation of ``turns``, in order: conv_id,
    place (from 0), edit (D, I, K or R, see ``cheapest_edits``), cost, role and
    text after the edit, and turn, found_role and fault of the turn as it was
    (null for an inserted one).

    The repaired conversation is all rows but those with edit D.  See
    ``mark_faults`` for the order of turns and for nulls; other columns of
    ``turns`` are left out.
    """
    spark = turns.sparkSession
    path = new_run_dir(spark, "conversations")
    mark_faults(turns).write.parquet(path)
    marked = spark.read.parquet(path)
    kind = marked.schema["conv_id"].dataType.simpleString()
    columns = ["conv_id", "place", "position", "edit", "new_role", "cost"]

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema, rows = None, []

        def conversations() -> Iterator[tuple[object, str]]:
            nonlocal schema
            current, letters = None, []
            for batch in batches:
                schema = pa.schema(
                    [("conv_id", batch.schema.field("conv_id").type), ("place", pa.int64()), ("position", pa.int64()),
                     ("edit", pa.string()), ("new_role", pa.string()), ("cost", pa.int64())]
                )
                for conv, letter in _letters(batch):
                    if letters and conv != current:
                        yield current, "".join(letters)
                        letters = []
                    current = conv
                    letters.append(letter)
            if letters:
                yield current, "".join(letters)

        for conv, letters in conversations():
            for row in _edit_rows(conv, letters):
                rows.append(row)
                if len(rows) == BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist([dict(zip(columns, r, strict=True)) for r in rows], schema=schema)
                    rows = []
        if rows:
            yield pa.RecordBatch.from_pylist([dict(zip(columns, r, strict=True)) for r in rows], schema=schema)

    letters = marked.select("conv_id", "position", F.left("role", F.lit(1)).alias("initial"), "fault")
    edits = (
        letters.repartition("conv_id")
        .sortWithinPartitions("conv_id", "position")
        .mapInArrow(plan, f"conv_id {kind}, place long, position long, edit string, new_role string, cost long")
    )
    found = marked.select(F.col("conv_id").alias("of"), F.col("position").alias("at"), "turn", "role", "text", "fault")
    same = edits["conv_id"].eqNullSafe(found["of"]) & (edits["position"] == found["at"])
    return edits.join(found, same, "left").select(
        "conv_id",
        "place",
        "edit",
        "cost",
        F.coalesce("new_role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        "turn",
        F.col("role").alias("found_role"),
        "fault",
    )


class _Summary:
    """Running totals of one conversation's edits."""

    def __init__(self):
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.first = self.turn = self.initial = None
        self.turns = self.illegal = self.cost = 0
        self.edits: list[str] = []
        self.digest = hashlib.sha256()
        self.empty = True

    def add(self, edit: str, cost: int, role: str, text: str, turn: int | None, found_role: str | None, fault: str | None) -> None:
        self.edits.append(edit)
        self.cost += cost
        if edit != "D":
            self.digest.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode())
            self.empty = False
        if edit == "I":
            return
        if fault:
            self.faults[fault] += 1
        if turn is not None and turn != self.turn:
            self.first = turn if self.first is None else self.first
            self.turn = turn
            self.turns += 1
        if self.initial is not None:
            self.illegal += self.initial + found_role[:1] not in ("su", "ua", "au")
        self.initial = found_role[:1]

    def row(self, conv: object) -> dict:
        gaps = self.turn - self.first + 1 - self.turns if self.turns else 0
        return {
            "conv_id": conv, "gaps": gaps, **self.faults, "illegal": self.illegal, "cost": self.cost,
            "audit": "".join(self.edits), "repaired_sha256": self.digest.hexdigest(),
        }


def repair_report(edits: DataFrame) -> DataFrame:
    """One row for each conversation in the result of ``repair_turns``: conv_id,
    gaps (turn numbers missing between the first and the last), the numbers of
    blank, duplicate and truncated turns, illegal (neighbouring turns whose
    roles may not follow each other), cost, audit (the letters of all edits) and
    repaired_sha256, the digest of the lines ``role:text`` that remain.

    A conversation streams through its task turn by turn, whatever its length;
    only its audit grows.
    """
    kind = edits.schema["conv_id"].dataType.simpleString()
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    parts = ["edit", "cost", "role", "text", "turn", "found_role", "fault"]

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, summary, rows, schema = None, None, [], None
        for batch in batches:
            schema = pa.schema(
                [("conv_id", batch.schema.field("conv_id").type), *[(c, pa.int64()) for c in counts],
                 ("audit", pa.string()), ("repaired_sha256", pa.string())]
            )
            for conv, *values in zip(*(batch.column(c).to_pylist() for c in ("conv_id", *parts)), strict=True):
                if summary is None or conv != current:
                    if summary is not None:
                        rows.append(summary.row(current))
                    current, summary = conv, _Summary()
                summary.add(*values)
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=schema)
                rows = []
        if summary is not None:
            yield pa.RecordBatch.from_pylist([summary.row(current)], schema=schema)

    return (
        edits.select("conv_id", "place", *parts)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "place")
        .mapInArrow(summarise, f"conv_id {kind}, {', '.join(f'{c} long' for c in counts)}, audit string, repaired_sha256 string")
    )
