"""Repair of conversations, held against exhaustive search on short ones."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from farelens.llm.conversations import cheapest_edits, repair_report, repair_turns

SCHEMA = "conv_id long, turn int, role string, text string, place string"


def by_brute_force(turns: str) -> tuple[int, str]:
    """Least (cost, edits) over all edit sequences, cheapest first."""
    queue = [(0, "", 0, "")]
    while queue:
        cost, edits, at, roles = heapq.heappop(queue)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        steps = [(5, "I", at, "u"), (5, "I", at, "a")]
        if at < len(turns):
            steps.append((2, "D", at + 1, ""))
            if turns[at] != "-":
                extra = 5 * turns[at].isupper()
                steps += [(extra, "K", at + 1, turns[at].lower()), (1 + extra, "R", at + 1, "u"), (1 + extra, "R", at + 1, "a")]
        for more, edit, to, role in steps:
            if re.fullmatch("s?(ua)*u?", roles + role):
                heapq.heappush(queue, (cost + more, edits + edit, to, roles + role))
    raise AssertionError


def cost_of(turns: str, edits: str) -> int:
    at, cost = 0, 0
    for edit in edits:
        cost += {"D": 2, "I": 5, "K": 0, "R": 1}[edit]
        if edit in "KR":
            cost += 5 * turns[at].isupper()
        at += edit != "I"
    assert at == len(turns)
    return cost


def test_edits_are_the_cheapest_and_first_in_the_alphabet():
    draw = random.Random(4)
    cases = ["", "-", "s", "u", "a", "S", "UA", "uaU", "sua", "aus"]
    cases += ["".join(draw.choice("suaua-UASx") for _ in range(draw.randint(1, 7))) for _ in range(400)]
    for turns in cases:
        edits = cheapest_edits(turns)
        assert (cost_of(turns, edits), edits) == by_brute_force(turns), turns


def test_a_very_long_conversation_is_repaired():
    turns = "s" + "uaUau-xa" * 20_000
    assert cost_of(turns, cheapest_edits(turns)) <= 2 * turns.count("U") + 4 * turns.count("-") + 2 * turns.count("x")


def test_repaired_turns_and_report(spark):
    # made-up chat turns with one fault of each kind
    rows = [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Hi!"), (1, 4, "user", "Hello."), (1, 5, "user", "And now? "), (1, 6, "user", "I see."),
        (2, None, "assistant", "\t\n"), (2, None, None, None),
        (3, 7, "user", "This stops in the mid"), (3, 8, "assistant", "Yes."), (3, 8, "tool", "No."),
        (None, 1, "system", "Be kind."), (None, 2, "user", "é?"), (None, 3, "assistant", "ü!"),
    ]
    edits = repair_turns(spark.createDataFrame([(*r, "extra") for r in rows], SCHEMA))
    report = {r.conv_id: r for r in repair_report(edits).collect()}

    def digest(*lines: str) -> str:
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    def values(conv: int | None) -> tuple:
        return tuple(report[conv])[1:]

    assert values(1) == (2, 0, 1, 0, 2, 3, "KKDKR", digest("user:Hello.", "assistant:Hi!", "user:And now? ", "assistant:I see."))
    assert values(2) == (0, 2, 0, 0, 1, 4, "DD", digest())
    assert values(3) == (0, 0, 0, 1, 1, 4, "DRR", digest("user:Yes.", "assistant:No."))
    assert values(None) == (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.", "user:é?", "assistant:ü!"))
    kept = edits.where("conv_id = 1 AND edit <> 'D'").orderBy("place").collect()
    assert [(r.turn, r.found_role, r.role) for r in kept][-1] == (6, "user", "assistant")


@pytest.mark.parametrize("step", [repair_turns, lambda rows: repair_report(repair_turns(rows))])
def test_no_turns_no_repairs(spark, step):
    assert step(spark.createDataFrame([], SCHEMA)).count() == 0
