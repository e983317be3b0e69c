"""Repairs against a search through all edits, on conversations made up for the test."""

import itertools
import random
import re

import pytest

from textclf.llm.conversation_repair import cheapest_edits, edited, faults, repair


def every_repair(turns):
    """(cost, audit) of each way to edit (initial, fault) turns into a sound sequence of roles,
    with three insertions at most between two turns."""
    def walk(at, roles, cost, audit, inserted):
        if not re.fullmatch("s?(ua)*u?", roles):
            return
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            yield cost, audit
        if inserted < 3:
            for role in "ua":
                yield from walk(at, roles + role, cost + 3, audit + "I", inserted + 1)
        if at < len(turns):
            initial, fault = turns[at]
            yield from walk(at + 1, roles, cost + 4, audit + "D", 0)
            if fault not in ("blank", "duplicate"):
                extra = 3 if fault == "truncated" else 0
                yield from walk(at + 1, roles + (initial or "-"), cost + extra, audit + "K", 0)
                for role in "ua":
                    yield from walk(at + 1, roles + role, cost + 3 + extra, audit + "R", 0)
    return walk(0, "", 0, "", 0)


def test_cheapest_edits_of_all_short_conversations():
    kinds = [("s", ""), ("u", ""), ("a", ""), ("a", "truncated"), ("u", "blank"), ("t", "")]
    for turns in itertools.chain.from_iterable(itertools.product(kinds, repeat=n) for n in range(4)):
        assert cheapest_edits(turns) == min(every_repair(turns)), turns


def test_long_conversation_ends_in_sound_roles():
    rng = random.Random(3)
    turns = [(rng.choice(["user", "assistant", "system", "tool", ""]), f"{i}{rng.choice('.,!')}") for i in range(20_000)]
    codes = tuple((role[:1], fault) for role, fault in zip((r for r, _ in turns), faults(turns)))
    cost, audit = cheapest_edits(codes)
    assert re.fullmatch("(s?(ua)+)?", "".join(role[:1] for role, _ in edited(turns, audit)))
    paid = {"D": 4, "I": 3, "K": 0, "R": 3}
    kept = [e for e in audit if e != "I"]
    assert cost == sum(map(paid.get, audit)) + 3 * sum(f == "truncated" and e != "D" for e, (_, f) in zip(kept, codes))


def test_rows_with_nulls_ties_and_repeats(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello"), (1, 4, "assistant", "Hello"), (1, None, None, None),
            (None, 2, "user", "Lost?"), (2, 0, "system", "Be kind."), (2, 1, "user", "So."), (2, 1, "assistant", "Yes!")]
    found = {r["conv_id"]: r for r in repair(spark.createDataFrame(
        [(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, audit string")).collect()}
    assert len(found) == 3
    one = found[1]
    assert (one["gaps"], one["blank"], one["duplicate"], one["truncated"], one["illegal"]) == (2, 1, 1, 1, 2)
    assert (one["cost"], one["audit"]) == (11, "DKKD")
    assert [tuple(t) for t in one["repaired"]] == [("user", "Hi."), ("assistant", "Hello")]
    assert found[None]["audit"] == "KI" and found[None]["repaired"][1]["text"] == ""
    # equal turn numbers: the assistant's text comes first by role
    assert found[2]["audit"] == min(every_repair((("s", ""), ("a", ""), ("u", ""))))[1]


def test_empty_table(spark):
    assert repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []


@pytest.mark.parametrize("text, fault", [("", "blank"), (" \t\n", "blank"), ("a. \n", ""), ("a ", "truncated"), ("?!", "")])
def test_faults(text, fault):
    assert faults([("user", text)]) == [fault]
