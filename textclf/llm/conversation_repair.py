"""Repair of the turn structure of conversations at the least cost.

A well-formed conversation is empty, or starts with a system turn or none, followed by pairs
of a user and an assistant turn. Turns are kept, given another role, deleted or inserted;
every edit has a price, and the cheapest sequence of edits is found by depth-first branch and
bound. Of equally cheap ones, that with the least audit string is taken: one letter for each
edit in order (Delete, Insert, Keep, Rerole).

Spark deals the turns to tasks by conversation, sorted. A task reads them one after another and
holds one conversation at a time, which is also one row of the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
BLANKS = " \t\n\x0b\x0c\r"
ROLES = {"u": "user", "a": "assistant"}
# The roles that may follow the last kept one ("" at the start), and the one to insert or
# change a turn to. A conversation may end after any of ENDS.
FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}
WANTED = {"": "u", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
RESULT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired array<struct<role:string,text:string>>")


def _moves(turn: tuple[str, str] | None, last: str) -> list[tuple[str, int, int, str]]:
    """(letter, price, turns consumed, last role) of each edit that is possible before ``turn``,
    given as (initial of its role, fault), in alphabetical order."""
    insert = ("I", INSERT, 0, WANTED[last])
    if turn is None:
        return [insert]
    initial, fault = turn
    moves = [("D", DELETE, 1, last), insert]
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED if fault == "truncated" else 0
        if initial and initial in FOLLOWERS[last]:
            moves.append(("K", extra, 1, initial))
        moves.append(("R", REROLE + extra, 1, WANTED[last]))
    return moves


def _least_costs(turns: tuple) -> list[dict[str, int]]:
    """For each place and last role, a lower bound of what the remaining turns cost. It is
    reached by some sequence of edits, so no better bound exists."""
    least = [dict.fromkeys(FOLLOWERS, 1 << 60) for _ in range(len(turns) + 1)]
    least[-1].update(dict.fromkeys(ENDS, 0))
    for at in range(len(turns), -1, -1):
        turn = turns[at] if at < len(turns) else None
        for _ in FOLLOWERS:  # insertions stay at the same place: repeat until they have settled
            for last in FOLLOWERS:
                least[at][last] = min(least[at][last], *(price + least[at + used][to] for _, price, used, to in _moves(turn, last)))
    return least


@lru_cache(maxsize=1 << 16)
def cheapest_edits(turns: tuple[tuple[str, str], ...]) -> tuple[int, str]:
    """(cost, audit) of the best repair of turns given as (initial of the role, fault)."""
    least = _least_costs(turns)
    reached: dict[tuple[int, str], int] = {}   # least cost at which a place and last role were reached
    best, audit, path = 1 << 60, "", []
    stack = [(0, "", 0, 0, "")]
    while stack:
        at, last, cost, depth, letter = stack.pop()
        # Siblings are tried from the cheapest bound on, equal ones by letter: what comes later at
        # no lower cost has a greater audit.
        if cost + least[at][last] >= best or cost >= reached.get((at, last), 1 << 60):
            continue
        reached[at, last] = cost
        path[depth - 1:] = [letter] if depth else []
        if at == len(turns) and last in ENDS:
            best, audit = cost, "".join(path)
            continue
        moves = sorted(_moves(turns[at] if at < len(turns) else None, last), key=lambda m: (m[1] + least[at + m[2]][m[3]], m[0]))
        stack += [(at + used, to, cost + price, depth + 1, edit) for edit, price, used, to in reversed(moves)]
    return best, audit


def faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each turn (role, text): blank, duplicate, truncated or none ("")."""
    seen, found = set(), []
    for turn in turns:
        text = turn[1].rstrip(BLANKS)
        found.append("blank" if not text else "duplicate" if turn in seen else "truncated" if text[-1] not in ".!?" else "")
        seen.add(turn)
    return found


def edited(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The turns (role, text) after the edits of ``audit``."""
    out, at, last = [], 0, ""
    for edit in audit:
        if edit in "KR":
            out.append(turns[at] if edit == "K" else (ROLES[WANTED[last]], turns[at][1]))
        elif edit == "I":
            out.append((ROLES[WANTED[last]], ""))
        at += edit != "I"
        if edit != "D":
            last = out[-1][0][:1]
    return out


def _repaired(numbers: list, turns: list[tuple[str, str]]) -> tuple:
    known = {n for n in numbers if n is not None}
    found = faults(turns)
    initials = [role[:1] for role, _ in turns]
    cost, audit = cheapest_edits(tuple(zip(initials, found)))
    return (max(known) - min(known) + 1 - len(known) if known else 0, *map(found.count, ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
            [{"role": role, "text": text} for role, text in edited(turns, audit)])


def repair(turns: DataFrame) -> DataFrame:
    """Repair conversations given as rows (conv_id, turn, role, text), one row for each.

    Columns: conv_id; gaps, the turn numbers missing between the least and the greatest; how
    many turns are blank, duplicate or truncated, by their first fault; illegal, the neighbours
    whose roles may not follow each other; cost, audit and the repaired turns.

    Turns are taken by number, null first, equal numbers by role and text. A null role or text
    is read as one space. Rows without conv_id form one conversation. Other columns are ignored.
    """
    space = F.lit(" ")
    rows = turns.select("conv_id", F.col("turn").cast("long"), F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    kind = dict(turns.dtypes)["conv_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, numbers, said = None, [], []
        schema = None
        for batch in batches:
            schema = schema or pa.schema([batch.schema.field("conv_id"), *_fields()])
            done = []
            for conv, number, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if said and conv != own:
                    done.append((own, *_repaired(numbers, said)))
                    numbers, said = [], []
                own = conv
                numbers.append(number)
                said.append((role, text))
            yield _batch(done, schema)
        if said:
            yield _batch([(own, *_repaired(numbers, said))], schema)

    dealt = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
    return dealt.mapInArrow(run, f"conv_id {kind}, {RESULT}")


def _fields() -> list[pa.Field]:
    turn = pa.struct([pa.field("role", pa.string()), pa.field("text", pa.string())])
    return [*(pa.field(n, pa.int64()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
            pa.field("audit", pa.string()), pa.field("repaired", pa.list_(turn))]


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
