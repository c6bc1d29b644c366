"""Repair the structure of conversations at the least cost.

A sound conversation is empty, or an optional system message followed by pairs
of a user's and an assistant's message. A conversation is repaired by one edit
per message, and by messages put in between:

======  ==========================  ====
edit                                cost
======  ==========================  ====
``K``   keep the message               0
``R``   give it the fitting role       3
``D``   delete it                      4
``I``   insert an empty message        3
======  ==========================  ====

Blank messages and repeats must go, and a truncated message that stays costs 3
more. The edits' letters in order are the audit; of the cheapest repairs the
one with the first audit in code point order is taken.

The search goes depth first with a stack of its own. Lower bounds on what the
messages that are left will cost cut off every prefix that cannot beat the best
repair so far, and a table per message and role drops prefixes that reach the
same point no better than an earlier one. Edits are tried in the order of their
letters, so an earlier prefix of equal cost has the smaller audit. The bounds
know which role comes next and are tight, so a long conversation takes no more
steps per message than a short one.

Defined results: a null role or text is one space; messages are taken by turn,
role and text, nulls first; a role counts by its first letter; a conversation
is worked on in one task, since its audit is one value.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\v\f\r"
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3

#: Where a repaired conversation stands: at its start, or after a system, user or assistant message.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The user's or assistant's place that may come next, and what each first letter leads to.
NEXT = (USER, USER, ASSISTANT, USER)
FITS = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
NAMES = {USER: "user", ASSISTANT: "assistant"}

#: Conversations returned at once.
BATCH = 1000


def faults(messages: list[tuple[str, str]]) -> list[str | None]:
    """The first fault of every message (``role, text``), or None."""
    seen, found = set(), []
    for message in messages:
        words = message[1].rstrip(SPACE)
        found.append(BLANK if not words else DUPLICATE if message in seen else
                     TRUNCATED if words[-1] not in ".!?" else None)
        seen.add(message)
    return found


def _edits(place: int, letter: str, fault: str | None) -> Iterator[tuple[str, int, int]]:
    """Edits of one message at ``place``: letter, cost and the place they lead to, in the letters' order."""
    yield "D", DELETE, place
    if fault not in (BLANK, DUPLICATE):
        extra = CUT_OFF if fault else 0
        if letter in FITS[place]:
            yield "K", extra, FITS[place][letter]
        yield "R", REROLE + extra, NEXT[place]


def suffix_bounds(messages: list[tuple[str, str | None]]) -> list[list[int]]:
    """The least that the messages from each one on can cost, by the place reached before it."""
    def with_inserts(costs: list[int]) -> list[int]:
        once = [min(cost, INSERT + costs[NEXT[place]]) for place, cost in enumerate(costs)]
        return [min(cost, INSERT + once[NEXT[place]]) for place, cost in enumerate(once)]

    bounds = [with_inserts([0, 2 * INSERT, INSERT, 0])]
    for letter, fault in reversed(messages):
        bounds.append(with_inserts([min(cost + bounds[-1][then] for _, cost, then in _edits(place, letter, fault))
                                    for place in range(4)]))
    return bounds[::-1]


def cheapest_repair(messages: list[tuple[str, str | None]]) -> tuple[int, str]:
    """Cost and audit for messages given by their role's first letter and their fault."""
    bounds = suffix_bounds(messages)
    reached: dict[tuple[int, int], int] = {}  # the least cost at which a message and place were reached
    best, audit = bounds[0][START], None
    prefix: list[str] = []
    stack = [(0, START, 0, 0, "")]
    while stack:
        at, place, cost, length, letter = stack.pop()
        if cost + bounds[at][place] > best or reached.get((at, place), cost + 1) <= cost:
            continue
        if audit is not None and cost + bounds[at][place] == best:
            continue  # no cheaper than the best repair, whose audit comes first
        reached[at, place] = cost
        del prefix[length:]
        prefix.append(letter)
        if at == len(messages) and place in (START, ASSISTANT):
            best, audit = cost, "".join(prefix)
            continue
        steps = [(at, NEXT[place], cost + INSERT, length + 1, "I")]
        if at < len(messages):
            steps += [(at + 1, then, cost + more, length + 1, edit)
                      for edit, more, then in _edits(place, *messages[at])]
        stack += sorted(steps, key=itemgetter(4), reverse=True)
    return best, audit


def apply_audit(messages: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The repaired messages."""
    place, left, out = START, iter(messages), []
    for edit in audit:
        role, text = (None, "") if edit == "I" else next(left)
        if edit == "D":
            continue
        place = FITS[place][role[0]] if edit == "K" else NEXT[place]
        out.append((role if edit == "K" else NAMES[place], text))
    return out


def _repair(key, rows: list[tuple]) -> dict:
    messages = [(" " if role is None else role, " " if text is None else text) for _, _, role, text in rows]
    found = faults(messages)
    letters = [role[:1] for role, _ in messages]
    cost, audit = cheapest_repair(list(zip(letters, found)))
    turns = {turn for _, turn, _, _ in rows if turn is not None}
    return {"conv_id": key, "gaps": max(turns) - min(turns) + 1 - len(turns) if turns else 0,
            **{fault: found.count(fault) for fault in (BLANK, DUPLICATE, TRUNCATED)},
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(letters, letters[1:])),
            "cost": cost, "audit": audit,
            "messages": [{"role": role, "text": text} for role, text in apply_audit(messages, audit)]}


def repaired(conversations: DataFrame) -> DataFrame:
    """One row per conversation of ``conv_id, turn, role, text``: its faults, and its cheapest repair.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and
    ``truncated`` the messages with that fault first, ``illegal`` neighbours
    whose roles may not follow each other. ``messages`` are the repaired ones.
    """
    kind = conversations.schema["conv_id"].dataType.simpleString()
    counts = ", ".join(f"{name} long" for name in ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost"))
    result = f"conv_id {kind}, {counts}, audit string, messages array<struct<role:string,text:string>>"
    names = ["conv_id", "turn", "role", "text"]
    rows = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text")
    schema = conversations.sparkSession.createDataFrame([], result).toArrow().schema

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        messages = (row for batch in batches for row in zip(*[batch.column(name).to_pylist() for name in names]))
        out = []
        for key, group in groupby(messages, key=itemgetter(0)):
            out.append(_repair(key, list(group)))
            if len(out) == BATCH:
                yield pa.RecordBatch.from_pylist(out, schema=schema)
                out = []
        yield pa.RecordBatch.from_pylist(out, schema=schema)

    return rows.repartition("conv_id").sortWithinPartitions(*names).mapInArrow(repair, result)
