"""Conversation repair against an exhaustive search. All conversations are made up for the tests."""

from __future__ import annotations

import itertools
import random
import re

import pytest

from wardflow.llm.conversations import apply_audit, cheapest_repair, faults, repaired

ROWS = "conv_id long, turn long, role string, text string"


def _exhaustive(messages):
    """The cheapest (cost, audit) over all edits, with up to two inserts in every gap."""
    best = None

    def go(at, roles, cost, audit):
        nonlocal best
        if best and cost > best[0]:
            return
        for inserts in range(3):
            for added in itertools.product("ua", repeat=inserts):
                now, price, trail = roles + "".join(added), cost + 3 * inserts, audit + "I" * inserts
                if at == len(messages):
                    if re.fullmatch("(s?(ua)+)?", now) and (best is None or (price, trail) < best):
                        best = (price, trail)
                    continue
                letter, fault = messages[at]
                go(at + 1, now, price + 4, trail + "D")
                if fault not in ("blank", "duplicate"):
                    more = 3 if fault else 0
                    if letter:
                        go(at + 1, now + letter, price + more, trail + "K")
                    for role in "ua":
                        go(at + 1, now + role, price + 3 + more, trail + "R")

    go(0, "", 0, "")
    return best


def test_repairs_equal_an_exhaustive_search():
    draw = random.Random(3)
    for _ in range(250):
        messages = [(draw.choice(["s", "u", "u", "a", "a", "t", ""]), draw.choice([None] * 4 + ["blank", "duplicate", "truncated"]))
                    for _ in range(draw.randrange(5))]
        assert cheapest_repair(messages) == _exhaustive(messages), messages


def test_first_fault_counts():
    assert faults([("user", " \t"), ("user", "Hi. "), ("user", "Hi. "), ("user", " \t"), ("assistant", "Hi. "),
                   ("user", "so")]) == ["blank", None, "duplicate", "blank", None, "truncated"]


def test_a_long_conversation_is_repaired_step_by_step():
    messages = [(letter, fault) for letter, fault in zip("suuatus" * 3000, [None, "truncated", None, "blank"] * 5250)]
    cost, audit = cheapest_repair(messages)
    assert cost > 0 and len(audit) >= len(messages)
    roles = "".join(role[0] for role, _ in apply_audit([(letter, "") for letter, _ in messages], audit))
    assert re.fullmatch("(s?(ua)+)?", roles)


def test_rows_and_odd_values(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes."), (1, 1, "assistant", "Yes."), (1, 4, "user", "And"),
            (2, None, None, None), (2, None, "user", "Well?"), (3, 5, "system", "Be kind.")]
    found = {r.conv_id: r for r in repaired(spark.createDataFrame(rows, ROWS)).collect()}
    one = found[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal) == (2, 0, 1, 1, 1)
    assert (one.cost, one.audit) == (8, "KKDD")
    assert [tuple(m) for m in one.messages] == [("user", "Hi."), ("assistant", "Yes.")]
    assert (found[2].gaps, found[2].blank, found[2].cost, found[2].audit) == (0, 1, 7, "DKI")
    assert [tuple(m) for m in found[2].messages] == [("user", "Well?"), ("assistant", "")]
    assert (found[3].cost, found[3].audit, found[3].messages) == (4, "D", [])


@pytest.mark.parametrize("extra", [False, True])
def test_empty_table_and_clashing_columns(spark, extra):
    table = spark.createDataFrame([] if not extra else [(1, 1, "user", "Hi.", "x", 2)], ROWS + ", audit string, cost long")
    assert repaired(table).count() == extra
