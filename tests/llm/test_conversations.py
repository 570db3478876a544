"""Repair of conversations against all possible edits of short ones."""

from __future__ import annotations

import functools
import hashlib
import random
import re

import pytest

from quarry.llm import conversations
from quarry.llm.conversations import Histories, edit_block


def best_by_suffix(initials: str, faults: list[str | None]) -> tuple[int, str]:
    """The cheapest edits that end in a sound conversation, from the last turn back."""
    @functools.cache
    def rest(at: int, state: int, inserted: int) -> tuple[int, str]:
        found = []
        if at == len(initials) and state in (0, 3):
            found.append((0, ""))
        follow = "u" if state in (0, 1, 3) else "a"
        after = 2 if follow == "u" else 3

        def step(cost, letter, *to):
            c, text = rest(*to)
            found.append((c + cost, letter + text))

        if inserted < 3:
            step(5, "I", at, after, inserted + 1)
        if at < len(initials):
            step(2, "D", at + 1, state, 0)
            if faults[at] in (None, "truncated"):
                more = 5 if faults[at] else 0
                step(more + 1, "R", at + 1, after, 0)
                if initials[at] == follow:
                    step(more, "K", at + 1, after, 0)
                if initials[at] == "s" and state == 0:
                    step(more, "K", at + 1, 1, 0)
        return min(found, default=(10**9, ""))

    return rest(0, 0, 0)


def finished(initials, faults):
    ends = []
    for state, cost, letters in edit_block(list(initials), faults, 0):
        tail = conversations.MISSING[state]
        ends.append((cost + 5 * len(tail), letters + "I" * len(tail)))
    return min(ends)


def test_edits_are_the_cheapest_and_first_in_order():
    draw = random.Random(3)
    for _ in range(1500):
        n = draw.randint(1, 9)
        initials = "".join(draw.choice("suuaax") for _ in range(n))
        faults = [draw.choice([None, None, None, "blank", "duplicate", "truncated"]) for _ in range(n)]
        assert finished(initials, faults) == best_by_suffix(initials, faults), (initials, faults)


@pytest.mark.parametrize("base", [conversations._BASE, 0])  # with base 0 only the last symbols are hashed, so hashes collide
def test_histories_are_ordered_like_lists(base):
    draw = random.Random(5)
    log, lists = Histories(base), {0: []}
    for _ in range(400):
        node = draw.choice(list(lists)[-20:])
        symbol = draw.randint(0, 1)
        lists[log.add(node, symbol)] = [*lists[node], symbol]
    for _ in range(3000):
        a, b = draw.choice(list(lists)), draw.choice(list(lists))
        assert log.symbols(a) == lists[a]
        assert log.before(a, b) == (lists[a] < lists[b]), (lists[a], lists[b])


def expected(rows):
    """The report of one conversation, by plain loops; ``rows`` are (turn, role, text)."""
    rows = sorted(((t is not None, t or 0), r or "", x or "") for t, r, x in rows)
    seen, faults = set(), []
    for _, role, text in rows:
        last = re.sub("[\x20\x09-\x0d]+$", "", text)[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else None if last in ".!?" else "truncated")
        seen.add((role, text))
    initials = [r[:1] for _, r, _ in rows]
    turns = {t for (known, t), _, _ in rows if known}
    cost, audit = best_by_suffix("".join(i or "-" for i in initials), faults) if rows else (0, "")
    left, state, at = [], 0, 0
    for edit in audit:
        if edit != "D":
            system = edit == "K" and state == 0 and initials[at] == "s"
            state = 1 if system else conversations.AFTER[state]
            role, text = ("", "") if edit == "I" else rows[at][1:]
            left.append(f"{role if edit == 'K' else {2: 'user', 3: 'assistant'}[state]}:{text}")
        at += edit != "I"
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit, hashlib.sha256("\n".join(left).encode()).hexdigest())


@pytest.mark.parametrize("turns_at_once", [8192, 4])
def test_reports_equal_plain_loops(spark, turns_at_once):
    draw = random.Random(7)
    # Turns made up for the test, with nulls, repeated turn numbers, blanks and cut-off ends.
    texts = ["Yes.", "No!", "Why?", "and then", "", " \n", None, "Long " * 5000 + "end.", "É.", "Ok. \t"]
    rows = [(c, draw.choice([None, *range(12)]), draw.choice(["user", "assistant", "system", "user", "assistant", None, "tool", ""]), draw.choice(texts if c is None or c % 2 else texts[:3]), "extra")
            for c in [None, *range(40)] for _ in range(draw.randint(1, 14))]
    rows += [(77, k, "user" if k % 3 else "assistant", f"Line {k}.", "extra") for k in range(60)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, letters string")
    everyone = turns.unionByName(spark.createDataFrame([(999, 1, "user", "gone", "")], turns.schema))
    found = {r[0]: tuple(r)[1:] for r in conversations.repair_report(turns, everyone, turns_at_once).collect()}
    assert set(found) == {r[0] for r in rows} | {999}
    for conv in found:
        assert found[conv] == expected([r[1:4] for r in rows if r[0] == conv]), conv
    assert conversations.repair_report(turns.limit(0), turns.limit(0)).count() == 0
