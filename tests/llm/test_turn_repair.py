"""Repairs against a plain shortest-path search, on conversations made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from repopulse.llm.turn_repair import LETTERS, cheapest_edits, repair_report

SCHEMA = "conv_id long, turn long, role string, text string"
TEXTS = ("Fine.", "Also fine! ", "breaks off", "breaks off too.)", " \t", "", "Ends?\n")


def _cheapest(rows):
    """(cost, initials, repaired turns) by uniform-cost search; rows are (role, text, fault)."""
    queue, seen = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, said, kept = heapq.heappop(queue)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", said):
            return cost, audit, kept
        state = (at, said[-1:])
        if state in seen or not re.fullmatch("s?(ua)*u?", said):
            continue
        seen.add(state)
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 5, audit + "I", at, said + role[0], (*kept, (role, ""))))
        if at < len(rows):
            role, text, fault = rows[at]
            heapq.heappush(queue, (cost + 2, audit + "D", at + 1, said, kept))
            if fault in (None, "truncated"):
                more = 5 if fault else 0
                heapq.heappush(queue, (cost + more, audit + "K", at + 1, said + (role[:1] or "?"), (*kept, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(queue, (cost + more + 1, audit + "R", at + 1, said + new[0], (*kept, (new, text))))


def _faults(rows):
    found = []
    for i, (role, text) in enumerate(rows):
        bare = text.strip(" \t\n\v\f\r")
        found.append((role, text, "blank" if not bare else "duplicate" if (role, text) in rows[:i]
                      else "truncated" if bare[-1] not in ".!?" else None))
    return found


def _expected(turns):
    rows = _faults([(role or "", text or "") for _, role, text in
                    sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", t[2] or ""))])
    cost, audit, kept = _cheapest(rows)
    numbers = [t for t, *_ in turns if t is not None]
    initials = [(role[:1] or "?") for role, *_ in rows]
    kinds = [fault for *_, fault in rows]
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            *(kinds.count(k) for k in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            cost, audit, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest())


def test_report_equals_a_plain_search(spark):
    rng, rows, expected = random.Random(3), [], {}
    for conv in range(300):
        roles = ["system", "user", "assistant", "user", "assistant", rng.choice(["tool", "", None, "User"])]
        turns = [(rng.choice([None, *range(9)]), rng.choice(roles), rng.choice([*TEXTS, *TEXTS[:2] * 4, f"Text {i}.", None]))
                 for i in range(rng.randint(0, 9))]
        expected[conv] = _expected(turns)
        rows += [(conv, *t) for t in turns]
    found = repair_report(spark.createDataFrame(rows, SCHEMA), spark.range(300).withColumnRenamed("id", "conv_id"))
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == expected


@pytest.mark.parametrize("size", [1, 50, 700])
def test_blocks_of_costs_do_not_change_the_edits(size):
    """Long conversations cross many checkpoints; the whole cost must equal that of the edits."""
    rng = random.Random(size)
    turns = "".join(rng.choice(LETTERS) for _ in range(size))
    cost, blocks = cheapest_edits(turns)
    rows = [("?sua"[LETTERS.index(t) // 3] + "x", str(i), (None, "truncated", "blank")[LETTERS.index(t) % 3])
            for i, t in enumerate(turns)]
    if size < 100:
        assert (cost, "".join(b[1] for b in blocks)) == _cheapest(rows)[:2]
    prices = {"D": 2, "I": 5, "K": 0, "R": 1}
    done = [i for _, initials, _ in blocks for i in initials]
    own = iter(turns)
    spent = sum(prices[i] + (5 if i != "I" and LETTERS.index(next(own)) % 3 == 1 and i != "D" else 0) for i in done)
    assert spent == cost and len([i for i in done if i != "I"]) == size


def test_one_conversation_of_many_turns(spark):
    """Longer than what is packed at a time; all turns are sound, so all stay."""
    turns = spark.range(20_001).selectExpr("7L AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role",
                                           "concat('Text ', id, '.') AS text").where("turn < 20000")
    found = repair_report(turns, turns.select("conv_id").distinct()).first()
    lines = "\n".join(f"{('user', 'assistant')[i % 2]}:Text {i}." for i in range(20_000))
    assert found["audit"] == "K" * 20_000 and found["cost"] == 0
    assert found["repaired_sha256"] == hashlib.sha256(lines.encode()).hexdigest()


def test_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repair_report(none, none.select("conv_id")).count() == 0
