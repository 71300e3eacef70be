"""Repair of damaged conversations by the cheapest edits that restore their order of speakers.

A sound conversation is empty, or has an optional system turn and then user and assistant turns by
turns.  Keeping a turn is free; giving it another speaker, deleting it and inserting an empty turn
cost more and more, and so does keeping a turn that breaks off.  Blank and repeated turns must go.

The cheapest edits come from a dynamic programme over what stands before a turn.  It runs backward
and stores its costs only at checkpoints, a square root of the conversation apart.  Walking forward,
it recomputes one block of costs at a time and takes, of all edits that cost no more than the best,
the one whose initial comes first in ASCII.

Turns reach the programme as one letter each, which says all that matters, so a conversation takes
as many bytes there as the list of its edits does.  Texts are never gathered.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repopulse.operators.ranking import number_rows
from repopulse.session import cut_lineage

SPACE = r"\x20\x09-\x0D"
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: What stands before a turn: nothing, or a turn of the system, the user or the assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Who must speak next (only a system turn may also follow the start), and what ending here costs.
NEXT = (USER, USER, ASSISTANT, USER)
ENDING = (0, 2 * INSERT, INSERT, 0)
NAMES = {USER: "user", ASSISTANT: "assistant"}
FINE, BREAKS_OFF, MUST_GO = range(3)
PACKED = 4096  # turns packed at a time


def _edits(speaker: int, fault: int) -> list[list[tuple[str, int, int]]]:
    """For each state before a turn: its possible edits as (initial, cost, state after it)."""
    found = []
    for state in range(4):
        edits = [("D", DELETE, state)]
        if fault != MUST_GO:
            more = TRUNCATED if fault == BREAKS_OFF else 0
            if speaker == NEXT[state] or (speaker == SYSTEM and state == START):
                edits.append(("K", more, speaker))
            edits.append(("R", REROLE + more, NEXT[state]))
        found.append(edits)
    return found


#: The letter of a turn is the one at 3 * speaker + fault.
LETTERS = "ABCDEFGHIJKL"
EDITS = {letter: _edits(*divmod(i, 3)) for i, letter in enumerate(LETTERS)}


def costs_before(turn: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """The least cost from before a turn to the end, for each state, from the costs after it."""
    start, system, user, assistant = (min([cost + after[then] for _, cost, then in edits]) for edits in EDITS[turn])
    user, assistant = min(user, INSERT + assistant), min(assistant, INSERT + user)
    return min(start, INSERT + user), min(system, INSERT + user), user, assistant


def cheapest_edits(turns: str) -> tuple[int, list[tuple[int, str, str]]]:
    """The least cost, and the edits in blocks of (first turn, initials, state after each edit)."""
    size, step = len(turns), isqrt(len(turns)) + 1
    costs, stored = ENDING, {}
    for at in range(size, 0, -1):
        if at % step == 0 or at == size:
            stored[at] = costs
        costs = costs_before(turns[at - 1], costs)
    total, state, blocks = costs[START], START, []
    for first in range(0, size, step):
        last = min(first + step, size)
        known = [stored.pop(last)]
        for turn in reversed(turns[first:last]):
            known.append(costs_before(turn, known[-1]))
        initials, states = [], []
        for turn in turns[first:last]:
            now, after, initial = known.pop(), known[-1], "I"
            while initial == "I":
                tight = [(i, then) for i, cost, then in EDITS[turn][state] if cost + after[then] == now[state]]
                if INSERT + now[NEXT[state]] == now[state]:
                    tight.append(("I", NEXT[state]))
                initial, state = min(tight)
                initials.append(initial)
                states.append(str(state))
        while last == size and ENDING[state]:
            state = NEXT[state]
            initials.append("I")
            states.append(str(state))
        blocks.append((first, "".join(initials), "".join(states)))
    return total, blocks


def _plan(turns: Column) -> Column:
    """Cost and edits of each conversation, and how many neighbours may not follow one another."""
    kind = "struct<cost:long,illegal:long,blocks:array<struct<first:long,initials:string,states:string>>>"
    follows = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
    legal = {a + b for a in LETTERS for b in LETTERS if (LETTERS.index(a) // 3, LETTERS.index(b) // 3) in follows}

    @F.arrow_udf(kind)
    def plan(conversations: pa.Array) -> pa.Array:
        rows = []
        for one in conversations.to_pylist():
            cost, blocks = cheapest_edits(one)
            rows.append({"cost": cost, "illegal": sum(a + b not in legal for a, b in zip(one, one[1:])),
                         "blocks": [dict(zip(("first", "initials", "states"), b)) for b in blocks]})
        block = pa.struct([("first", pa.int64()), ("initials", pa.string()), ("states", pa.string())])
        return pa.array(rows, pa.struct([("cost", pa.int64()), ("illegal", pa.int64()), ("blocks", pa.list_(block))]))

    return plan(turns)


def find_faults(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) in order, each with its ``position`` and first ``fault``.

    Faults are blank, duplicate (same role and text as an earlier turn) and truncated (no sentence
    ends there); others are null.  Turns without a number come first, equal numbers by role and
    text.  Null roles and texts are empty.  No conversation is gathered, however long.
    """
    order = [F.col("turn").asc_nulls_first(), F.col("role").asc(), F.col("text").asc()]
    rows = number_rows(turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                                    F.coalesce("text", F.lit("")).alias("text")), "conv_id", order, "position")
    first = (rows.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("position").alias("earliest"))
             .select(F.col("conv_id").alias("of"), "earliest"))
    fault = (F.when(~F.col("text").rlike(f"[^{SPACE}]"), "blank").when(F.col("earliest").isNull(), "duplicate")
             .when(~F.col("text").rlike(rf"[.!?][{SPACE}]*\z"), "truncated"))
    return (rows.join(first, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("position") == F.col("earliest")), "left")
            .select("conv_id", "turn", (F.col("position") - 1).alias("position"), "role", "text", fault.alias("fault")))


def plan_repairs(faults: DataFrame) -> DataFrame:
    """One row per conversation of ``find_faults``: counts of its faults and the cheapest edits.

    Columns: conv_id, gaps (numbers missing between the first and the last turn), blank, duplicate,
    truncated, illegal (neighbouring speakers out of order), cost and blocks of edits.
    """
    speaker = F.when(F.col("role") == "", 0).otherwise(F.instr(F.lit("sua"), F.substring("role", 1, 1)))
    fault = F.when(F.col("fault") == "truncated", BREAKS_OFF).when(F.col("fault").isNotNull(), MUST_GO).otherwise(FINE)
    letter = F.substr(F.lit(LETTERS), 3 * speaker + fault + 1, F.lit(1))
    joined = lambda order, text: F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct(order, text))), lambda p: p[text]), "")
    kinds = ("blank", "duplicate", "truncated")
    # The plans take far more time than their few bytes suggest, so the partitions stay as many as they are.
    parts = int(faults.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    packed = (faults.withColumn("letter", letter)
              .groupBy("conv_id", F.floor(F.col("position") / PACKED).alias("part"))
              .agg(joined("position", "letter").alias("letters"), *[F.count_if(F.col("fault") == k).alias(k) for k in kinds])
              .repartition(parts, "conv_id").groupBy("conv_id").agg(joined("part", "letters").alias("letters"), *[F.sum(k).alias(k) for k in kinds])
              .withColumn("plan", _plan(F.col("letters"))))
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    numbers = faults.groupBy(F.col("conv_id").alias("of")).agg(F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"))
    return packed.join(numbers, F.col("conv_id").eqNullSafe(F.col("of"))).select(
        "conv_id", "gaps", *kinds, "plan.illegal", "plan.cost", "plan.blocks")


def repair_turns(faults: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, block and place (their order), role and text."""
    kind = faults.schema["conv_id"].dataType.simpleString()

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (first, initials, states) in enumerate(zip(*(c.to_pylist() for c in batch.columns[1:]))):
                at, rows = first, []
                for place, (initial, state) in enumerate(zip(initials, states)):
                    if initial != "D":
                        rows.append((first, place, None if initial == "I" else at,
                                     None if initial == "K" else NAMES[int(state)]))
                    at += initial != "I"
                columns = zip(*rows) if rows else ((),) * 4
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array([i] * len(rows), pa.int32())), *map(pa.array, columns, kinds)],
                    ["conv_id", "block", "place", "kept", "speaker"])

    edits = (plans.select("conv_id", F.explode("blocks").alias("b")).select("conv_id", "b.*")
             .mapInArrow(edit, f"conv_id {kind}, block long, place long, kept long, speaker string"))
    texts = faults.select(F.col("conv_id").alias("of"), "position", "role", "text")
    return (edits.join(texts, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("kept") == F.col("position")), "left")
            .select("conv_id", "block", "place", F.coalesce("speaker", "role").alias("role"),
                    F.coalesce("text", F.lit("")).alias("text")))


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, digest): SHA-256 of each conversation's ``role:text`` lines, read as a stream."""
    kind = repaired.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, digests, current = [], [], None
        for batch in batches:
            for name, line in zip(batch.column(0), batch.column(1).cast(pa.binary()).to_pylist()):
                if current is None or not name.equals(names[-1]):
                    if current is not None:
                        digests.append(current.hexdigest())
                    names.append(name)
                    current = hashlib.sha256(line)
                else:
                    current.update(b"\n" + line)
        if current is not None:
            digests.append(current.hexdigest())
            yield pa.RecordBatch.from_arrays([pa.array([n.as_py() for n in names], names[0].type), pa.array(digests)],
                                             ["conv_id", "digest"])

    return (repaired.repartition("conv_id").sortWithinPartitions("conv_id", "block", "place")
            .select("conv_id", F.concat("role", F.lit(":"), "text").alias("line"))
            .mapInArrow(digest, f"conv_id {kind}, digest string"))


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest edits and digest of the repaired text of every one of ``conversations``.

    ``conversations`` has their distinct conv_id; those that lost all turns have zeros, no edits and the
    digest of nothing.  ``audit`` is the initials of the edits: Delete, Insert, Keep, Rerole.
    """
    faults = cut_lineage(find_faults(turns))
    plans = cut_lineage(plan_repairs(faults))
    digests = conversation_digests(repair_turns(faults, plans)).withColumnRenamed("conv_id", "repaired_id")
    numbers = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    mine = F.col("all_id").eqNullSafe(F.col("conv_id"))
    return (conversations.select(F.col("conv_id").alias("all_id")).join(plans, mine, "left")
            .join(digests, F.col("all_id").eqNullSafe(F.col("repaired_id")), "left")
            .select(F.col("all_id").alias("conv_id"), *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in numbers],
                    F.coalesce(F.array_join(F.transform("blocks", lambda b: b["initials"]), ""), F.lit("")).alias("audit"),
                    F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))
