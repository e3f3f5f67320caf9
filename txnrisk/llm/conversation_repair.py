"""Cheapest repair of damaged conversations, by checkpointed dynamic programming.

A repaired conversation is empty, or an optional system turn and then pairs of a
user and an assistant turn. Each turn is kept, gets another role or is deleted,
and empty turns may be inserted; the edits with the smallest total cost win.

What the rest of a conversation costs depends on four states: nothing written yet,
or the last turn written was of the system, the user or the assistant. A row turns
the four costs behind it into the four before it. With n rows in all, conversations
are cut into blocks of about the square root of n rows, in three passes:

1. Every block is reduced to the costs between its first and its last state.
2. Going backwards over the blocks of a conversation gives the costs at each
   block's end, the checkpoint. Only these are stored.
3. Every block works out its inner costs again from its checkpoint and walks
   forward along the cheapest edits.

So neither a task nor a conversation's summary holds more than about the square
root of n entries, however long one conversation is.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.digests import EMPTY, digests_in_order
from txnrisk.llm.ranking import ranked
from txnrisk.llm.texts import bound_batches
from txnrisk.session import materialize

DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5

#: White space that separates words.
SPACE = " \t\n\x0b\x0c\r"

INITIALS = "sua"
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a written user or assistant turn, by the state before it.
NEXT = [USER, USER, ASSISTANT, USER]
_NEVER = 1 << 60
#: Costs after the last row: what has to be inserted to end on an assistant turn.
_END = [0, 2 * INSERT, INSERT, 0]

SOUND, BLANK, DUPLICATE, CUT = range(4)


def kept_state(state: int, initial: int) -> int | None:
    """State after keeping a turn whose role starts with ``INITIALS[initial]``; None if it may not stand there."""
    if initial == 0:
        return SYSTEM if state == START else None
    return NEXT[state] if initial < 3 and NEXT[state] == initial + 1 else None


def _choices(code: int, state: int) -> list[tuple[str, int, int]]:
    """Edits of one row as (initial of the edit, cost, state after it)."""
    fault, initial = divmod(code, 4)
    found = [("D", DELETE, state)]
    if fault not in (BLANK, DUPLICATE):
        extra = TRUNCATED if fault == CUT else 0
        kept = kept_state(state, initial)
        if kept is not None:
            found.append(("K", extra, kept))
        found.append(("R", REROLE + extra, NEXT[state]))
    return found


#: For every kind of row and state, its edits.
CHOICES = [[_choices(code, state) for state in range(4)] for code in range(16)]


def before_row(code: int, after: list[int]) -> list[int]:
    """Costs in each state before a row, from those after it; turns may be inserted before the row."""
    costs = [min(cost + after[to] for _, cost, to in CHOICES[code][state]) for state in range(4)]
    costs[USER] = min(costs[USER], INSERT + costs[ASSISTANT])
    for state in (START, SYSTEM, ASSISTANT):
        costs[state] = min(costs[state], INSERT + costs[USER])
    return costs


def _codes(text: str) -> list[int]:
    return [ord(c) - 65 for c in text]


def block_costs(codes: str) -> list[list[int]]:
    """For each state at the block's end, the costs of reaching it from each state at its start."""
    found = []
    for end in range(4):
        costs = [0 if state == end else _NEVER for state in range(4)]
        for code in reversed(_codes(codes)):
            costs = before_row(code, costs)
        found.append([min(c, _NEVER) for c in costs])
    return found


def checkpoints(blocks: list[list[list[int]]]) -> list[list[int]]:
    """Costs at the start of the first block, then at the end of each block."""
    costs = [_END]
    for between in reversed(blocks):
        costs.append([min(between[end][state] + costs[-1][end] for end in range(4)) for state in range(4)])
    return costs[::-1]


def walk(codes: str, end: list[int], last: bool, state: int) -> tuple[str, int]:
    """The first of the cheapest edits of a block in ASCII order, and the state after them."""
    rows = _codes(codes)
    costs = [end]
    for code in reversed(rows):
        costs.append(before_row(code, costs[-1]))
    edits = []
    for code in rows:
        here, after = costs.pop(), costs[-1]
        while True:
            tight = {e: to for e, cost, to in CHOICES[code][state] if cost + after[to] == here[state]}
            if "D" not in tight and INSERT + here[NEXT[state]] == here[state]:
                edits.append("I")
                state = NEXT[state]
                continue
            edit = min(tight)
            edits.append(edit)
            state = tight[edit]
            break
    while last and state in (SYSTEM, USER):
        edits.append("I")
        state = NEXT[state]
    return "".join(edits), state


def _walks(codes: str, end: list[int], last: bool) -> dict:
    found = [walk(codes, end, last, state) for state in range(4)]
    initials = [code % 4 for code in _codes(codes)]
    pairs = zip(initials, initials[1:], strict=False)
    return {"audits": [a for a, _ in found], "states": [s for _, s in found], "first": initials[0], "last": initials[-1],
            "illegal": sum(not _may_follow(a, b) for a, b in pairs)}


def _may_follow(initial: int, following: int) -> bool:
    return (initial, following) in ((0, 1), (1, 2), (2, 1))


def _chain(states: list[list[int]], firsts: list[int], lasts: list[int]) -> dict:
    """The state at the start of each block, and the pairs of roles across blocks that may not follow each other."""
    found = [START]
    for after in states[:-1]:
        found.append(after[found[-1]])
    across = zip(lasts, firsts[1:], strict=False)
    return {"starts": found, "illegal": sum(not _may_follow(a, b) for a, b in across)}


def _order() -> list:
    return ["conv_id", F.asc_nulls_first("turn"), "role", "digest"]


def _clean(turns: DataFrame) -> DataFrame:
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), F.md5(text).alias("digest"))


def coded_turns(turns: DataFrame) -> DataFrame:
    """Every turn with its place in the order of all (``rank``), its first ``fault`` and its role's ``initial``."""
    shown = F.rtrim("text", F.lit(SPACE))
    small = _clean(turns).select("conv_id", "turn", "role", "digest", (shown == "").alias("blank"),
                                 (~F.right(shown, F.lit(1)).isin(".", "!", "?")).alias("cut"))
    placed = ranked(small, _order())
    # The first of equal turns is no duplicate; places are unique, so that no key of this join is frequent.
    first = placed.groupBy("conv_id", "role", "digest").agg(F.min("rank").alias("rank")).select("rank", F.lit(True).alias("first"))
    fault = F.when(F.col("blank"), BLANK).when(F.col("first").isNull(), DUPLICATE).when(F.col("cut"), CUT).otherwise(SOUND)
    initial = F.pmod(F.call_function("locate", F.substring("role", 1, 1), F.lit(INITIALS)) - 1, F.lit(4))
    initial = F.when(F.col("role") == "", 3).otherwise(initial)
    return placed.join(first, "rank", "left").select("conv_id", "turn", "rank", fault.alias("fault"), initial.alias("initial"))


def repair_plans(coded: DataFrame) -> DataFrame:
    """The cheapest edits per conversation and block of rows: ``conv_id``, ``block``, ``audit``, ``cost``, ``illegal``.

    ``audit`` has the initials of Keep, Rerole, Delete and Insert in order.
    ``cost`` and ``illegal`` (neighbouring roles that may not follow each other)
    add up over a conversation's blocks.
    """
    rows = math.isqrt(coded.count()) + 1
    letter = F.char(65 + 4 * F.col("fault") + F.col("initial"))
    ordered = F.array_sort(F.collect_list(F.struct("rank", letter.alias("letter"))))
    blocks = coded.groupBy("conv_id", F.expr(f"rank div {rows}").alias("block")).agg(
        F.array_join(ordered["letter"], "").alias("codes"))
    blocks = materialize(blocks, "repair-blocks")

    costs = F.udf(block_costs, "array<array<bigint>>", useArrow=True)
    back = F.udf(checkpoints, "array<array<bigint>>", useArrow=True)
    summary = F.array_sort(F.collect_list(F.struct("block", "between")))
    ends = blocks.select("conv_id", "block", costs("codes").alias("between")).groupBy("conv_id").agg(summary.alias("all"))
    ends = ends.select("conv_id", F.col("all")["block"].alias("blocks"), back(F.col("all")["between"]).alias("costs"))
    ends = ends.select("conv_id", F.posexplode("blocks").alias("at", "block"), "costs", F.size("blocks").alias("n")).select(
        "conv_id", "block", F.get("costs", F.col("at") + 1).alias("end"), (F.col("at") + 1 == F.col("n")).alias("last"),
        F.when(F.col("at") == 0, F.get(F.get("costs", F.lit(0)), F.lit(START))).otherwise(0).alias("cost"))

    walks = F.udf(_walks, "audits array<string>, states array<int>, first int, last int, illegal bigint", useArrow=True)
    walked = blocks.join(ends, ["conv_id", "block"]).select("conv_id", "block", "cost", walks("codes", "end", "last").alias("walk"))
    walked = materialize(walked.select("conv_id", "block", "cost", "walk.*"), "repair-walks")
    chain = F.udf(_chain, "starts array<int>, illegal bigint", useArrow=True)
    summary = F.array_sort(F.collect_list(F.struct("block", "states", "first", "last")))
    starts = walked.groupBy("conv_id").agg(summary.alias("all")).select(
        "conv_id", F.col("all")["block"].alias("blocks"),
        chain(F.col("all")["states"], F.col("all")["first"], F.col("all")["last"]).alias("chain"))
    starts = starts.select("conv_id", F.posexplode("blocks").alias("at", "block"), "chain").select(
        "conv_id", "block", F.get("chain.starts", F.col("at")).alias("start"),
        F.when(F.col("at") == 0, F.col("chain.illegal")).otherwise(0).alias("across"))
    return walked.join(starts, ["conv_id", "block"]).select(
        "conv_id", "block", F.get("audits", F.col("start")).alias("audit"), "cost", (F.col("illegal") + F.col("across")).alias("illegal"))


def _apply_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rewrite conversations whose edits come before their turns."""
    conv, audit, at, state, place = None, "", 0, START, 0
    out: list[tuple] = []

    def write(role: str, text: str) -> None:
        nonlocal place
        out.append((conv, place, role, text))
        place += 1

    def insert() -> None:
        """Turns to be inserted before the next row."""
        nonlocal at, state
        while audit[at : at + 1] == "I":
            state, at = NEXT[state], at + 1
            write("user" if state == USER else "assistant", "")

    def flush() -> pa.RecordBatch:
        columns = list(zip(*out, strict=True)) or [[], [], [], []]
        out.clear()
        types = [pa.int64(), pa.int64(), pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                          names=["conv_id", "place", "role", "text"])

    for batch in batches:
        for new, edits, role, text in zip(*(batch.column(n) for n in ("conv_id", "audit", "role", "text")), strict=True):
            new, edits, role = new.as_py(), edits.as_py(), role.as_py()
            if edits is not None:
                if new != conv:
                    insert()
                    conv, audit, at, state, place = new, "", 0, START, 0
                audit += edits
                continue
            insert()
            edit, at = audit[at], at + 1
            if edit == "D":
                continue
            if edit == "R":
                state = NEXT[state]
                role = "user" if state == USER else "assistant"
            else:
                state = SYSTEM if role[0] == "s" else NEXT[state]
            write(role, text.as_py())
        yield flush()
    insert()
    yield flush()


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``place`` from 0, ``role``, ``text``.

    A conversation's turns follow each other in one partition, in order. Texts
    pass through one after another; only the edits of a conversation are held, a
    letter per turn.
    """
    both = plans.select("conv_id", "block", "audit").unionByName(_clean(turns), allowMissingColumns=True)
    bound_batches(turns.sparkSession)
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_last("block"), *_order()[1:])
    return ordered.select("conv_id", "audit", "role", "text").mapInArrow(
        _apply_edits, "conv_id long, place long, role string, text string")


def repair_report(turns: DataFrame) -> DataFrame:
    """Faults, cheapest repair and its digest, one row per conversation.

    Reads ``conv_id`` (a whole number), ``turn``, ``role`` and ``text`` of
    ``turns``; other columns are ignored. Turns without a number come first, and
    turns of equal number are ordered by role and a hash of the text. A null role
    or text counts as empty. An empty table gives an empty report.

    ``gaps`` counts the numbers missing between the first and the last turn.
    ``blank``, ``duplicate`` (same role and text as an earlier turn) and
    ``truncated`` (no ``.``, ``!`` or ``?`` at the end) count the first fault of
    each turn. ``repaired_sha256`` is the digest of the repaired ``role:text`` lines.
    """
    coded = materialize(coded_turns(turns), "coded-turns")
    per_turn = coded.groupBy("conv_id", "turn").agg(*[
        F.count_if(F.col("fault") == fault).alias(name) for name, fault in (("blank", BLANK), ("duplicate", DUPLICATE), ("truncated", CUT))])
    faults = per_turn.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"),
        *[F.sum(name).alias(name) for name in ("blank", "duplicate", "truncated")])
    plans = materialize(repair_plans(coded), "repair-plans")
    audit = F.array_join(F.array_sort(F.collect_list(F.struct("block", "audit")))["audit"], "")
    edits = plans.groupBy("conv_id").agg(F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"), audit.alias("audit"))
    lines = repaired_turns(turns, plans).withColumn("line", F.concat_ws(":", "role", "text"))
    digests = digests_in_order(lines, "conv_id", "line", "\n", "repaired_sha256")
    return faults.join(edits, "conv_id").join(digests, "conv_id", "left").fillna(EMPTY, ["repaired_sha256"])
