"""Conversation repair and the tree of beginnings against plain versions. All turns are made up here."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from functools import lru_cache

import numpy as np

from txnrisk.llm import conversation_repair as R
from txnrisk.llm import conversation_tree as T

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "conv_id long, turn long, role string, text string, digest string, rank int"


def _turns(n: int = 40, longest: int = 12, seed: int = 5) -> list[tuple]:
    """Few roles and texts, so that repeats, faults and equal conversations are common; the two columns more are clashing names."""
    draw, rows = random.Random(seed), []
    for conv in range(-2, n):
        turns = range(longest * 8 if conv == 7 else draw.randint(1, longest))
        for turn in turns:
            turn = None if draw.random() < 0.05 else turn + (draw.random() < 0.1)
            role = draw.choice(["user", "assistant", "user", "assistant", "system", "tool", None, "user"])
            text = draw.choice(["Yes.", "No", "So it is! ", " \n", "", None, *[f"Number {draw.randint(0, 40)}." for _ in range(12)]])
            rows.append((conv, turn, role, text, "own", 1))
    return rows + rows[10:13]


def _in_order(rows: list[tuple]) -> dict[int, list[tuple[int | None, str, str]]]:
    found = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        found[conv].append((turn, role or "", text or ""))
    for turns in found.values():
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], hashlib.md5(t[2].encode()).hexdigest()))
    return found


def plain_repair(turns: list[tuple]) -> tuple:
    """Faults and the cheapest edits by trying every edit of every turn."""
    rows, seen = [], set()
    for _, role, text in turns:
        shown = text.strip(R.SPACE)
        fault = "blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else ""
        seen.add((role, text))
        rows.append((role, text, fault))
    follows = {"": "u", "s": "u", "u": "a", "a": "u"}

    @lru_cache(None)
    def best(at: int, last: str, inserted: int) -> tuple[int, str]:
        ways = []
        if at == len(rows) and last in ("", "a"):
            ways.append((0, ""))
        if inserted < 2:
            cost, audit = best(at, follows[last], inserted + 1)
            ways.append((cost + 5, "I" + audit))
        if at < len(rows):
            role, _, fault = rows[at]
            cost, audit = best(at + 1, last, 0)
            ways.append((cost + 2, "D" + audit))
            if fault not in ("blank", "duplicate"):
                extra = 5 * (fault == "truncated")
                if role[:1] == follows[last] or (role[:1], last) == ("s", ""):
                    cost, audit = best(at + 1, role[0], 0)
                    ways.append((cost + extra, "K" + audit))
                cost, audit = best(at + 1, follows[last], 0)
                ways.append((cost + extra + 1, "R" + audit))
        return min(ways, default=(10**9, ""))

    cost, audit = best(0, "", 0)
    lines, at, last = [], 0, ""
    for edit in audit:
        role, text = rows[at][:2] if edit != "I" else ("", "")
        at += edit != "I"
        if edit == "D":
            continue
        last = role[0] if edit == "K" else follows[last]
        lines.append(f"{role if edit == 'K' else 'user' if last == 'u' else 'assistant'}:{text}")
    known = [t for t, _, _ in turns if t is not None]
    faults = [f for _, _, f in rows]
    illegal = sum((a[0][:1] + b[0][:1]) not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))
    return (max(known) - min(known) + 1 - len(set(known)) if known else 0, *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
            illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_repairs_equal_trying_every_edit(spark):
    rows = _turns()
    report = R.repair_report(spark.createDataFrame(rows, SCHEMA).repartition(3))
    found = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, r.repaired_sha256) for r in report.collect()}
    assert found == {conv: plain_repair(turns) for conv, turns in _in_order(rows).items()}


def test_no_turns_give_an_empty_report(spark):
    assert R.repair_report(spark.createDataFrame([], SCHEMA)).collect() == []


def plain_tree(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv in sorted(conversations):
        for depth in range(len(conversations[conv]) + 1):
            members[tuple(conversations[conv][:depth])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    totals = {}
    for node in sorted(members, key=len, reverse=True):
        below = [totals[c] for c in children[node]]
        saved = (len(members[node]) - 1) * len(WORD.findall(node[-1][1])) if node else 0
        totals[node] = (sum(b[0] for b in below) or 1, saved + sum(b[1] for b in below))
    return {(m[0], len(n), members[n[:-1]][0] if n else None, len(m), len(children[n]), *totals[n],
             hashlib.sha256(",".join(str(c) for c in m if len(conversations[c]) == len(n)).encode()).hexdigest()) for n, m in members.items()}


def test_the_tree_equals_a_plain_one(spark):
    draw = random.Random(2)
    texts = ["Yes.", "No, never again.", "", "Perhaps so"]
    rows = [(conv, turn, draw.choice(["user", None]), draw.choice(texts[: 1 + turn % 4]), "own", 1)
            for conv in range(150) for turn in range(60 if conv % 50 == 9 else draw.randint(0, 6))]
    # One conversation with 40 copies, and one without turns.
    rows += [(1000 + copy, turn, "user", f"Turn {turn} of many.", "own", 1) for copy in range(40) for turn in range(30)]
    ids = sorted({r[0] for r in rows} | {5000})
    tree = T.prefix_tree(spark.createDataFrame(rows, SCHEMA).repartition(4), spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    ordered = _in_order(rows)
    assert {tuple(r) for r in tree.collect()} == plain_tree({i: [t[1:] for t in ordered.get(i, [])] for i in ids})


def test_no_conversations_give_an_empty_tree(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert T.prefix_tree(empty, empty.select("conv_id")).collect() == []


def test_centroid_totals_of_random_trees_chains_and_stars():
    draw = random.Random(4)
    for shape in range(60):
        n = draw.randint(1, 300)
        parent = [-1] + [(i - 1, 0, draw.randrange(i))[shape % 3] for i in range(1, n)]
        value = np.array([[draw.randint(-5, 9), 1] for _ in parent])
        want, weight = value.copy(), [draw.randint(1, 9) for _ in parent]
        for i in range(n - 1, 0, -1):
            want[parent[i]] += want[i]
            weight[parent[i]] += weight[i]
        assert (T.centroid_totals(parent, weight, value) == want).all()
