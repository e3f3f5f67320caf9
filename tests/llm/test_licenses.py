"""Licence detection against a version without prefilter that compares all detections."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from txnrisk.llm import licenses, queries

PHRASES = {"cc by": "cc-by", "general public license": "gpl"}
# Made up for the test.
PARTS = ["Licensed under the Apache License, Version 2.0.", "GNU General Public License, version 3", "CC BY-NC 4.0", "cc by", "CC BY 2.5 cc  by",
         "All rights reserved.", "Copyright (c) 2019 Someone", "SPDX-License-Identifier: MIT", "the MIT License", "plain words", "größe MITTE gpl3",
         "GPLv2", "Creative Commons Attribution-NonCommercial", "\x00\x1f", "public domain", "released into the public domain", ""]


def plain_scan(text: str, rules: list[licenses.Rule]) -> list[tuple]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    line, found = " ".join(words), []
    for rule in rules:
        for match in re.finditer(f"(?<![^ ])(?:{rule.pattern})(?![^ ])", line):
            start = len(line[: match.start()].split())
            found.append((rule, start, start + len(match[0].split())))

    def covered(one: tuple) -> bool:
        rule, start, end = one
        return any(not other.fixed and a <= start and end <= b and (
            other.rank > rule.rank or other.rank == rule.rank and b - a > end - start) for other, a, b in found)

    return sorted({(r.label, r.fixed, a, b) for r, a, b in found if r.fixed or not covered((r, a, b))})


def test_detections_equal_a_plain_scan(spark):
    draw = random.Random(1)
    texts = [" ".join(draw.choice(PARTS) for _ in range(draw.randint(0, 8))) for _ in range(150)] + [None, "", "word " * 30_000 + PARTS[0]]
    rules = licenses.phrase_rules(PHRASES) + licenses.signature_rules()
    rows = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, label string")
    scanned = licenses.scan_licenses(rows, rules=rules)
    assert scanned.columns == ["doc_id", "label", "n_words", "detections"]
    for row in scanned.collect():
        assert sorted({(d.label, d.fixed, d.start, d.end) for d in row.detections}) == plain_scan(texts[row.doc_id], rules), texts[row.doc_id]
        assert row.n_words == len(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (texts[row.doc_id] or "").lower()))


def _shortest_texts(pattern: str) -> set[str]:
    """What a pattern matches without its optional parts, for each of its alternatives."""
    pattern = re.sub(r"\(\?!.*?\)", "", pattern)
    while re.search(r"\([^()]*\)(\?|\{0,\d+\})", pattern):
        pattern = re.sub(r"\([^()]*\)(\?|\{0,\d+\})", "", pattern)
    pattern = re.sub(r"\[(.).*?\]", r"\1", re.sub(r"\\?.\?(?!:)", "", pattern))
    group = re.search(r"\(\?:([^()]*)\)", pattern)
    if not group:
        return {pattern}
    ways = [pattern[: group.start()] + way + pattern[group.end() :] for way in group[1].split("|")]
    return set().union(*map(_shortest_texts, ways))


def test_every_match_contains_its_keyword():
    """A rule is only tried where its keyword stands."""
    missing = [(r.keyword, text) for r in licenses.signature_rules() for text in _shortest_texts(r.pattern) if r.keyword not in text]
    assert missing == []


def test_phrases_of_documents(spark, tmp_path):
    texts = ["All rights reserved. CC-BY, all rights\nreserved", "nothing here", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.licenses_of_documents(spark, str(tmp_path)).orderBy("doc_id").withColumn("score", F.round("score", 2)).collect()
    assert [tuple(r) for r in found] == [(0, 8, 3, 0, 5, "cc-by,reserved", "all-rights-reserved,cc-by,reserved", 0.5),
                                         (1, 2, 0, None, None, "", "", 0.0), (2, 0, 0, None, None, "", "", 0.0)]
