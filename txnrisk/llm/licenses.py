"""Licences and rights notices in texts, found by ordered signature rules.

A text is reduced to lower-case words with one space between them. Rules stand under
keywords; only the patterns of keywords that the text contains are tried. Detections
overlap, as "GNU General Public License, version 3" also holds a plain "General Public
License". A detection is dropped if a better one covers it: one of higher rank, or of
equal rank and longer. Rules marked as fixed are neither dropped nor do they drop others.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from txnrisk.llm.license_rules import RULES_BY_KEYWORD
from txnrisk.llm.texts import with_text_columns

#: What separates words: all of ASCII but letters and digits.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
RANKS = 4


@dataclass(frozen=True)
class Rule:
    """Text that contains ``keyword`` is searched for ``pattern``; matches get ``label``."""

    label: str
    rank: int
    keyword: str
    pattern: str
    fixed: bool = False


def signature_rules() -> list[Rule]:
    """The rules of this library, in order."""
    return [Rule(label, rank, keyword, pattern) for keyword, rules in RULES_BY_KEYWORD.items() for label, rank, pattern in rules]


def phrase_rules(phrases: dict[str, str]) -> list[Rule]:
    """Fixed rules that find every place of a phrase, from phrases and their labels."""
    return [Rule(label, 1, phrase, re.escape(phrase), fixed=True) for phrase, label in phrases.items()]


class Scanner:
    """Rules ready to be matched, grouped by keyword."""

    def __init__(self, rules: Iterable[Rule]):
        self.by_keyword: dict[str, list[tuple[Rule, re.Pattern]]] = {}
        for rule in rules:
            whole_words = re.compile(f"(?<![^ ])(?:{rule.pattern})(?![^ ])")
            self.by_keyword.setdefault(rule.keyword, []).append((rule, whole_words))

    def scan(self, words: str) -> list[tuple[Rule, int, int]]:
        """Detections that no better one covers, as (rule, first word, word after the last), by place."""
        found = [(match.start(), match.end(), rule) for keyword, rules in self.by_keyword.items() if keyword in words
                 for rule, pattern in rules for match in pattern.finditer(words)]
        found.sort(key=lambda d: (d[0], -d[1], -d[2].rank))
        kept, at, word = [], 0, 0
        # Furthest end so far of a detection of each rank or a higher one.
        covered = [0] * (RANKS + 2)
        for start, end, rule in found:
            if not rule.fixed:
                if covered[rule.rank] >= end:
                    continue
                for rank in range(rule.rank + 1):
                    covered[rank] = max(covered[rank], end)
            word += words.count(" ", at, start)
            at = start
            kept.append((rule, word, word + words.count(" ", start, end) + 1))
        return kept


def plain_words(texts: pa.Array) -> pa.Array:
    """Texts as lower-case words with one space between them; null becomes empty."""
    lower = pc.ascii_lower(pc.fill_null(texts, ""))
    return pc.ascii_trim(pc.replace_substring_regex(lower, BETWEEN_WORDS, " "), " ")


def scan_licenses(df: DataFrame, text: str = "text", rules: list[Rule] | None = None) -> DataFrame:
    """Replace ``text`` by ``n_words`` and ``detections``; other columns stay.

    A detection has its ``label``, ``rank``, whether its rule is ``fixed``, its first
    word ``start`` and the word after its last, ``end``, counted from 0. A null or
    empty text has no words and an empty list. ``df`` must not have columns of the
    added names.
    """
    shared = df.sparkSession.sparkContext.broadcast(signature_rules() if rules is None else rules)
    kept: list[Scanner] = []
    fields = "label string, rank int, fixed boolean, start long, end long"

    def compute(column: pa.Array) -> dict:
        if not kept:
            kept.append(Scanner(shared.value))
        words = plain_words(column)
        sizes = pc.add(pc.count_substring(words, " "), pc.if_else(pc.equal(words, ""), 0, 1)).cast(pa.int64())
        detections = [[{"label": r.label, "rank": r.rank, "fixed": r.fixed, "start": a, "end": b} for r, a, b in kept[0].scan(w.as_py())]
                      for w in words]
        kind = pa.list_(pa.struct([("label", pa.string()), ("rank", pa.int32()), ("fixed", pa.bool_()), ("start", pa.int64()), ("end", pa.int64())]))
        return {"n_words": sizes, "detections": pa.array(detections, kind)}

    return with_text_columns(df, text, f"n_words long, detections array<struct<{fields.replace(' ', ':').replace(',:', ', ')}>>", compute)
