"""Quality rules on repetition: how much of a text lies in repeated word runs and lines.

Every word gets a rolling hash, and runs of several lengths get hashes made from
those of their words. Runs found twice or more in a text are marked, and the
characters of the words under the marks are counted, so that overlapping runs
count once. Repeated lines are measured in the same way.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from txnrisk.llm.texts import keep_texts, with_text_columns
from txnrisk.llm.words import Words, TextSlice, mix, slices, text_sums, windows, words

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True


@dataclass(frozen=True)
class QualityRules:
    """Limits of a text that is kept."""

    min_words: int = 50
    #: Most words, as a share of all, in 3-word runs that the text repeats.
    max_repeat_words: float = 0.5
    #: Most characters, as a share of all in words, in repeated runs of so many words.
    max_run_chars: dict[int, float] = field(default_factory=lambda: {5: 0.5, 8: 0.48, 12: 0.45})
    #: Most characters, as a share, in lines equal to an earlier one.
    max_line_chars: float = 0.3
    #: Most characters of ``#*$%&|<>`` per word.
    max_symbols: float = 0.2


def _repeated(keys: np.ndarray, text: np.ndarray, keep: str | bool) -> np.ndarray:
    """Which keys occur in the same text before (``keep="first"``) or elsewhere (False)."""
    own = mix(keys + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return pd.Series(own).duplicated(keep=keep).to_numpy()


def _covered(found: Words, text: np.ndarray, size: int) -> np.ndarray:
    """The words in runs of ``size`` words that their text holds twice or more."""
    n = len(text)
    if n < size:
        return np.zeros(n, dtype=bool)
    at = np.flatnonzero(text[: n - size + 1] == text[size - 1 :])
    at = at[_repeated(windows(found.code, size)[at], text[at], keep=False)]
    edge = np.zeros(n + 1, dtype=np.int32)
    edge[at] += 1
    edge[at + size] -= 1  # positions in `at` differ, so plain indexing counts each once
    return np.cumsum(edge[:n]) > 0


def _lines(part: TextSlice, found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text of each line that has a word."""
    breaks = np.flatnonzero(part.data == 10)
    start = np.unique(np.concatenate([part.offsets[:-1], breaks + 1]))
    start = start[start < len(part.data)]
    end = np.append(start[1:], len(part.data))
    end = end - (part.data[end - 1] == 10)
    filled = np.searchsorted(found.start, end) > np.searchsorted(found.start, start)
    start, end = start[filled], end[filled]
    return start, end, np.searchsorted(part.offsets, start, side="right") - 1


def measure(column: pa.Array, rules: QualityRules) -> dict[str, np.ndarray]:
    """Counts, shares and the verdict of every text; null counts as empty.

    ``base_failed``: fewer words than ``min_words`` or too many in repeated 3-word
    runs. ``kept``: false if so, else whether all other limits hold.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "line_chars"]
    out = {n: np.zeros(len(column), dtype=np.int64) for n in names}
    runs = {size: np.zeros(len(column), dtype=np.int64) for size in rules.max_run_chars}
    for part in slices(column):
        here = slice(part.first, part.first + len(part))
        found = words(part)
        text = np.repeat(np.arange(len(part)), np.diff(found.first))
        letters = np.concatenate([[0], np.cumsum((part.data & 0xC0) != 0x80)])
        chars = letters[found.end] - letters[found.start]
        before = np.concatenate([[0], np.cumsum(chars)])
        out["n_words"][here] = np.diff(found.first)
        out["word_chars"][here] = found.per_text(chars)
        out["n_symbols"][here] = text_sums(_SYMBOL[part.data], part.offsets)
        out["n_repeat_words"][here] = found.per_text(_covered(found, text, 3))
        for size, total in runs.items():
            total[here] = found.per_text(chars * _covered(found, text, size))
        start, end, owner = _lines(part, found)
        again = _repeated(found.range_code(start, end), owner, keep="first")
        inside = before[np.searchsorted(found.start, end)] - before[np.searchsorted(found.start, start)]
        out["n_dup_lines"][here] = np.bincount(owner[again], minlength=len(part))
        out["line_chars"][here] = np.bincount(owner[again], inside[again], minlength=len(part)).astype(np.int64)
    n, all_chars = out["n_words"], np.maximum(out["word_chars"], 1)
    out["base_failed"] = (n < rules.min_words) | (out["n_repeat_words"] > rules.max_repeat_words * n)
    out["line_share"] = out.pop("line_chars") / all_chars
    passed = (out["line_share"] <= rules.max_line_chars) & (out["n_symbols"] <= rules.max_symbols * n)
    for size, total in runs.items():
        out[f"run{size}_share"] = total / all_chars
        passed &= out[f"run{size}_share"] <= rules.max_run_chars[size]
    out["kept"] = ~out["base_failed"] & passed
    return out


def quality_report(df: DataFrame, text: str = "text", rules: QualityRules = QualityRules()) -> DataFrame:
    """Replace ``text`` by its measures and the verdict ``kept``; other columns stay.

    One row per input row, in a pass without a shuffle. Null and empty texts have
    no words and fail. The other columns must not bear the names of the measures.
    """
    shares = "".join(f", run{size}_share double" for size in rules.max_run_chars)
    added = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
             f"base_failed boolean, line_share double{shares}, kept boolean")
    return with_text_columns(df, text, added, lambda column: measure(column, rules))


def keep_good_texts(df: DataFrame, text: str = "text", rules: QualityRules = QualityRules()) -> DataFrame:
    """The rows whose text passes the rules, with their columns as they are."""
    return keep_texts(df, text, lambda column: measure(column, rules)["kept"])
