"""Token counts with a shortcut for pieces that are one token.

Most pieces of a text (its words) stand in the vocabulary as they are. Whether
such a string really encodes as that one token is checked once for the whole
vocabulary, before any text is read. A text then needs a look-up per piece, and
only pieces outside the proven set go through the merges.
"""

from __future__ import annotations

import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from txnrisk.llm.bpe_tables import OTHER, Splitter, byte_characters
from txnrisk.llm.texts import with_text_columns

#: Merged words whose counts a task remembers at a time.
REMEMBERED = 400_000

_WORD = re.compile(f"{OTHER}+")


def whole_tokens(splitter: Splitter) -> dict[str, int]:
    """Every string that is proven to encode as exactly one token, with the count 1."""
    byte_of = {c: b for b, c in enumerate(byte_characters())}
    end = splitter.suffix
    proven = {}
    for token in splitter.vocabulary:
        if not token.endswith(end) or any(c not in byte_of for c in token[: len(token) - len(end)]):
            continue
        raw = bytes(byte_of[c] for c in token[: len(token) - len(end)])
        try:
            text = raw.decode()
        except UnicodeDecodeError:
            continue
        alone = text and splitter.normalize(text) == text and splitter.pieces(text) == [text]
        if alone and text not in splitter.special and len(splitter.merge(text)) == 1:
            proven[text] = 1
    return proven


class TokenCounter:
    """Counts the tokens of texts as the tokenizers library does for the same file."""

    def __init__(self, definition: str):
        self.splitter = Splitter(definition)
        if not self.splitter.drops_space:
            raise ValueError("white space must only separate the pieces of this tokenizer")
        self.whole = whole_tokens(self.splitter)
        self.merged = _Merged(self)

    def count(self, text: str) -> int:
        """Tokens of a text: one for each word in the proven set, the others by merging."""
        words = _WORD.findall(text)
        whole = self.whole
        rest = [w for w in words if w not in whole]
        if len(self.merged) > REMEMBERED:
            self.merged.clear()
        return len(words) - len(rest) + sum(map(self.merged.__getitem__, rest))

    def count_word(self, word: str) -> int:
        """Tokens of a word that may hold punctuation, capitals or special strings."""
        total, at, split = 0, 0, self.splitter
        for special in [*split.special_pattern.finditer(word), None]:
            plain = word[at : special.start() if special else None]
            for piece in split.pieces(split.normalize(plain)) if plain else ():
                total += self.whole.get(piece) or len(split.merge(piece))
            if special:
                total, at = total + 1, special.end()
        return total


class _Merged(dict):
    """Token counts of words that had to be merged."""

    def __init__(self, counter: TokenCounter):
        super().__init__()
        self.counter = counter

    def __missing__(self, word: str) -> int:
        n = self.counter.count_word(word)
        if len(word) <= 64:
            self[word] = n
        return n


class _Shared:
    """A counter that each worker builds once and keeps as long as the job's broadcast variable."""

    def __init__(self, definition: str):
        self.definition = definition

    @cached_property
    def counter(self) -> TokenCounter:
        return TokenCounter(self.definition)


def token_counts(df: DataFrame, definition: str, text: str = "text") -> DataFrame:
    """Replace ``text`` by ``n_bytes`` (UTF-8) and ``n_tokens``; other columns stay.

    ``definition`` is the content of a tokenizer file. Null counts as empty.
    Special strings inside a text count as their one token, as by default in the
    library; no other special tokens are counted. Columns named ``n_bytes`` or
    ``n_tokens`` are replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(_Shared(definition))

    def compute(column: pa.Array) -> dict:
        counter = shared.value.counter
        counts = [counter.count(t) if t else 0 for t in (v.as_py() for v in column)]
        return {"n_bytes": pc.fill_null(pc.binary_length(column), 0).cast(pa.int64()),
                "n_tokens": np.array(counts, dtype=np.int64)}

    return with_text_columns(df, text, "n_bytes long, n_tokens long", compute)
