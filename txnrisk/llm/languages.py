"""Language identification by cross-parsing with suffix automata.

For each language, the words of labelled texts go into a suffix automaton, which
knows every substring of them. A text is cut from left to right into the longest
phrases that the automaton knows. The better the automaton's language fits, the
longer the phrases and the fewer of them; a phrase costs as many bits as it takes
to point at it. The language with the smallest cost wins.

Phrases end at word ends. So a word costs the same wherever it stands, and each
task parses a word only once.

Some language is always the cheapest, also for a text in a language that was not
learned or for random letters. Such texts fall into more phrases per letter than
texts of that language do; a limit per language tells them apart.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.llm.texts import keep_texts, with_text_columns
from txnrisk.session import materialize

UNKNOWN = "und"
#: Words whose costs a task remembers at a time.
REMEMBERED = 300_000

#: A text's rate of phrases may pass the upper quartile of its language by this factor.
#: Most texts in a related language pass it by 1.5 or more, random letters by 2.5.
ROOM = 1.35
#: Phrases that are not counted in a rate, so that a few odd words decide nothing.
SPARE = 3

_WORD = re.compile(r"[^\W\d_]+")
_CHARACTER_BITS = 21


def suffix_automaton(words: list[str]) -> dict[int, int]:
    """Moves of the automaton of all substrings of ``words``.

    A move leads from a state and a character to the next state; the key is
    ``state << 21 | character``. State 0 is the start, and every state accepts.
    """
    moves: list[dict[str, int]] = [{}]
    length, link = [0], [-1]

    def split(p: int, c: str, q: int) -> int:
        """The state for the strings of ``q`` that ``p`` and ``c`` make; cut off from ``q`` if need be."""
        if length[q] == length[p] + 1:
            return q
        moves.append(dict(moves[q]))
        length.append(length[p] + 1)
        link.append(link[q])
        link[q] = new = len(moves) - 1
        while p >= 0 and moves[p].get(c) == q:
            moves[p][c] = new
            p = link[p]
        return new

    for word in words:
        last = 0
        for c in word:
            if c in moves[last]:
                last = split(last, c, moves[last][c])
                continue
            moves.append({})
            length.append(length[last] + 1)
            link.append(0)
            new, p = len(moves) - 1, last
            while p >= 0 and c not in moves[p]:
                moves[p][c] = new
                p = link[p]
            if p >= 0:
                link[new] = split(p, c, moves[p][c])
            last = new
    return {s << _CHARACTER_BITS | ord(c): t for s, out in enumerate(moves) for c, t in out.items()}


def phrases(moves: dict[int, int], word: str) -> int:
    """Number of longest matches that a word falls into; an unknown character is one."""
    n, state = 1, 0
    for c in map(ord, word):
        after = moves.get(state << _CHARACTER_BITS | c)
        if after is None:
            n += state > 0
            after = moves.get(c)
            if after is None:
                n, after = n + 1, 0
        state = after
    return n - (state == 0)


def _distinct_words(texts: list[str]) -> list[str]:
    return sorted({w for t in texts for w in _WORD.findall(t.lower())})


@dataclass
class LanguageModel:
    """For each language an automaton, the bits that a phrase costs, and the most phrases per letter."""

    languages: list[str]
    automata: list[dict[int, int]]
    bits: np.ndarray
    limits: np.ndarray


def phrase_rates(learned: list[str], texts: list[str]) -> list[float]:
    """Phrases per letter, without the first ``SPARE``, of texts parsed by what others teach."""
    moves = suffix_automaton(_distinct_words(learned))
    words = [_WORD.findall(t.lower()) for t in texts]
    count = {w: phrases(moves, w) for w in {w for found in words for w in found}}
    return [max(0, sum(count[w] for w in found) - SPARE) / max(1, sum(map(len, found))) for found in words]


def typical_texts(texts: list[str]) -> tuple[list[str], float]:
    """The texts that are like the others, and the limit of phrases per letter that they keep.

    Each half is parsed by what the other half teaches. A wrongly labelled text
    would teach its own words, so it is left out. A single text is halved itself.
    """
    if len(texts) == 1:
        middle = len(texts[0]) // 2
        return texts, ROOM * max(phrase_rates([texts[0][:middle]], [texts[0][middle:]]))
    rates = np.zeros(len(texts))
    for half in (0, 1):
        rates[half::2] = phrase_rates(texts[1 - half :: 2], texts[half::2])
    limit = ROOM * float(np.quantile(rates, 0.75))
    return [t for t, rate in zip(texts, rates, strict=True) if rate <= limit], limit


def learning_texts(df: DataFrame, text: str, language: str, learn: Column, order: Column, characters: int) -> dict[str, list[str]]:
    """Distinct texts of every language, in ``order`` until they have ``characters`` characters."""
    known = df.where(learn & F.col(language).isNotNull()).select(
        F.substring(text, 1, characters).alias("text"), F.col(language).alias("language"), F.pmod(order, F.lit(1 << 62)).alias("place"))
    known = known.where(F.col("text").rlike(r"\p{L}"))
    # Eight steps per doubling of the place: the last step taken holds few texts more than needed, however many there are.
    step = F.floor(8 * F.log2(F.col("place") + 1))
    distinct = known.groupBy("language", F.xxhash64("text")).agg(F.min("place").alias("place"), F.first(F.length("text")).alias("size"))
    steps = distinct.groupBy("language", step.alias("step")).agg(F.sum("size").alias("size"))
    before = F.sum("size").over(Window.partitionBy("language").orderBy("step").rowsBetween(Window.unboundedPreceding, -1))
    needed = steps.withColumn("before", before).where(F.coalesce("before", F.lit(0)) < characters)
    # Written, it is of known size, so that the texts need no shuffle.
    last = materialize(needed.groupBy("language").agg(F.max("step").alias("last")), "language-steps")
    sample = known.join(last, "language").where(step <= F.col("last")).groupBy("language", "text").agg(F.min("place").alias("place"))
    texts: dict[str, list[str]] = {}
    taken: dict[str, int] = {}
    for row in sorted(sample.select("language", "place", "text").collect()):
        if taken.get(row.language, 0) < characters:
            taken[row.language] = taken.get(row.language, 0) + len(row.text)
            texts.setdefault(row.language, []).append(row.text)
    return texts


def fit_languages(df: DataFrame, text: str, language: str, learn: Column, order: Column, characters: int = 150_000) -> LanguageModel:
    """Learn from a sample of the labelled rows that ``learn`` selects.

    ``characters`` bounds the text taken per language; the last text may pass it.
    Texts are taken by their place in ``order``, a hash of the text, so evenly over
    all data. Of equal texts one counts, and of a text longer than the bound its
    beginning. Every language that labels a text with a letter is learned.
    """
    texts = learning_texts(df, text, language, learn, order, characters)
    names = sorted(texts)
    typical = [typical_texts(texts[n]) for n in names]
    words = [_distinct_words(found) for found, _ in typical]
    sizes = [max(2, sum(map(len, w))) for w in words]
    return LanguageModel(names, [suffix_automaton(w) for w in words], np.log2(np.array(sizes, dtype=float)),
                         np.array([limit for _, limit in typical]))


class _Costs(dict):
    """Row number in ``table`` of each word met; a row has the word's phrases per language."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model = model
        self.table = np.zeros((1 << 12, len(model.languages)))

    def __missing__(self, word: str) -> int:
        at = len(self)
        if at == len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        self.table[at] = [phrases(moves, word) for moves in self.model.automata]
        self[word] = at
        return at


def predict(model: LanguageModel) -> Callable[[pa.Array], tuple[list[str], np.ndarray, np.ndarray]]:
    """A function that finds each text's nearest language, its score, and whether the text is in it."""
    costs = _Costs(model)

    def run(column: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        found, scores, fits = [], np.zeros(len(column)), np.zeros(len(column), dtype=bool)
        for i, value in enumerate(column):
            words = _WORD.findall((value.as_py() or "").lower())
            # Word characters also include numbers like ½, which are no letters.
            if not model.languages or not any(c.isalpha() for w in words for c in w):
                found.append(UNKNOWN)
                continue
            if len(costs) > REMEMBERED:
                costs.clear()
            rows = [costs[w] for w in words]
            cut = costs.table[rows].sum(axis=0)
            total = cut * model.bits
            best = int(total.argmin())
            fits[i] = cut[best] - SPARE <= model.limits[best] * sum(map(len, words))
            found.append(model.languages[best])
            scores[i] = 1 / np.exp2(np.minimum(total[best] - total, 0)).sum()
        return found, scores, fits

    return run


def _identify(model: LanguageModel, column: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Predictions with what this Python worker remembers of earlier texts."""
    if not hasattr(model, "_run"):
        model._run = predict(model)
    return model._run(column)


def with_language(df: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Replace ``text`` by ``lang_pred`` and ``score``; other columns stay.

    ``lang_pred`` is the nearest of the learned languages, also for a text in none of them.
    ``score`` is the chance of the language if the costs are taken as code lengths.
    Texts that are null or have no letter, and all texts if nothing was learned,
    get ``und`` and 0. Ties go to the first language by name.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def compute(column: pa.Array) -> dict:
        found, scores, _ = _identify(shared.value, column)
        return {"lang_pred": pa.array(found, pa.string()), "score": scores}

    return with_text_columns(df, text, "lang_pred string, score double", compute)


def keep_known_languages(df: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """The rows whose text is in one of the model's languages, with their columns as they are.

    Texts without a letter, in other languages or of random letters are dropped.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)
    return keep_texts(df, text, lambda column: _identify(shared.value, column)[2])
