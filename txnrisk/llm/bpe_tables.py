"""What a tokenizer file says about splitting a text before byte-pair merges."""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Callable
from functools import lru_cache

import regex
from tokenizers import Tokenizer

#: Split pattern of a byte-level pre-tokenizer that brings none of its own.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file in ``folder`` (default: the variable TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=1)
def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others follow from U+0100.
    """
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(others)) for b in range(256)]


_SHOWN = dict(enumerate(byte_characters()))

#: White space as split patterns see it: unlike ``str.isspace``, without U+001C to U+001F.
SPACE, OTHER = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
_assigned: set[str] = set()


def class_in_doubt(text: str) -> bool:
    """Whether the text has characters that not every Unicode version knows."""
    unseen = set() if text.isascii() else set(text) - _assigned
    doubtful = {c for c in unseen if unicodedata.category(c) == "Cn"}
    _assigned.update(unseen - doubtful)
    return bool(doubtful)


class Splitter:
    """Cuts texts into the pieces inside which merges take place, as the file's library does."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        parsed = json.loads(definition)
        steps = parsed["pre_tokenizer"]
        steps = steps.get("pretokenizers", [steps])
        patterns = [s["pattern"]["Regex"] for s in steps if s["type"] == "Split"]
        if steps[-1]["type"] != "ByteLevel" or steps[-1]["add_prefix_space"] or len(steps) - len(patterns) != 1:
            raise ValueError("only byte-level tokenizers with one split pattern are supported")
        self.pattern = regex.compile(patterns[0] if patterns else BYTE_LEVEL_PATTERN)
        self.model = self.tokenizer.model
        self.merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in parsed["model"]["merges"]]
        self.vocabulary: dict[str, int] = parsed["model"]["vocab"]
        self.suffix: str = parsed["model"].get("end_of_word_suffix") or ""
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.special_pattern = regex.compile("|".join(map(regex.escape, longest_first)) or r"(?!)")
        normalizer = self.tokenizer.normalizer
        #: Whether white space only separates pieces, so that words can be handled alone.
        self.drops_space = bool(patterns) and steps[0]["behavior"] == "Removed" and not regex.search(
            r"(?<!\[\^)(\\s| |\\S)", patterns[0]) and not any(regex.search(r"\s", t) for t in self.special)
        self.normalize: Callable[[str], str] = normalizer.normalize_str if normalizer else str

    def pieces(self, text: str) -> list[str]:
        """Pieces of a normalized text without special strings."""
        if class_in_doubt(text):
            spans = self.tokenizer.pre_tokenizer.pre_tokenize_str(text)
            return [text[a:b] for _, (a, b) in spans]
        return self.pattern.findall(text)

    def merge(self, piece: str) -> list[int]:
        """Token ids of one piece, by the merge list."""
        return self.merge_bytes(piece.encode())

    def merge_bytes(self, piece: bytes) -> list[int]:
        return [t.id for t in self.model.tokenize(piece.decode("latin-1").translate(_SHOWN))]
