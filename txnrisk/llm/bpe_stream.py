"""Streaming byte-pair encoding and decoding in constant memory.

The encoder reads a text in blocks and emits a token as soon as no later byte can
change it. Two facts make that safe:

* Merges never cross the pieces that the split pattern makes, and a piece surely
  ends before a space that follows another character and after a run of letters.
* Inside a piece, bytes to come can disturb only a bounded number of earlier
  bytes. :func:`sufficient_lookahead` computes that number from the merge list.

The encoder holds one block, or the longest single piece if that is more.

The decoder turns ids into bytes and bytes into text, and keeps at most the bytes
of one unfinished character.
"""

from __future__ import annotations

import codecs
import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from txnrisk.llm.bpe_tables import OTHER, SPACE, Splitter, byte_characters, class_in_doubt
from txnrisk.llm.texts import with_text_columns

#: Characters read at once, and words whose ids are remembered at a time.
BLOCK, REMEMBERED = 1 << 16, 300_000
#: Pieces above so many characters are encoded in windows and not remembered.
LONG_PIECE = 1024

_WORD = re.compile(f"{SPACE}*{OTHER}+|{SPACE}+")


def sufficient_lookahead(merges: list[tuple[str, str]]) -> int:
    """Bytes that must follow a token of a piece before it is final.

    Compare the merges of a text with those of a longer one. They first differ at
    the end of the shorter text, and the difference moves left only when a merge
    ``(x, y)`` happens in one of them alone, because a token ``y`` that starts at
    the present edge exists in one of them alone. That ``y`` comes from earlier
    merges. Going through the merges in order, ``reach[t]`` is the greatest number
    of bytes by which the edge can have moved when a token ``t`` starts there.
    """
    reach: dict[str, int] = {}
    for x, y in merges:
        far = max(reach.get(y, 0) + len(x), reach.get(x, 0))
        reach[x] = far
        reach[x + y] = max(reach.get(x + y, 0), far)
    return max(reach.values(), default=0) + max((len(x) + len(y) for x, y in merges), default=1)


class StreamingEncoder:
    """Encodes texts that come in blocks; ids are packed as little-endian 32-bit numbers."""

    def __init__(self, definition: str, splitter: Splitter | None = None):
        self.splitter = splitter or Splitter(definition)
        if self.splitter.suffix or self.splitter.tokenizer.normalizer:
            raise ValueError("a tokenizer that normalizes texts can't be undone")
        if any(re.search(r"\s", s) for s in self.splitter.special):
            raise ValueError("special strings must not hold white space")
        self.lookahead = sufficient_lookahead(self.splitter.merges)
        self._known = _Known(self)
        inside = regex.escape("".join(sorted({c for s in self.splitter.special for c in s})), special_only=False)
        self._letters_end = regex.compile(rf"(?r)(?<=\p{{L}})[^\p{{L}}{inside}]")

    def _last_cut(self, text: str) -> int:
        """The last place where a piece surely ends, or 0."""
        at = text.rfind(" ")
        while at > 0 and text[at - 1].isspace():
            at = text.rfind(" ", 0, at)
        if at <= 0 and len(text) >= BLOCK and not class_in_doubt(text):
            found = self._letters_end.search(text)
            at = found.start() if found else 0
        return max(at, 0)

    def encode(self, blocks: Iterable[str]) -> Iterator[bytes]:
        """Ids of a text given as consecutive blocks."""
        open_text = ""
        for block in blocks:
            open_text += block
            cut = self._last_cut(open_text)
            if cut:
                yield from self._encode(open_text[:cut])
                open_text = open_text[cut:]
        yield from self._encode(open_text)

    def _encode(self, text: str) -> Iterator[bytes]:
        """Ids of a text that ends where a piece ends; a word with the space before it is a unit."""
        if len(self._known) > REMEMBERED:
            self._known.clear()
        yield b"".join(map(self._known.__getitem__, _WORD.findall(text)))

    def encode_word(self, word: str) -> bytes:
        """Ids of a word with the white space before it."""
        out, at, split = [], 0, self.splitter
        for special in [*split.special_pattern.finditer(word), None]:
            plain = word[at : special.start() if special else None]
            for piece in split.pieces(plain) if plain else ():
                out += self.long_piece(piece.encode()) if len(piece) > LONG_PIECE else split.merge(piece)
            if special:
                out.append(split.special[special[0]])
                at = special.end()
        return np.array(out, dtype="<u4").tobytes()

    def long_piece(self, piece: bytes) -> list[int]:
        """Ids of a piece of any length; only a window of it is merged at a time."""
        out, at, window = [], 0, 8 * self.lookahead
        while True:
            ids = self.splitter.merge_bytes(piece[at : at + window])
            if at + window >= len(piece):
                return out + ids
            end = 0
            for i in ids:
                size = self.token_sizes[i]
                if end + size > window - self.lookahead:
                    break
                out.append(i)
                end += size
            at += end

    @property
    def token_sizes(self) -> dict[int, int]:
        if not hasattr(self, "_sizes"):
            self._sizes = {i: len(t) for t, i in self.splitter.vocabulary.items()}
        return self._sizes


class _Known(dict):
    """Ids of words met before."""

    def __init__(self, encoder: StreamingEncoder):
        super().__init__()
        self.encoder = encoder

    def __missing__(self, word: str) -> bytes:
        ids = self.encoder.encode_word(word)
        if len(word) <= 64:
            self[word] = ids
        return ids


class StreamingDecoder:
    """Turns packed ids back into text, block by block."""

    def __init__(self, definition: str, splitter: Splitter | None = None):
        splitter = splitter or Splitter(definition)
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        size = max([*splitter.vocabulary.values(), *splitter.special.values()]) + 1
        self.bytes_of = [b""] * size
        for token, i in splitter.vocabulary.items():
            self.bytes_of[i] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
        for token, i in splitter.special.items():
            self.bytes_of[i] = token.encode()

    def decode(self, blocks: Iterable[bytes]) -> Iterator[str]:
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for block in blocks:
            ids = np.frombuffer(block, dtype="<u4").tolist()
            yield state.decode(b"".join(map(self.bytes_of.__getitem__, ids)))
        yield state.decode(b"", final=True)


class Codec:
    """An encoder and a decoder of one tokenizer file, built where they are first used.

    It is sent to the workers as a broadcast variable. So the tasks of a job share
    what it remembers, and a worker lets go of it when it turns to another job.
    """

    def __init__(self, definition: str):
        self.definition = definition

    @cached_property
    def splitter(self) -> Splitter:
        return Splitter(self.definition)

    @cached_property
    def encoder(self) -> StreamingEncoder:
        return StreamingEncoder(self.definition, self.splitter)

    @cached_property
    def decoder(self) -> StreamingDecoder:
        return StreamingDecoder(self.definition, self.splitter)


def _blocks(text: str) -> Iterator[str]:
    return (text[i : i + BLOCK] for i in range(0, len(text), BLOCK))


def encoded(df: DataFrame, definition: str, text: str = "text") -> DataFrame:
    """Replace ``text`` by ``token_ids``, the packed ids of its tokens; other columns stay.

    Null and empty texts have no tokens. Special strings inside a text become
    their special token, as by default in the tokenizers library.
    """
    shared = df.sparkSession.sparkContext.broadcast(Codec(definition))

    def compute(column: pa.Array) -> dict:
        encoder = shared.value.encoder
        return {"token_ids": pa.array([b"".join(encoder.encode(_blocks(v.as_py() or ""))) for v in column], pa.binary())}

    return with_text_columns(df, text, "token_ids binary", compute)


def decoded(df: DataFrame, definition: str, ids: str = "token_ids") -> DataFrame:
    """Replace packed ids by the column ``text``; the inverse of :func:`encoded`."""
    shared = df.sparkSession.sparkContext.broadcast(Codec(definition))

    def compute(column: pa.Array) -> dict:
        decoder = shared.value.decoder
        return {"text": pa.array(["".join(decoder.decode([v.as_py() or b""])) for v in column], pa.string())}

    return with_text_columns(df, ids, "text string", compute)


def roundtrip_digests(df: DataFrame, definition: str, text: str = "text", keep_ids: bool = False) -> DataFrame:
    """Replace ``text`` by digests of its ids and of the text decoded from them.

    ``n_tokens``, ``ids_sha256`` (ids as little-endian 32-bit numbers) and
    ``decoded_sha256`` (UTF-8). Ids are decoded as they are emitted, so that a
    task holds no more than a block of either. With ``keep_ids`` the packed ids are
    returned as well, in ``token_ids``. Other columns stay, but for those with the
    name of a new one, which it replaces.
    """
    shared = df.sparkSession.sparkContext.broadcast(Codec(definition))

    def compute(column: pa.Array) -> dict:
        encoder, decoder = shared.value.encoder, shared.value.decoder
        sizes, ids_digests, text_digests, packed = [], [], [], []
        for value in column:
            ids_digest, text_digest, size, kept = hashlib.sha256(), hashlib.sha256(), 0, []

            def emitted(blocks: Iterator[bytes], digest=ids_digest, kept=kept) -> Iterator[bytes]:
                nonlocal size
                for block in blocks:
                    size += len(block)
                    digest.update(block)
                    if keep_ids:
                        kept.append(block)
                    yield block

            for part in decoder.decode(emitted(encoder.encode(_blocks(value.as_py() or "")))):
                text_digest.update(part.encode())
            sizes.append(size // 4)
            ids_digests.append(ids_digest.hexdigest())
            text_digests.append(text_digest.hexdigest())
            packed.append(b"".join(kept))
        return {"n_tokens": pa.array(sizes, pa.int64()), "ids_sha256": pa.array(ids_digests, pa.string()),
                "decoded_sha256": pa.array(text_digests, pa.string()), "token_ids": pa.array(packed, pa.binary())}

    added = "n_tokens long, ids_sha256 string, decoded_sha256 string" + ", token_ids binary" * keep_ids
    return with_text_columns(df, text, added, compute)
