"""Whole texts to token ids, each distinct piece of text being encoded once.

Byte-level BPE vocabularies first split a text by the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

and encode each match on its own. Here the split is found with array operations on
character classes, and the ids of a piece are kept for its next occurrences.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import regex

from ridelens.llm.text_blocks import TextBlock, segments

SPACE, LETTER, NUMBER, OTHER = range(4)
#: Bytes of pieces and ids kept by an encoder; beyond them, it forgets all and starts anew.
KEPT_BYTES = 16 << 20


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """The class of each code point."""
    out = np.full(0x110000, OTHER, np.uint8)
    for low, high in ((0, 0xD800), (0xE000, 0x110000)):  # without surrogates
        text = "".join(map(chr, range(low, high)))
        for kind, pattern in ((SPACE, r"\p{White_Space}+"), (LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
            for match in regex.finditer(pattern, text):
                out[low + match.start() : low + match.end()] = kind
    return out


def piece_starts(block: TextBlock) -> np.ndarray:
    """Byte positions at which the pieces of all texts start."""
    at = np.flatnonzero((block.data & 0xC0) != 0x80)
    chars = np.frombuffer(block.data.tobytes().decode().encode("utf-32-le"), np.uint32)
    n = len(chars)
    if not n:
        return at
    chars = np.append(chars, np.zeros(4, np.uint32))  # room to look ahead
    kind = character_classes()[chars]
    new = np.zeros(n + 4, np.bool_)  # first characters of texts, and the end
    new[np.searchsorted(at, block.offsets)] = True
    run = new.copy()
    run[1:] |= kind[1:] != kind[:-1]
    starts = run.copy()

    # The last white space before a word is a piece of its own; a plain space joins the word.
    first = np.flatnonzero(run[:n] & ~new[:n] & (kind[:n] != SPACE))
    first = first[kind[first - 1] == SPACE]
    starts[first - 1] = True
    starts[first[chars[first - 1] == ord(" ")]] = False

    # A lone apostrophe takes one of the endings s, t, m, d, re, ve, ll.
    mark = np.flatnonzero((chars[:n] == ord("'")) & run[:n] & starts[:n])
    mark = mark[run[mark + 1] & ~new[mark + 1]]
    one, two = chars[mark + 1], np.where(new[mark + 2], 0, chars[mark + 2])
    pairs = np.isin(one * 256 + two, [ord(a) * 256 + ord(b) for a, b in ("re", "ve", "ll")]) & (two < 256) & (one < 256)
    length = np.where(np.isin(one, [ord(c) for c in "stmd"]), 1, np.where(pairs, 2, 0))
    mark, length = mark[length > 0], length[length > 0]
    starts[mark + 1] = False
    starts[mark + 1 + length] = True
    return at[starts[:n]]


class PieceEncoder:
    """Ids of texts, by a function that encodes distinct pieces.

    The function returns the ids of all its pieces, one after the other, and how many each has.
    """

    def __init__(self, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]):
        self.encode = encode
        self.forget()

    def forget(self) -> None:
        self.keys = np.empty(0, np.uint64)
        self.first = np.empty(0, np.int64)
        self.length = np.empty(0, np.int64)
        self.ids = np.empty(1 << 16, np.uint32)
        self.used = 0

    def _learn(self, keys: np.ndarray, pieces: list[bytes]) -> None:
        ids, length = self.encode(pieces)
        end = self.used + int(length.sum())
        if end > len(self.ids):
            self.ids = np.concatenate([self.ids[: self.used], np.empty(2 * end - self.used, np.uint32)])
        self.ids[self.used : end] = ids
        at = np.searchsorted(self.keys, keys)
        self.first = np.insert(self.first, at, self.used + np.cumsum(length) - length)
        self.length = np.insert(self.length, at, length)
        self.keys = np.insert(self.keys, at, keys)
        self.used = end

    def __call__(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and each text's first id (and the end)."""
        starts = piece_starts(block)
        if not len(starts):
            return np.empty(0, np.uint32), np.zeros(len(block) + 1, np.int64)
        ends = np.append(starts[1:], len(block.data))
        keys, example, inverse = np.unique(block.bytes.hashes(starts, ends), return_index=True, return_inverse=True)
        if 24 * len(self.keys) + 4 * self.used > KEPT_BYTES:
            self.forget()
        at = np.searchsorted(self.keys, keys)
        known = at < len(self.keys)
        known[known] = self.keys[at[known]] == keys[known]
        if not known.all():
            new = np.flatnonzero(~known)
            data = block.data.tobytes()
            self._learn(keys[new], [data[starts[i] : ends[i]] for i in example[new]])
            at = np.searchsorted(self.keys, keys)
        at = at[inverse]
        length = self.length[at]
        before = np.append(0, np.cumsum(length))
        return self.ids[segments(self.first[at], length)], before[np.searchsorted(starts, block.offsets)]


@lru_cache(maxsize=2)
def library_encoder(definition: str) -> PieceEncoder:
    """An encoder for a byte-level vocabulary file of the tokenizers library, given as text.

    One is kept in each Python worker, so later tasks find the pieces of earlier ones.
    Strings of special tokens are ordinary text.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True

    line_end = tokenizer.token_to_id("Ċ")  # the byte-level name of a line feed

    def encode(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        # Many pieces to a string, one on each line: the pattern splits such a string into
        # the pieces and line feeds. White space would join them, so it is encoded apart.
        blank = np.fromiter((p.decode().isspace() for p in pieces), np.bool_, len(pieces))
        words = [pieces[i] for i in np.flatnonzero(~blank)]
        lines = [b"".join(b"%s\n" % p for p in words[i : i + 500]).decode() for i in range(0, len(words), 500)]
        flat = [x.ids for x in tokenizer.encode_batch_fast(lines, add_special_tokens=False)]
        flat = np.concatenate([np.empty(0, np.uint32), *(np.array(x, np.uint32) for x in flat)])
        ends = np.flatnonzero(flat == line_end)
        spaces = [x.ids for x in tokenizer.encode_batch_fast([pieces[i].decode() for i in np.flatnonzero(blank)], add_special_tokens=False)]
        length, first = np.empty(len(pieces), np.int64), np.empty(len(pieces), np.int64)
        first[~blank] = np.append(0, ends + 1)[:-1]
        length[~blank] = ends - first[~blank]
        length[blank] = [len(x) for x in spaces]
        first[blank] = len(flat) + np.cumsum(length[blank]) - length[blank]
        flat = np.concatenate([flat, np.array([i for x in spaces for i in x], np.uint32)])
        return flat[segments(first, length)], length

    return PieceEncoder(encode)
