"""Remembering the token ids of pre-tokens that come up again and again.

No pre-token of the byte-level vocabularies reaches over a place where a space
follows another character than white space, so texts can be cut there.  Pieces of
plain ASCII are cut into pre-tokens at once, by the kinds of their bytes; the split
pattern sees only distinct pieces with anything else.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from leadscope.llm.words import text_bytes

# Split pattern that belongs to the byte-level rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Pre-tokens that a worker remembers (about 40 bytes each).
REMEMBERED = 800_000
# Longer ones are encoded but not remembered, so that this bound holds in bytes too.
LONGEST_REMEMBERED = 100

find_pre_tokens = regex.compile(PATTERN).findall
_WHITE = [chr(c).encode() for c in range(0x3001) if chr(c).isspace()]
_WHITE_BYTES, _WHITE_PAIRS, _WHITE_TRIPLES = ([int.from_bytes(c) for c in _WHITE if len(c) == n] for n in (1, 2, 3))
_IS_WHITE = np.isin(np.arange(256), _WHITE_BYTES)
# Kinds of bytes.  Those of kind 0 (all others, with the apostrophe) need the split pattern.
LETTER, DIGIT, SIGN, BREAK, SPACE = range(1, 6)
_KIND = np.zeros(256, np.uint8)
for _kind, _chars in (
    (LETTER, string.ascii_letters), (DIGIT, string.digits), (SIGN, string.punctuation.replace("'", "")), (BREAK, "\t\n\v\f\r"), (SPACE, " ")
):
    _KIND[list(_chars.encode())] = _kind


def follows_white(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the character that ends before each place of some UTF-8 text is white space."""
    last = data[at - 1]
    white = _IS_WHITE[last]
    wide = np.flatnonzero(last > 127)
    if len(wide):
        third, second, first = (data[at[wide] - n].astype(np.int32) for n in (3, 2, 1))
        pair = second << 8 | first
        white[wide] = np.isin(pair, _WHITE_PAIRS) | np.isin(third << 16 | pair, _WHITE_TRIPLES)
    return white


def need_pattern(kind: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Whether the kinds of a piece's bytes don't tell its pre-tokens: it has a byte of kind 0 or white space in a row."""
    other = (kind == 0) | (kind == SPACE)
    other[starts] = kind[starts] == 0
    other[1:] |= (kind[1:] == BREAK) & (kind[:-1] >= BREAK)
    return np.logical_or.reduceat(other, starts)


def cut(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where to cut some texts, their ends included: into pre-tokens, and pieces that need the split pattern."""
    kind = _KIND[data]
    spaces = np.flatnonzero(kind == SPACE)
    begins = np.zeros(len(data) + 1, bool)
    begins[spaces[~follows_white(data, spaces)]] = True
    begins[offsets] = True
    ends = np.flatnonzero(begins)
    plain = np.repeat(~need_pattern(kind, ends[:-1]), np.diff(ends))
    begins[1:-1] |= (kind[1:] != kind[:-1]) & (kind[:-1] != SPACE) & plain[1:]
    return np.flatnonzero(begins)


def strings(texts: pa.Array) -> list[str]:
    return texts.to_numpy(zero_copy_only=False).tolist()


def grouped(ids: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Neighbouring values joined: those from each of ``bounds`` up to the next."""
    _, offsets, data = ids.buffers()
    ends = np.frombuffer(offsets, np.int64)[ids.offset + bounds]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(ends), data])


class PieceEncoder:
    """Token ids of texts as little-endian unsigned 32-bit integers.

    ``encode_pre_tokens`` gives these bytes for every pre-token of a list; it is
    asked only for those that aren't among the ``most`` or fewer remembered ones.
    """

    def __init__(self, encode_pre_tokens: Callable[[list[str]], Iterable[bytes]], most: int = REMEMBERED):
        self.encode_pre_tokens, self.most = encode_pre_tokens, most
        self.known, self.ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())

    def look_up(self, pre_tokens: pa.Array) -> pa.Array:
        """Ids of distinct pre-tokens."""
        place = pc.index_in(pre_tokens, self.known)
        is_new = place.is_null().to_numpy(zero_copy_only=False)
        new = pre_tokens.filter(is_new)
        place = place.fill_null(0).to_numpy().copy()
        place[is_new] = len(self.known) + np.arange(len(new))
        added = pa.array(self.encode_pre_tokens(strings(new)), pa.large_binary())
        known, ids = pa.concat_arrays([self.known, new]), pa.concat_arrays([self.ids, added])
        found = ids.take(pa.array(place))
        if len(known) > self.most:
            # What is in use now is likely to come up again.
            known, ids = pre_tokens[: self.most], found[: self.most]
        short = pc.less_equal(pc.binary_length(known), LONGEST_REMEMBERED)
        self.known, self.ids = known.filter(short), ids.filter(short)
        return found

    def encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Ids of distinct pieces, which are pre-tokens or need the split pattern."""
        data, offsets = text_bytes(pieces)
        mixed = need_pattern(_KIND[data], offsets[:-1])
        split = [find_pre_tokens(piece) for piece in strings(pieces.filter(mixed))]
        found = pa.array(chain.from_iterable(split), pa.large_string())
        pre_tokens = pa.concat_arrays([pieces.filter(~mixed), found]).dictionary_encode()
        ids = self.look_up(pre_tokens.dictionary).take(pre_tokens.indices)
        sizes = np.ones(len(pieces) + 1, np.int64)
        sizes[0], sizes[len(sizes) - len(split) :] = 0, [*map(len, split)]
        return grouped(ids, np.cumsum(sizes)).take(pa.array(np.argsort(np.argsort(mixed, kind="stable"))))

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text, none for null; call it with several megabytes of text, so that the tables stay small.

        Arrow finds the distinct pieces first, and each of them is looked up once.
        """
        data, offsets = text_bytes(texts)
        if not len(data):
            return [b""] * len(texts)
        ends = cut(data, offsets)
        pieces = pa.LargeStringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends), pa.py_buffer(data)).dictionary_encode()
        ids = self.encode_pieces(pieces.dictionary).take(pieces.indices)
        return grouped(ids, np.searchsorted(ends, offsets)).to_pylist()
