"""Words and word n-grams of many texts at once, as 64-bit hashes in flat numpy arrays.

A batch of texts is handled as one byte array. A word is a maximal run of bytes that a
256-entry class table marks as word bytes; its hash is a polynomial in the bytes' random
64-bit values, so that every word of the batch is hashed by one running sum. Splitting on
bytes is exact for UTF-8 as long as the separators are ASCII.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: Odd, so that it has an inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
#: Odd factors that tell the places of a run's words apart.
_PLACES = np.random.default_rng(7).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
#: Bytes handled at once; powers of the base are kept for one such stretch.
_STRETCH = 1 << 18


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_BASE, _STRETCH)
_DOWN = _powers(_INVERSE, _STRETCH)


def spaced_word_bytes() -> np.ndarray:
    """Class table of words parted by ASCII white space."""
    table = np.ones(256, dtype=bool)
    table[list(_WHITE_SPACE)] = False
    return table


def alphanumeric_word_bytes() -> np.ndarray:
    """Class table of words made of ASCII letters, digits and every non-ASCII character."""
    table = np.zeros(256, dtype=bool)
    for first, last in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
        table[first : last + 1] = True
    return table


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def places_in(keys: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Where each hash stands in the sorted keys, or -1. Made for hashes that mostly miss."""
    out = np.full(len(hashes), -1, dtype=np.int64)
    if len(keys):
        high = np.zeros(1 << 16, dtype=bool)
        high[(keys >> np.uint64(48)).astype(np.int64)] = True
        maybe = np.flatnonzero(high[(hashes >> np.uint64(48)).astype(np.int64)])
        at = np.minimum(np.searchsorted(keys, hashes[maybe]), len(keys) - 1)
        out[maybe] = np.where(keys[at] == hashes[maybe], at, -1)
    return out


class HashPlaces:
    """Finds hashes in a sorted array of different ones, made once for many searches.

    Hashes are spread evenly, so their leading bits tell almost exactly where each stands.
    ``bits`` is the number of bits that the hashes have.
    """

    def __init__(self, keys: np.ndarray, bits: int = 64):
        self.keys = np.append(keys, np.uint64(2**64 - 1))  # every search ends there at the latest
        leading = max(len(keys).bit_length(), 1)
        self.shift = np.uint64(bits - leading)
        sizes = np.bincount((keys >> self.shift).astype(np.int64), minlength=1 << leading)
        self.first = (np.cumsum(sizes) - sizes).astype(np.int32)

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Where each hash stands, or -1."""
        at = self.first[(hashes >> self.shift).astype(np.int64)]
        left = np.flatnonzero(self.keys[at] < hashes)
        while len(left):
            at[left] += 1
            left = left[self.keys[at[left]] < hashes[left]]
        at[(self.keys[at] != hashes) | (at == len(self.keys) - 1)] = -1
        return at


@dataclass
class Words:
    """Word hashes of a batch; text i has ``hashes[starts[i]:starts[i + 1]]``.

    ``begins`` and ``ends`` are the words' places in the batch's bytes, ``text_starts`` the
    texts'.
    """

    hashes: np.ndarray
    starts: np.ndarray
    begins: np.ndarray | None = None
    ends: np.ndarray | None = None
    text_starts: np.ndarray | None = None

    def counts(self) -> np.ndarray:
        return np.diff(self.starts)


def slices_by_size(
    batch: pa.RecordBatch, text_col: str, most_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Cuts a batch so that each slice's texts stay below a size, or are one text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text_col)), 0).to_pylist()
    at = total = 0
    for i, n in enumerate(sizes):
        if total and total + n > most_bytes:
            yield batch.slice(at, i - at)
            at, total = i, 0
        total += n
    if at < len(sizes):
        yield batch.slice(at)


def _text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, and the offsets of each; a null text has none."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]] if len(texts) else raw[:0], bounds - bounds[0]


def words_of(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    """Hashes of all words of the texts, ASCII capitals taken as small letters."""
    raw, bounds = _text_bytes(texts)
    values = np.where(word_bytes, _BYTE_VALUES, np.uint64(0))
    capitals = np.arange(0x41, 0x5B)
    values[capitals] = values[capitals + 0x20]
    inside = np.frombuffer(raw.tobytes().translate(word_bytes.tobytes()), dtype=bool)
    edge = np.zeros(len(raw) + 1, dtype=bool)
    edge[1:-1] = inside[1:] != inside[:-1]
    if len(raw):
        edge[0], edge[-1] = inside[0], inside[-1]
    marks = np.flatnonzero(edge)
    cuts = np.unique(bounds[(bounds > 0) & (bounds < len(raw))])  # words end with their text
    cuts = cuts[inside[cuts] & inside[cuts - 1]]
    if len(cuts):
        marks = np.sort(np.concatenate([marks, cuts, cuts]))
    begins, ends = marks[0::2], marks[1::2]
    hashes = np.zeros(len(begins), dtype=np.uint64)
    word = 0
    while word < len(begins):  # one running sum per stretch of whole words
        at = begins[word]
        to = max(int(np.searchsorted(ends, at + _STRETCH, side="right")), word + 1)
        part = raw[at : ends[to - 1]]
        up, down = _UP, _DOWN
        if len(part) > _STRETCH:
            up, down = _powers(_BASE, len(part)), _powers(_INVERSE, len(part))
        total = np.zeros(len(part) + 1, dtype=np.uint64)
        terms = values.take(part)
        terms *= up[: len(part)]
        np.cumsum(terms, out=total[1:])
        first = begins[word:to] - at
        hashes[word:to] = (total[ends[word:to] - at] - total[first]) * down[first]
        word = to
    return Words(mix(hashes), np.searchsorted(begins, bounds, side="left"), begins, ends, bounds)


def shingles(words: Words, n: int) -> Words:
    """Hashes of all runs of n words; a text of fewer words, but not none, has one run."""
    h, starts, counts = words.hashes, words.starts, words.counts()
    sizes = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    out_starts = np.concatenate([[0], np.cumsum(sizes)])
    if not len(h):
        return Words(h, out_starts)
    chained = h * _PLACES[0]
    for k in range(1, n):  # runs that would leave their text are not taken below
        chained[: len(h) - k] += h[k:] * _PLACES[k]
    full = counts >= n
    take = np.repeat(starts[:-1] - out_starts[:-1], sizes) + np.arange(out_starts[-1])
    out = chained[take]
    for i in np.flatnonzero(~full & (counts > 0)):
        part = h[starts[i] : starts[i + 1]]
        out[out_starts[i]] = (part * _PLACES[: len(part)]).sum(dtype=np.uint64) + np.uint64(len(part))
    return Words(mix(out), out_starts)
