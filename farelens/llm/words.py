"""Words of whole text columns, found and hashed on Arrow buffers.

Texts are handled as UTF-8 bytes.  A 256-entry table says which bytes belong
to words, so a word rule over ASCII characters (every other character being a
word character) needs no decoding.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Lower-cases A-Z and leaves every other byte alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes that are not white space (space and 0x09 to 0x0D).
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[9:14] = False
NOT_SPACE[32] = False

#: Digits, lower-case letters and every byte of a non-ASCII character.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = True
ALPHANUMERIC[97:123] = True
ALPHANUMERIC[128:] = True

#: Bytes hashed at a time, so that working arrays stay in the CPU's cache.
SLICE_BYTES = 1 << 18

_MULTIPLIER = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after another, and the n + 1 offsets that
    separate them; a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = pc.fill_null(texts, b"")
    n = len(texts)
    if not n or texts.buffers()[2] is None:
        return np.empty(0, np.uint8), np.zeros(n + 1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word; a word never spans two texts."""
    if not len(data):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    inside = in_word[data]
    begins, finishes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes[:-1] &= ~inside[1:]
    borders = offsets[(offsets > 0) & (offsets < len(data))]
    begins[borders] = inside[borders]
    finishes[borders - 1] = inside[borders - 1]
    return np.flatnonzero(begins), np.flatnonzero(finishes) + 1


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(_MULTIPLIER, SLICE_BYTES + 1)
_INVERSE = _powers(pow(_MULTIPLIER, -1, 2**64), SLICE_BYTES + 1)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes, equal for equal words.

    A running polynomial over the bytes gives every word's hash by one
    subtraction, whatever the lengths of the words.
    """
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        first = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, first + SLICE_BYTES, side="right")))
        size = int(ends[j - 1] - first)
        fits = size <= SLICE_BYTES
        power = _POWERS[:size] if fits else _powers(_MULTIPLIER, size)
        inverse = _INVERSE if fits else _powers(pow(_MULTIPLIER, -1, 2**64), size)
        running = np.zeros(size + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data[first : first + size]] * power, out=running[1:])
        a, b = starts[i:j] - first, ends[i:j] - first
        out[i:j] = (running[b] - running[a]) * inverse[a] + (b - a).astype(np.uint64)
        i = j
    return mix(out)


def hashed_words(texts: pa.Array, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, with A-Z lower-cased, and the n + 1
    word offsets that separate the texts."""
    data, offsets = text_buffer(texts)
    data = LOWER[data]
    starts, ends = word_spans(data, offsets, in_word)
    return word_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def doc_remainder(doc_id: Column, divisor: int) -> Column:
    """``crc32`` of the id as text, modulo ``divisor``: a fixed split of the
    documents that does not depend on their order; a null id counts as ''."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))), F.lit(divisor))
