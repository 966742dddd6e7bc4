"""Words and word shingles of whole text batches as numpy arrays.

A batch is one byte buffer with document offsets (Arrow's own string layout), so splitting, case folding and
hashing run as a few array operations over all texts at once, whatever their length. Words are maximal runs of
bytes other than ASCII white space (space and ``\\t`` to ``\\r``) with A-Z folded to a-z; every other character
stays as it is. Hashes are 64 bits wide: two different words or shingles share one with probability near 2^-64.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

_MULT = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2^64
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BLOCK = 1 << 15


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values: every input bit reaches every output bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS, _INVERSES = _powers(_MULT, _BLOCK), _powers(_INVERSE, _BLOCK)
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False


class Words(NamedTuple):
    """``hashes[first[i]:first[i + 1]]`` are the words of text ``i`` in order; ``start`` and ``end`` are byte
    positions of each word in ``data``."""

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offset of each (null counts as empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    raw = texts.buffers()
    offsets = np.frombuffer(raw[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(raw[2], dtype=np.uint8) if raw[2] is not None else np.zeros(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array) -> Words:
    """Finds and hashes every word of every text."""
    data, offsets = buffers(texts)
    inside = _IS_WORD[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[:-1] = inside
    edge[1:] ^= inside
    # A text that ends in a word right before one that starts with a word: the border closes one and opens another.
    borders = np.unique(offsets[1:-1])
    borders = borders[(borders > 0) & (borders < len(data))]
    joined = borders[inside[borders - 1] & inside[borders]] if len(borders) else borders
    edges = np.flatnonzero(edge)
    if len(joined):
        edges = np.sort(np.concatenate([edges, joined, joined]))
    start, end = edges[0::2], edges[1::2]
    hashes = np.zeros(len(start), dtype=np.uint64)
    if len(start):
        hashes = _hash_ranges(data, start, end)
    return Words(hashes, np.searchsorted(start, offsets), start, end, data)


def _hash_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Polynomial hashes of byte ranges from running sums: within a block, sum(b[i] p^i) over a range, divided by
    p^start. Sums wrap modulo 2^64, which keeps them exact, and the inverse of p does the division."""
    n = len(data)
    values = _BYTE_VALUES[data]
    place = np.arange(n, dtype=np.int64) & (_BLOCK - 1)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(values * _POWERS[place], out=sums[1:])
    head = start & (_BLOCK - 1)
    room = _BLOCK - head
    short = (end - start) <= room
    out = np.empty(len(start), dtype=np.uint64)
    out[short] = (sums[end[short]] - sums[start[short]]) * _INVERSES[head[short]]
    for i in np.flatnonzero(~short):  # a word across a block border: summed on its own
        word, total, scale = values[start[i] : end[i]], np.uint64(0), np.uint64(1)
        with np.errstate(over="ignore"):
            for at in range(0, len(word), _BLOCK):
                part = word[at : at + _BLOCK]
                total += (part * _POWERS[: len(part)]).sum(dtype=np.uint64) * scale
                scale *= _POWERS[-1] * _MULT
        out[i] = total
    return mix(out)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed ``size``-word shingles of every text, sorted within it, and the first of each text.

    A text with fewer words has its whole word sequence as one shingle; a text without words has none.
    """
    first, n_docs = words.first, len(words.first) - 1
    counts = np.diff(first)
    per_doc = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_first = np.concatenate([[0], np.cumsum(per_doc)])
    doc = np.repeat(np.arange(n_docs), per_doc)
    at = np.arange(out_first[-1]) - out_first[doc] + first[doc]
    length = np.minimum(counts, size)[doc]
    padded = np.concatenate([words.hashes, np.zeros(size, dtype=np.uint64)])
    value = np.zeros(len(at), dtype=np.uint64)
    for k in range(size):
        value = np.where(k < length, mix(value * _MULT + padded[at + k]), value)
    if len(value):
        order = np.lexsort((value, doc))
        value, doc = value[order], doc[order]
        fresh = np.ones(len(value), dtype=bool)
        fresh[1:] = (value[1:] != value[:-1]) | (doc[1:] != doc[:-1])
        value, doc = value[fresh], doc[fresh]
    return value, np.searchsorted(doc, np.arange(n_docs + 1))
