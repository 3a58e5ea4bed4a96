"""Words of whole Arrow text columns as 64-bit hashes, without a Python loop.

A word is a maximal run of bytes other than the six ASCII white-space
characters; A to Z count as lower case.  Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_CHUNK_BYTES = 1 << 18
_powers = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finalizer)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power_table(base: np.uint64, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, _CHUNK_BYTES), base, dtype=np.uint64)
        table[0] = 1
        table = _powers[base] = np.multiply.accumulate(table)
    return table


def _chunks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Lower-cased bytes and text offsets of about a megabyte of texts at a time."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + _CHUNK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield _LOWER[data[offsets[first]:offsets[last]]], offsets[first:last + 1] - offsets[first]
        first = last


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, text after text, and the number of words of each text."""
    hashes, counts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for data, offsets in _chunks(texts):
        word = ~_IS_SPACE[data]
        begins = word.copy()
        begins[1:] &= ~word[:-1]
        inner = offsets[:-1][offsets[:-1] < len(data)]
        begins[inner] = word[inner]
        starts = np.flatnonzero(begins)
        counts.append(np.diff(np.searchsorted(starts, offsets)))
        if len(starts):
            terms = (data.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, len(data))[:len(data)]
            terms[~word] = 0
            hashes.append(mix(np.add.reduceat(terms, starts) * _power_table(_INVERSE, len(data))[starts]))
    return np.concatenate(hashes), np.concatenate(counts)
