"""Words and word n-grams of text columns as NumPy hash arrays.

A word is a run of bytes other than the six ASCII white-space characters; A-Z count
as a-z. Words are compared by 64-bit hashes, so two different words meet with a chance
of about 2^-64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = " \t\n\v\f\r"
SLICE_BYTES = 1 << 21

_random = np.random.Generator(np.random.PCG64(20240229))
_IS_SPACE = np.isin(np.arange(256), [ord(c) for c in WHITE_SPACE])
_BYTE_VALUES = _random.integers(1, 2**64 - 1, 256, dtype=np.uint64) | np.uint64(1)
_CASED_VALUES = np.where(_IS_SPACE, np.uint64(0), _BYTE_VALUES)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]
_BYTE_VALUES[_IS_SPACE] = 0
_IS_MARK = _IS_SPACE | np.isin(np.arange(256), list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"))
_TERM_VALUES = np.where(_IS_MARK, np.uint64(0), _BYTE_VALUES)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_GRAM_FACTORS = _random.integers(1, 2**64 - 1, 64, dtype=np.uint64) | np.uint64(1)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble uint64 values so that every input bit reaches every output bit."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def powers(count: int) -> np.ndarray:
    """The first ``count`` powers of the hash base, modulo 2^64."""
    table = np.full(count, _BASE, np.uint64)
    table[:1] = 1
    return np.cumprod(table, dtype=np.uint64)


_POWERS = powers(4096)


def text_slices(batch: pa.RecordBatch, column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into slices of about ``limit`` text bytes (one text at least).

    Yields (slice, bytes, offsets): text i of the slice is bytes[offsets[i]:offsets[i + 1]].
    A null text counts as empty.
    """
    texts = pc.fill_null(batch.column(batch.schema.get_field_index(column)), "").cast(pa.large_string())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset:texts.offset + len(texts) + 1] \
        if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
        yield (batch.slice(start, end - start), data[offsets[start]:offsets[end]],
               offsets[start:end + 1] - offsets[start])
        start = end


def word_hashes(data: np.ndarray, offsets: np.ndarray, marks: bool = True,
                cased: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word; the words of text i are hashes[bounds[i]:bounds[i + 1]].

    Without ``marks``, ASCII punctuation parts words as white space does. Words that are
    ``cased`` differ if their letters differ in case.
    """
    size = len(data)
    space = (_IS_SPACE if marks else _IS_MARK)[data]
    after_space = np.ones(size, bool)
    after_space[1:] = space[:-1]
    after_space[offsets[:-1][offsets[:-1] < size]] = True
    starts = np.flatnonzero(after_space & ~space)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), bounds
    begin = starts[0]
    lengths = np.diff(starts, append=size)
    position = np.arange(begin, size) - np.repeat(starts, lengths)
    longest = int(lengths.max())
    table = _POWERS if longest <= len(_POWERS) else powers(longest)
    values = (_CASED_VALUES if cased else _BYTE_VALUES if marks else _TERM_VALUES)[data[begin:]] * table[position]
    return mix(np.add.reduceat(values, starts - begin)), bounds


def gram_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` words of one text; a shorter text is one run."""
    if not len(words):
        return words
    length = min(length, len(words))
    count = len(words) - length + 1
    total = np.full(count, length, np.uint64)
    for k in range(length):
        total += words[k:k + count] * _GRAM_FACTORS[k]
    return mix(total)
