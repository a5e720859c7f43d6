"""64-bit hashes of the words and word n-grams of many texts at once.

Words are runs of bytes other than ASCII white space, with A-Z read as a-z.
The hash of a word is a polynomial over its bytes, taken as the difference of
two running sums, so a whole block of texts costs a few numpy passes and no
Python work per word. Equal words have equal hashes in every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WHITE_SPACE = b"\t\n\x0b\x0c\r "

#: Texts are hashed in blocks of about this many bytes, which stay in the processor's cache.
BLOCK_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads every bit of unsigned 64-bit integers over the whole result."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    values[65:91] = values[97:123]
    return values


_VALUES = _byte_values()
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[list(WHITE_SPACE)] = False
_powers = {base: np.ones(1, dtype=np.uint64) for base in (_BASE, _BASE_INVERSE)}


def powers(base: int, count: int) -> np.ndarray:
    """The first ``count`` powers of ``base`` modulo 2**64, kept for the next call."""
    known = _powers[base]
    if len(known) < count:
        grown = np.full(max(count, BLOCK_BYTES + 1), base, dtype=np.uint64)
        grown[0] = 1
        known = _powers[base] = np.multiply.accumulate(grown)
    return known[:count]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a column of texts and the offsets of its rows; NULL reads as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return held[bounds[0] : bounds[-1]], bounds - bounds[0]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running sums from which ``span_hashes`` takes the hash of any span of ``data``."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_VALUES[data] * powers(_BASE, len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the spans [start, end): equal spans have equal hashes wherever they stand."""
    return mix((sums[ends] - sums[starts]) * powers(_BASE_INVERSE, len(sums))[starts])


def blocks(bounds: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` bytes; a longer row is a range of its own."""
    first, rows = 0, len(bounds) - 1
    while first < rows:
        last = int(np.searchsorted(bounds, bounds[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for every row the index of its first word."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = _IN_WORD[data]
    starts, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    cuts = bounds[1:-1]
    touching = cuts[inside[cuts] & inside[cuts + 1]]
    starts[touching] = True
    ends[touching] = True
    at = np.flatnonzero(starts)
    return at, np.flatnonzero(ends), np.searchsorted(at, bounds)


def hashed_words(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each block of rows: first row, last row (exclusive), word hashes and the rows' bounds in them."""
    data, bounds = text_bytes(texts)
    for first, last in blocks(bounds):
        part, rows = data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        starts, ends, words = word_spans(part, rows)
        yield first, last, span_hashes(prefix_hashes(part), starts, ends), words


def ngrams(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-grams of ``size`` words of each row, and the rows' bounds in them.

    A row with fewer words gives its whole sequence as one n-gram, a row without words none.
    """
    counts = np.diff(bounds)
    made = np.where(counts == 0, 0, np.maximum(counts - size + 1, 1))
    cuts = np.concatenate([[0], np.cumsum(made)])
    at = np.repeat(bounds[:-1] - cuts[:-1], made) + np.arange(cuts[-1])
    padded = np.concatenate([words, np.zeros(size, dtype=np.uint64)])
    short = np.repeat((counts < size), made)
    ends = np.repeat(bounds[1:], made)[short]
    total = np.zeros(len(at), dtype=np.uint64)
    for step in range(size):
        word = padded[at + step]
        word[short] = np.where(at[short] + step < ends, word[short], 0)
        total = mix(total * np.uint64(_BASE) + word)
    return total, cuts
