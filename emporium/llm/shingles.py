"""Word shingles of whole texts as sorted sets of 64-bit hashes.

Texts arrive as Arrow string arrays; their UTF-8 bytes are hashed in place,
many rows at a time, so no Python string is made. ``A``-``Z`` count as
``a``-``z``; words are maximal runs of anything but ASCII white space. Two
different shingles share a hash with a chance of about 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once; a longer text is hashed alone.
SLICE_BYTES = 1 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on all."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(29))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(32))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
    values[_SPACE] = 0
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


_VALUES = _byte_values()
_INVERSE = np.uint64(pow(int(_ODD), -1, 1 << 64))
_powers = {}


def _power(base: np.uint64, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2^64, kept for the next call."""
    have = _powers.get(int(base))
    if have is None or len(have) < n:
        have = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        if len(have) <= 4 * SLICE_BYTES:
            _powers[int(base)] = have
    return have[:n]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``n`` powers of the hash's base and of its inverse modulo 2^64."""
    return _power(_ODD, n), _power(_INVERSE, n)


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, row offsets)`` for runs of rows of up to ``limit`` bytes; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of the rows begins and ends, in order."""
    inside = ~_SPACE[data]
    before = np.empty(len(data) + 1, bool)  # whether the byte before is of the same word
    before[0] = False
    before[1:] = inside
    after = before.copy()
    before[offsets] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    after[:-1] = inside
    after[-1] = False
    after[offsets] = False
    return starts, np.flatnonzero(inside & ~after[1:]) + 1


def span_sums(data: np.ndarray) -> np.ndarray:
    """Running sums from which ``span_hashes`` takes the hash of any span."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * _power(_ODD, len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the bytes from ``starts`` to ``ends``, the same wherever they stand."""
    return mix((sums[ends] - sums[starts]) * _power(_INVERSE, len(sums))[starts])


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each row's words begin (one more entry than rows)."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    starts, ends = word_spans(data, offsets)
    return span_hashes(span_sums(data), starts, ends), np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Each row's distinct ``words``-word shingles as ascending hashes.

    A text of fewer words has its whole sequence as its one shingle; a text
    without words has none.
    """
    with np.errstate(over="ignore"):
        factors = [mix(np.full(1, i + 1, np.uint64) * _ODD)[0] | np.uint64(1) for i in range(words)]
        for _, data, offsets in text_slices(texts):
            hashes, first = word_hashes(data, offsets)
            joined = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
            for i, factor in enumerate(factors):
                joined += hashes[i : len(hashes) - words + 1 + i] * factor
            joined = mix(joined)
            for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
                if b - a >= words:
                    found = np.sort(joined[a : b - words + 1])
                    new = np.empty(len(found), bool)
                    new[0] = True
                    np.not_equal(found[1:], found[:-1], out=new[1:])
                    yield found[new]
                elif b > a:
                    one = np.zeros(1, np.uint64) + np.uint64(b - a)
                    for h, factor in zip(hashes[a:b], factors):
                        one += h * factor
                    yield mix(one)
                else:
                    yield np.zeros(0, np.uint64)
