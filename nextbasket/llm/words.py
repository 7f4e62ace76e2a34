"""Words and word shingles as 64-bit hashes, computed on whole Arrow batches.

A word is a maximal run of bytes other than ASCII white space; A-Z count as
a-z. Hashing works on the UTF-8 bytes of many texts at once, so a task holds a
few megabytes of text at a time, whatever the number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE = 5
BLOCK_BYTES = 1 << 18

_U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (SplitMix64's output function)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def keys(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudo-random odd 64-bit numbers."""
    return mix(np.arange(1, n + 1, dtype=_U) * _U(0x9E3779B97F4A7C15) + _U(seed)) | _U(1)


_BYTE = keys(256, 1)
_BYTE[65:91] = _BYTE[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15 | 5
_PLACE = keys(SHINGLE, 2)
_powers = np.ones(1, _U), np.ones(1, _U)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    global _powers
    if len(_powers[0]) < n:
        n = max(n, BLOCK_BYTES)
        up, down = np.full(n, _BASE, _U), np.full(n, pow(_BASE, -1, 1 << 64), _U)
        up[0] = down[0] = 1
        _powers = np.cumprod(up), np.cumprod(down)
    return _powers


def text_blocks(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``BLOCK_BYTES``.

    Yields ``(first row, row after the last, bytes, offsets)``; a null text has no bytes.
    """
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    array = pc.fill_null(array.cast(pa.large_string()), "")
    if not len(array):
        return
    offsets = np.frombuffer(array.buffers()[1], np.int64)[array.offset:array.offset + len(array) + 1]
    data = np.frombuffer(array.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(array):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1)
        yield row, last, data[offsets[row]:offsets[last]], offsets[row:last + 1] - offsets[row]
        row = last


def _hash_block(data: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    inside = ~_SPACE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cut = breaks[(breaks > 0) & (breaks < len(data))]
    first[cut] = inside[cut]
    last[cut - 1] = inside[cut - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    up, down = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, _U)
    np.cumsum(_BYTE[data] * up[:len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts]), starts, ends


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash every word of the texts ``data[offsets[i]:offsets[i + 1]]``.

    Returns the hashes, the position of each text's first word among them (one
    more at the end), and every word's first byte and the byte after its last.
    Long texts are worked through in pieces that end at white space.
    """
    parts, at = [], 0
    while at < len(data):
        end = at + BLOCK_BYTES
        if end < len(data):
            space = np.flatnonzero(_SPACE[data[at:end]])
            while not len(space) and end < len(data):
                space = np.flatnonzero(_SPACE[data[end:end + BLOCK_BYTES]]) + (end - at)
                end += BLOCK_BYTES
            end = at + int(space[-1]) + 1 if len(space) else len(data)
        h, s, e = _hash_block(data[at:end], offsets[(offsets > at) & (offsets < end)] - at)
        parts.append((h, s + at, e + at))
        at = min(end, len(data))
    if not parts:
        none = np.zeros(0, np.int64)
        return none.astype(_U), np.zeros(len(offsets), np.int64), none, none
    hashes, starts, ends = (np.concatenate(x) for x in zip(*parts))
    return hashes, np.searchsorted(starts, offsets), starts, ends


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``size`` words of each text.

    A text with fewer words has one shingle, its whole sequence; a text
    without words has none. Returns the hashes and each text's offset in them.
    """
    counts = np.diff(offsets)
    total = np.zeros(len(words), _U)
    for j in range(min(size, len(words))):
        total[:len(words) - j] += words[j:] * _PLACE[j]
    whole = np.ones(len(words), bool)
    for j in range(1, size):
        near_end = offsets[1:][counts >= j] - j
        whole[near_end] = False
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        start, n = offsets[i], counts[i]
        total[start] = (words[start:start + n] * _PLACE[:n]).sum(dtype=_U) + _U(n)
        whole[start] = True
    sizes = np.where(counts >= size, counts - size + 1, (counts > 0).astype(counts.dtype))
    return mix(total[whole]), np.concatenate([[0], np.cumsum(sizes)])
