"""Words of whole texts as 64-bit hashes, computed for an Arrow batch at a time.

A word is a run of characters other than the ASCII white space (space and the
codes 9 to 13). All work is on UTF-8 bytes in numpy, in blocks of bounded size,
so a task's memory does not grow with its partition.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that are hashed at once; a longer text makes a block of its own.
BLOCK_BYTES = 1 << 20
#: Words longer than this get a cryptographic hash: a polynomial modulo 2**64 has
#: known collisions between long words of two alternating letters.
LONG_WORD = 512

_BASE = 0x9E3779B97F4A7C15 | 1
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LETTER = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _LETTER.copy()
_FOLDED[65:91] = _LETTER[97:123]
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(_BASE, BLOCK_BYTES)
_INVERSES = _powers(pow(_BASE, -1, 2**64), BLOCK_BYTES)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, offsets, bytes) of consecutive rows with about BLOCK_BYTES of text.

    A NULL text counts as empty. Offsets start at 0 and have one more entry than rows.
    """
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + BLOCK_BYTES, "right")) - 1)
        yield first, at[first:last + 1] - at[first], data[at[first]:at[last]]
        first = last


def word_hashes(offsets: np.ndarray, data: np.ndarray, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every word of a block, its first and end byte, and the words per row.

    `fold_case` makes the letters A to Z equal to a to z.
    """
    rows = len(offsets) - 1
    if not len(data):
        none = np.zeros(0, np.int64)
        return np.zeros(0, np.uint64), none, none, np.zeros(rows, np.int64)
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(_SPACE[data], out=inside[:-1])
    first = inside[:-1].copy()
    first[1:] &= ~inside[:-2]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = inside[edges]
    starts = np.flatnonzero(first)
    last = inside[:-1] & ~inside[1:]
    last[edges - 1] = inside[edges - 1]
    ends = np.flatnonzero(last) + 1
    per_row = np.diff(np.searchsorted(starts, offsets))
    if not len(starts):
        return np.zeros(0, np.uint64), starts, ends, per_row
    n = len(data)
    powers, inverses = (_POWERS, _INVERSES) if n <= BLOCK_BYTES else (_powers(_BASE, n), _powers(pow(_BASE, -1, 2**64), n))
    terms = (_FOLDED if fold_case else _LETTER)[data]
    terms *= powers[:n]
    terms[~inside[:-1]] = 0
    hashes = mix(np.add.reduceat(terms, starts) * inverses[starts] + (ends - starts).astype(np.uint64))
    for i in np.flatnonzero(ends - starts > LONG_WORD):
        word = data[starts[i]:ends[i]]
        digest = hashlib.blake2b((_LOWER[word] if fold_case else word).tobytes(), digest_size=8).digest()
        hashes[i] = int.from_bytes(digest, "little")
    return hashes, starts, ends, per_row


def run_hashes(hashes: np.ndarray, per_row: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `length` words, and the runs per row.

    A row with fewer words, but at least one, gives one run of all its words.
    """
    factors = _powers(0xBF58476D1CE4E5B9, length + 1)[1:]
    padded = np.concatenate([hashes, np.zeros(length, np.uint64)])
    runs = np.zeros(len(hashes), np.uint64)
    for i in range(length):
        runs += padded[i:i + len(hashes)] * factors[i]
    row_ends = np.cumsum(per_row)
    left = np.repeat(row_ends, per_row) - np.arange(len(hashes))
    keep = left >= length
    short = np.flatnonzero((per_row > 0) & (per_row < length))
    for row in short:
        at = row_ends[row] - per_row[row]
        words = hashes[at:row_ends[row]]
        runs[at] = (words * factors[:len(words)]).sum(dtype=np.uint64) + np.uint64(len(words))
        keep[at] = True
    counts = np.maximum(per_row - length + 1, 0)
    counts[short] = 1
    return mix(runs[keep]), counts
