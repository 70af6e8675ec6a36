"""Word and shingle hashes of Arrow text columns, computed over whole batches with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE = 1 << 20
SPACES = b" \t\n\v\f\r"
#: Every ASCII character that is neither a letter nor a digit.
SYMBOLS = bytes(c for c in range(128) if not chr(c).isalnum())

_random = np.random.default_rng(20240229)
_fold = np.arange(256)
_fold[65:91] += 32
_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64)[_fold]
_BASE = 0x9E3779B97F4A7C15
_STEPS = _random.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


_POWERS = _powers(_BASE, PIECE)
_INVERSES = _powers(pow(_BASE, -1, 2**64), PIECE)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts in a row, and the offset of each text. A null text has no bytes."""
    column = pa.array([], pa.large_string()) if len(column) == 0 else column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def parts(batch: pa.RecordBatch, text: int, most: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Split a batch into runs of rows whose texts together hold up to ``most`` bytes (or one text)."""
    sizes = np.cumsum(pc.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False))
    low = 0
    while low < len(batch):
        high = max(low + 1, int(np.searchsorted(sizes, (sizes[low - 1] if low else 0) + most, "right")))
        yield batch.slice(low, high - low)
        low = high


def hash_words(data: np.ndarray, offsets: np.ndarray, separators: bytes = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash every word, A-Z taken as a-z.

    Returns the hashes, the bytes at which each word starts and ends, and for each text the
    index of its first word (one entry more than texts). Works through pieces that end between
    words, so memory beside the results does not grow with the texts.
    """
    letter = np.ones(256, bool)
    letter[list(separators)] = False
    edges = np.zeros(len(data) + 1, bool)
    edges[offsets] = True
    hashes, starts, ends, low = [], [], [], 0
    while low < len(data):
        high = min(low + PIECE, len(data))
        if high < len(data):
            gaps = np.flatnonzero(~letter[data[low:high]] | edges[low + 1 : high + 1])
            if len(gaps):
                high = low + int(gaps[-1]) + 1
            else:  # one word longer than a piece
                while high < len(data) and letter[data[high]] and not edges[high]:
                    high += 1
        part, edge = data[low:high], edges[low : high + 1]
        inside = letter[part]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1] | edge[1:-1]
        last[:-1] &= ~inside[1:] | edge[1:-1]
        begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
        powers, inverses = _POWERS, _INVERSES
        if len(part) > PIECE:
            powers, inverses = _powers(_BASE, len(part)), _powers(pow(_BASE, -1, 2**64), len(part))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_CODES[part] * powers[: len(part)], out=sums[1:])
        hashes.append(mix((sums[end] - sums[begin]) * inverses[begin]))
        starts.append(begin + low)
        ends.append(end + low)
        low = high
    hashes = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
    starts, ends = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (starts, ends))
    return hashes, starts, ends, np.searchsorted(starts, offsets)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hash every run of ``size`` consecutive words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = words[:n] * _STEPS[0]
    for k in range(1, size):
        total = total + words[k : n + k] * _STEPS[k]
    return mix(total + np.uint64(size))


def shingle_sets(column: pa.Array, size: int, separators: bytes = SPACES) -> Iterator[np.ndarray]:
    """Sorted distinct shingles of each text.

    A text with fewer words than ``size`` has its whole word sequence as its only
    shingle; a text without words has none.
    """
    data, offsets = text_buffers(column)
    words, _, _, bounds = hash_words(data, offsets, separators)
    runs = shingles(words, size)
    for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        n = end - begin
        yield np.unique(runs[begin : end - size + 1] if n >= size else shingles(words[begin:end], n) if n else runs[:0])
