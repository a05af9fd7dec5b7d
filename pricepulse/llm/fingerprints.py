"""Karp-Rabin fingerprints of words and byte ranges, computed on whole arrays.

A text's bytes are weighted by powers of an odd base modulo 2**64 and summed
up once; any range's fingerprint is then a difference of two sums, brought
back to its start.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_BASE = 0x5851F42D4C957F2D
_INVERSE = pow(_BASE, -1, 2**64)
_BYTE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Bytes between words: ASCII white space.
SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power_table(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(max(n, 2 * len(_powers[base])), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices start, start + 1, ... of every range, one range after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Ranges:
    """Fingerprints of any range of ``data``: bytes, or 64-bit fingerprints of words."""

    def __init__(self, data: np.ndarray):
        self.n = len(data)
        self.sums = np.zeros(self.n + 1, np.uint64)
        values = _BYTE[data] if data.dtype == np.uint8 else data
        np.cumsum(values * _power_table(_BASE, self.n), out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        raw = (self.sums[ends] - self.sums[starts]) * _power_table(_INVERSE, self.n + 1)[starts]
        return mix(raw + np.asarray(ends - starts).astype(np.uint64))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts and the last ends. Null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    flat = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return flat[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array, most_bytes: int = 2**19) -> list[slice]:
    """Runs of neighbouring texts of about ``most_bytes`` each; a longer text is alone."""
    _, bounds = text_bytes(texts)
    out, first = [], 0
    while first < len(texts):
        last = int(np.searchsorted(bounds, bounds[first] + most_bytes, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        out.append(slice(first, last))
        first = last
    return out


def word_ranges(texts: pa.Array, fold_case: bool = True) -> tuple[Ranges, np.ndarray, np.ndarray, np.ndarray]:
    """All texts' bytes, A-Z in lower case if wanted, where words start and end, and each text's first word and the last end."""
    data, bounds = text_bytes(texts)
    if fold_case:
        data = _LOWER[data]
    inside = ~SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return Ranges(data), starts, ends, np.searchsorted(starts, bounds)


def words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all words of all texts, and each text's first word and the last end.

    Words are runs of characters other than ASCII white space.
    """
    ranges, starts, ends, bounds = word_ranges(texts)
    return ranges.of(starts, ends), bounds


def shingles(hashes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of every run of ``width`` words within a text, and where each text's start and the last end.

    A text with fewer words has one, of all its words; a text without words has none.
    """
    sizes = np.diff(bounds)
    counts = np.where(sizes == 0, 0, np.maximum(sizes - width + 1, 1))
    ends = np.cumsum(counts)
    at = np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(bounds[:-1] - (ends - counts), counts)
    left = np.repeat(bounds[1:], counts) - at  # words from here to the end of the text
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    out = np.zeros(len(at), np.uint64)
    for k in range(width):
        word = padded[at + k]
        out = out * np.uint64(_BASE) + np.where(left > k, word, np.uint64(k + 1))
    return mix(out), np.concatenate([[0], ends])
