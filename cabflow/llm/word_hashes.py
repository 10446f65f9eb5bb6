"""64-bit hashes of a text's words and of runs of words, computed for a whole text at once.

The hash of a word is a polynomial in its bytes, taken from the running sums of a
Karp-Rabin fingerprint, so it does not depend on where the word stands. Words are set apart
by ASCII blanks and compared in lower case.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
#: Longer texts are hashed in stretches of about this many bytes, cut between words.
STRETCH = 1 << 20

_VALUES = np.arange(1, 257, dtype=np.uint64)
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_tables = [_powers(_BASE, 1 << 12), _powers(_INVERSE, 1 << 12)]


def mixed(values: np.ndarray) -> np.ndarray:
    """``values`` with every bit depending on every other (the splitmix64 finalizer)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _stretch_hashes(data: np.ndarray) -> np.ndarray:
    if len(data) >= len(_tables[0]):
        size = 1 << int(len(data)).bit_length()
        _tables[:] = _powers(_BASE, size), _powers(_INVERSE, size)
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~_BLANK[data]
    borders = np.flatnonzero(np.diff(inside))
    starts, ends = borders[::2], borders[1::2]
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_VALUES[data] * _tables[0][: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _tables[1][starts])


def word_hashes(text: str) -> np.ndarray:
    """One hash per word of ``text``, in order."""
    return byte_word_hashes(text.lower().encode("utf-8", "replace"))


def byte_word_hashes(content: bytes) -> np.ndarray:
    """One hash per word of UTF-8 ``content``, as it is."""
    data = np.frombuffer(content, dtype=np.uint8)
    if len(data) <= STRETCH:
        return _stretch_hashes(data)
    found, start = [], 0
    while start < len(data):
        end = start + STRETCH
        while end < len(data) and not _BLANK[data[end]]:
            end += 1
        found.append(_stretch_hashes(data[start:end]))
        start = end
    return np.concatenate(found)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` words; none if there are fewer."""
    n = len(words) - length + 1
    if n <= 0:
        return words[:0]
    total = words[:n].copy()
    for at in range(1, length):
        total *= np.uint64(_BASE)
        total += words[at: at + n]
    return mixed(total)


def shingles(text: str, length: int = 5) -> np.ndarray:
    """Hashes of the runs of ``length`` words; a shorter text is one run of all its words."""
    words = word_hashes(text)
    return run_hashes(words, min(length, max(1, len(words))))
