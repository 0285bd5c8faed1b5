"""Words of whole text columns as numpy arrays.

Words are the longest runs of bytes other than the six ASCII white-space bytes,
with A to Z in lower case if not asked for as written.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_RANDOM = np.random.default_rng(20_240_229)
_BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Words:
    """The bytes of all words on end, where each starts (and the last ends), and each text's first word."""

    data: np.ndarray
    at: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word."""
        return span_hashes(self.data, self.at)


def split_words(texts: pa.Array, as_written: bool = False) -> Words:
    """The words of all texts; NULL has none."""
    texts = pa.concat_arrays([texts.cast(pa.large_string()).fill_null("")])
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[at[0] : at[-1]]
    at = at - at[0]
    inked = ~(((data >= 9) & (data <= 13)) | (data == 32))
    starts = inked.copy()
    starts[1:] &= ~inked[:-1]
    begins = at[:-1][at[:-1] < at[1:]]
    starts[begins] = inked[begins]
    before = np.concatenate([[0], np.cumsum(inked)])
    places = np.flatnonzero(starts)
    letters = data[inked] if as_written else _FOLD[data[inked]]
    return Words(letters, np.append(before[places], before[-1]), np.searchsorted(places, at))


def mixed(values: np.ndarray) -> np.ndarray:
    """``values`` with every bit depending on all others (the splitmix64 finish)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def span_hashes(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes; ``at`` has where each starts, and where the last ends."""
    size = np.diff(at)
    if not len(size):
        return np.zeros(0, np.uint64)
    powers = np.cumprod(np.full(int(size.max()), _STEP, np.uint64))
    place = np.arange(len(data)) - np.repeat(at[:-1], size)
    return mixed(np.add.reduceat(_BYTE_CODES[data] * powers[place], at[:-1]))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` words from each word on, as far as there are so many."""
    many = max(len(words) - width + 1, 0)
    code = np.zeros(many, np.uint64)
    for k in range(width):
        code = code * _STEP + words[k : k + many]
    return mixed(code)
