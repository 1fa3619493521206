"""Words of many texts at once: positions and 64-bit hashes in numpy arrays.

The helpers work on the UTF-8 bytes of an Arrow string column, so one call handles a whole
batch of documents without a Python object for each word.  A word is a longest run of bytes
that ``is_word`` marks; all separators are ASCII, so cutting bytes equals cutting characters.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Marks every byte but space, tab, line feed, vertical tab, form feed and carriage return.
NOT_SPACE = np.array([b != 0x20 and not 0x09 <= b <= 0x0D for b in range(256)])

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_LAST = np.uint64(0x94D049BB133111EB)


class Words(NamedTuple):
    """Words of a batch: byte ``start`` and ``end`` of each, and each text's first word number.

    Text ``i`` has the words ``first[i]`` to ``first[i + 1] - 1``; ``data`` holds all bytes.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after the other, and the n + 1 offsets of the texts."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def find_words(texts: pa.Array, is_word: np.ndarray = NOT_SPACE) -> Words:
    """All words of ``texts``; a null text has none."""
    data, offsets = text_bytes(texts)
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = is_word[data]
    starts = inside[:-1].copy()
    starts[1:] &= ~inside[:-2]
    ends = inside[:-1] & ~inside[1:]
    borders = offsets[1:-1]  # a text's last word ends there, though the next text may go on
    borders = borders[(borders > 0) & (borders < len(data))]
    starts[borders] |= inside[borders]
    ends[borders - 1] |= inside[borders - 1]
    start = np.flatnonzero(starts)
    return Words(data, start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all bits; different values stay different."""
    x = (x ^ (x >> np.uint64(30))) * _MIX
    x = (x ^ (x >> np.uint64(27))) * _LAST
    return x ^ (x >> np.uint64(31))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes, the same in every process."""
    size = words.end - words.start
    out = mixed(size.astype(np.uint64) * _ODD + _ODD)
    padded = np.concatenate([words.data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(words.data) + 1,), "<u8", padded, strides=(1,))
    live, at = np.arange(len(size)), 0
    while len(live):
        left = size[live] - at
        part = eight[words.start[live] + at]
        short = left < 8
        part[short] &= (np.uint64(1) << (left[short].astype(np.uint64) * np.uint64(8))) - np.uint64(1)
        out[live] = mixed((out[live] ^ part) * _ODD + _ODD)
        at += 8
        live = live[left > 8]
    return out


def window_hashes(hashes: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each run of ``length`` consecutive word hashes (borders are the caller's)."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    base = np.uint64((0xD6E8FEB86659FD93 + 2 * seed * 0x2545F4914F6CDD1D) % 2**64 | 1)
    out = np.zeros(n, np.uint64)
    for j in range(length):
        out *= base
        out += hashes[j : j + n]
    return mixed(out)
