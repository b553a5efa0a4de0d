"""Splitting texts into words inside Python tasks, on UTF-8 bytes.

Two definitions of a word are in use. *Spaced* words are runs of anything but
ASCII white space. *Plain* words are runs of ASCII letters, digits and
non-ASCII characters, with A-Z lower-cased. Both treat only ASCII characters
specially, so they can work on UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_UPPER_TO_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
#: Lower-cases A-Z and leaves every other byte.
LOWER = bytes(_UPPER_TO_LOWER.get(c, c) for c in range(256))
#: Lower-cases A-Z and turns ASCII characters other than letters and digits into spaces.
PLAIN = bytes(LOWER[c] if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
SPACES = b" \t\n\r\x0b\x0c"

_IS_WORD = np.array([c not in SPACES for c in range(256)])
_KEEP_BYTES = np.array([(1 << 8 * n) - 1 for n in range(8)] + [2**64 - 1], np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_2 = np.uint64(0xBF58476D1CE4E5B9)
#: Texts are hashed together up to this many bytes, so that arrays stay in the processor's cache.
SLICE_BYTES = 1 << 20


def utf8(column: pa.Array) -> list[bytes]:
    """The values of a string column as UTF-8 bytes; null becomes empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def plain_words(text: bytes) -> list[bytes]:
    return text.translate(PLAIN).split()


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * _ODD
    x = (x ^ (x >> np.uint64(29))) * _ODD_2
    return x ^ (x >> np.uint64(32))


def slices(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about SLICE_BYTES together; a longer text is alone."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > SLICE_BYTES:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def word_hashes(texts: list[bytes], first: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all spaced words, and where each text's words begin (with the end).

    With ``first``, only so many leading bytes of each word count.
    """
    data = np.frombuffer(b" " + b" ".join(texts) + b" " * 9, np.uint8)
    edges = np.flatnonzero(np.diff(_IS_WORD[data].view(np.int8)))
    starts, ends = edges[::2] + 1, edges[1::2] + 1
    eight = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    left = ends - starts if first is None else np.minimum(ends - starts, first)
    hashes = mix(left.astype(np.uint64))
    at, rows = starts, np.arange(len(starts))
    while len(rows):
        part = eight[at] & _KEEP_BYTES[np.minimum(left, 8)]
        hashes[rows] = mix(hashes[rows] ^ part)
        more = left > 8
        at, left, rows = at[more] + 8, left[more] - 8, rows[more]
    borders = 1 + np.cumsum([0] + [len(t) + 1 for t in texts])
    return hashes, np.searchsorted(starts, borders)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive words (none if there are fewer)."""
    n = max(0, len(words) - size + 1)
    out = np.full(n, size, np.uint64)
    for i in range(size):
        out = mix(out ^ words[i : i + n])
    return out
