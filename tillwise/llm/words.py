"""Word and shingle hashes of whole Arrow text columns, computed with numpy.

Words are runs of characters other than space, tab, line feed, vertical tab,
form feed and carriage return; ASCII letters count in lower case. Texts are
hashed in runs of a few megabytes, so memory does not depend on how many rows
a batch has, and no text is cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once; a longer single text is still hashed whole.
RUN_BYTES = 1 << 20

_POSITIONS = 1 << 16
_rng = np.random.Generator(np.random.PCG64(20240229))
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_PLACE = _rng.integers(1, 2**63, _POSITIONS, dtype=np.uint64) | np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE[_SPACE] = 0


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit hashes so that sums of them and ranges of them behave randomly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_runs(texts: pa.Array, run_bytes: int = RUN_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a text column into runs of rows: first row, the run's UTF-8 bytes, each row's start in them (and the end)."""
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + run_bytes, side="right")) - 1)
        last = min(last, len(texts))
        yield first, raw[starts[first] : starts[last]], starts[first : last + 1] - starts[first]
        first = last


def word_hashes(raw: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a run of texts, and where each text's words begin among them (and the end)."""
    if not len(raw):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(starts), dtype=np.int64)
    inside = ~_SPACE[raw]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = starts[:-1][starts[:-1] < len(raw)]
    begins[heads] = inside[heads]
    at = np.flatnonzero(begins)
    if not len(at):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(starts), dtype=np.int64)
    lengths = np.diff(at, append=len(raw))
    place = np.arange(at[0], len(raw)) - np.repeat(at, lengths)
    values = _BYTE[raw[at[0] :]] * _PLACE[place & (_POSITIONS - 1)]
    return mix(np.add.reduceat(values, at - at[0])), np.searchsorted(at, starts)


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words of one text; a shorter text is one run, an empty one has none."""
    if not len(words):
        return words
    width = min(width, len(words))
    count = len(words) - width + 1
    total = np.zeros(count, dtype=np.uint64)
    for i in range(width):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[i : i + count]
    return mix(total + np.uint64(width))
