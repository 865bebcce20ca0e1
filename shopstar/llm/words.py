"""Hashes of words and of word windows, computed over whole batches of texts with numpy.

A word is a run of bytes other than ASCII white space (space, tab, line feed, vertical tab,
form feed, carriage return), so words never cross texts and every text is read in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes hashed at once; longer texts are cut at white space, which leaves words whole.
SLICE_BYTES = 1 << 20
SPACES = b" \t\n\x0b\x0c\r"

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits of the result; a bijection."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values(lower: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * _MULTIPLIER)
    values[list(SPACES)] = 0
    if lower:
        values[65:91] = values[97:123]
    return values


_VALUES = {lower: _byte_values(lower) for lower in (False, True)}
_IS_WORD = _VALUES[False] != 0


def text_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of every text; null counts as empty."""
    return [x or b"" for x in column.cast(pa.large_binary()).to_pylist()]


def _powers(n: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(n, _MULTIPLIER, np.uint64))


_POWERS = _powers(4096)


def _hash_slice(data: np.ndarray, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word of a slice that begins and ends outside words."""
    solid = _IS_WORD[data]
    edges = np.flatnonzero(solid[1:] != solid[:-1]) + 1
    if len(solid) and solid[0]:
        edges = np.concatenate([[0], edges])
    starts = edges[::2]
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    place = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    powers = _POWERS if place.max() < len(_POWERS) else _powers(int(place.max()) + 1)
    terms = _VALUES[lower][data[starts[0] :]] * powers[place]
    return starts, mix(np.add.reduceat(terms, starts - starts[0]))


def hash_words(texts: list[bytes], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hash of every word, text after text, and the word count of each text.

    ``lower`` treats A-Z as a-z.
    """
    joined = b"\n".join([*texts, b""])
    data = np.frombuffer(joined, np.uint8)
    starts, hashes, at = [], [], 0
    while at < len(data):
        end = min(at + SLICE_BYTES, len(data))
        while end < len(data) and _IS_WORD[data[end - 1]]:
            end += 1
        found, values = _hash_slice(data[at:end], lower)
        starts.append(found + at)
        hashes.append(values)
        at = end
    ends = np.cumsum([len(x) + 1 for x in texts], dtype=np.int64)
    where = np.concatenate(starts) if starts else np.zeros(0, np.int64)
    counts = np.diff(np.searchsorted(where, np.concatenate([[0], ends])))
    return (np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)), counts


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every window of ``size`` consecutive words (order matters), by doubling."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    out, covered = None, 0
    power, length = words, 1
    while length <= size:
        if size & length:
            part = power[covered : covered + len(words) - size + 1]
            out = part if out is None else mix(out * _MULTIPLIER + part)
            covered += length
        if length * 2 <= size:
            power = mix(power[:-length] * _MULTIPLIER + power[length:] + np.uint64(length))
        length *= 2
    return out


def small_batches(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``most`` bytes of text, or one longer text."""
    for batch in batches:
        sizes = np.array([x or 0 for x in pc.binary_length(batch[column]).to_pylist()], np.int64)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // most, prepend=0))
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            if end > start:
                yield batch.slice(start, end - start)
