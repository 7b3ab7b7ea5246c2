"""Splitting whole batches of texts into words and hashing them with numpy.

Words are runs of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. Every helper works on the raw UTF-8 bytes of an
Arrow string column, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITE_BYTES = (9, 10, 11, 12, 13, 32)
_SOLID = np.ones(256, bool)
_SOLID[list(WHITE_BYTES)] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_ALNUM = np.zeros(256, bool)
_ALNUM[48:58] = _ALNUM[65:91] = _ALNUM[97:123] = _ALNUM[128:] = True
_LONG_WORD = 4096


@dataclass
class Words:
    """Word hashes of a batch; text ``t`` owns words ``first[t]`` to ``first[t + 1]``.

    ``start`` and ``end`` are each word's place in ``data``, the bytes of all texts.
    """

    hash: np.ndarray
    first: np.ndarray
    data: np.ndarray
    start: np.ndarray
    end: np.ndarray

    @property
    def text(self) -> np.ndarray:
        """The text number of every word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    @property
    def position(self) -> np.ndarray:
        """The place of every word in its text, from 0."""
        return np.arange(len(self.hash)) - np.repeat(self.first[:-1], np.diff(self.first))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every byte slice, taken eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    length = ends - starts
    out = mix(length.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    live = np.flatnonzero(length <= _LONG_WORD)
    done = 0
    while len(live):
        part = eight[starts[live] + done]
        short = np.minimum(length[live] - done, 8).astype(np.uint64)
        part &= np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - short * np.uint64(8))
        out[live] = mix(out[live] ^ part)
        done += 8
        live = live[length[live] > done]
    for i in np.flatnonzero(length > _LONG_WORD):
        out[i] = xxhash.xxh64_intdigest(data[starts[i]:ends[i]].tobytes())
    return out


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, null ones empty, and where each text begins and ends."""
    texts = texts.cast(pa.large_string())
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def parts_of(texts: pa.Array, part_bytes: int) -> list[slice]:
    """Cut an array into slices of about ``part_bytes`` of text, so that working memory is bounded."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    cuts = np.flatnonzero(np.diff(ends // part_bytes)) + 1
    bounds = [0, *cuts.tolist(), len(texts)]
    return [slice(a, b) for a, b in zip(bounds, bounds[1:])]


def by_parts(judge: Callable[[pa.Array], pa.Array], texts: pa.Array, part_bytes: int = 2 << 20) -> pa.Array:
    """Apply ``judge`` to slices of about ``part_bytes`` of text."""
    return pa.concat_arrays([judge(texts[part]) for part in parts_of(texts, part_bytes)])


def split_words(texts: pa.Array | pa.ChunkedArray, plain: bool = False) -> Words:
    """Split and hash every text; a null text has no words.

    With ``plain``, A to Z count as lower case and ASCII punctuation separates
    words, so that texts compare equal whatever their case and punctuation.
    """
    data, bounds = text_bytes(texts)
    if plain:
        data = _LOWER[data]
    solid = (_ALNUM if plain else _SOLID)[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = solid[:-1], solid[1:]
    before[bounds[:-1][bounds[:-1] < len(data)]] = False
    after[bounds[1:][bounds[1:] > 0] - 1] = False
    starts, ends = np.flatnonzero(solid & ~before), np.flatnonzero(solid & ~after) + 1
    return Words(hash_slices(data, starts, ends), np.searchsorted(starts, bounds), data, starts, ends)


def count_bytes(data: np.ndarray, bounds: np.ndarray, wanted: bytes | range) -> np.ndarray:
    """How many bytes of each text are among ``wanted``."""
    table = np.zeros(256, bool)
    table[list(wanted)] = True
    before = np.concatenate([[0], np.cumsum(table[data], dtype=np.int64)])
    return before[bounds[1:]] - before[bounds[:-1]]


def window_hashes(hashes: np.ndarray, offsets: list[int], seed: int) -> np.ndarray:
    """Hash of the words at ``offsets`` from each start, for every start that fits.

    Windows may run over the end of a text; the caller leaves those out.
    """
    n = max(0, len(hashes) - max(offsets))
    weights = mix(np.arange(1, max(offsets) + 2, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                  + np.uint64(seed)) | np.uint64(1)
    out = np.zeros(n, np.uint64)
    for k in offsets:
        out += hashes[k:k + n] * weights[k]
    return mix(out)


def windows_inside(words: Words, width: int) -> np.ndarray:
    """Starts of all windows of ``width`` words that lie within one text."""
    left = np.repeat(words.first[1:], np.diff(words.first)) - np.arange(len(words.hash))
    return np.flatnonzero(left >= width)
