"""Token ids of whole texts, computed by a given public tokenizer inside Spark tasks."""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from libvault.llm.words import WHITE_BYTES, hash_slices, text_bytes

END_OF_DOCUMENT = 0
# White space beyond ASCII, at which texts are not cut.
_OTHER_SPACE = "[\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_MOST_PIECES = 250_000
_ENCODERS: dict[tuple[int, bool], "Encoder"] = {}

_WHITE = np.zeros(256, bool)
_WHITE[list(WHITE_BYTES)] = True
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_MARK = ~_LETTER & ~_WHITE
_MARK[:33] = _MARK[48:58] = _MARK[127:] = False


def tokenizer_file(path: str | None = None) -> str:
    """The tokenizer definition as text, read on the driver so that workers need no file.

    ``path`` names a ``tokenizers`` JSON file; by default it is
    ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def piece_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where texts can be cut so that a byte-level tokenizer gives each piece its ids in the text.

    Such a tokenizer first splits a text into words with at most one leading space, runs of
    other marks, and white space, of which the last character before a word stands alone
    unless it is that space. Every start given here is a start of one of these.
    """
    white, n = _WHITE[data], len(data)
    start = np.zeros(n + 1, bool)
    start[bounds] = True
    before = np.concatenate([[False], white[:-1]]) & ~start[:n]
    last = white & ~np.concatenate([white[1:], [True]]) & ~start[1:]
    start[:n] |= (white & ~before) | last
    start[1:] |= last & (data != 32)
    start[1:n] |= _LETTER[data[:-1]] & _MARK[data[1:]]
    return np.flatnonzero(start[:n])


class Encoder:
    """Encodes batches of texts, remembering the ids of the pieces they share.

    Most pieces are common words, so the tokenizer runs once per distinct piece. Pieces are
    known by a 64-bit hash of their bytes and length. Texts with white space beyond ASCII or
    with special tokens are encoded as a whole.
    """

    def __init__(self, definition: str, special_as_text: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = special_as_text
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.ids, self.first = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _direct(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _entries(self, hashes: np.ndarray, find: Callable[[int], str]) -> np.ndarray:
        """Table rows of distinct pieces, adding those that are new; ``find`` gives a piece's text."""
        if len(self.known) > _MOST_PIECES:
            self._forget()
        keys = hashes.tolist()
        new = [i for i, key in enumerate(keys) if key not in self.known]
        if new:
            found = self._direct([find(i) for i in new])
            self.known.update(zip((keys[i] for i in new), range(len(self.first) - 1, len(self.first) - 1 + len(new))))
            self.first = np.concatenate([self.first, self.first[-1] + np.cumsum([len(ids) for ids in found])])
            self.ids = np.concatenate([self.ids, np.array([i for ids in found for i in ids], np.uint32)])
        return np.array([self.known[key] for key in keys], np.int64)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and where each text's ids begin and end; a null text has none."""
        whole = pc.match_substring_regex(texts, _OTHER_SPACE)
        for token in self.added:
            whole = pc.or_(whole, pc.match_substring(texts, token))
        whole = pc.fill_null(whole, False)
        data, bounds = text_bytes(pc.if_else(whole, "", texts))
        starts = piece_starts(data, bounds)
        ends = np.append(starts[1:], len(data))[:len(starts)]
        hashes, example, back = np.unique(hash_slices(data, starts, ends), return_index=True, return_inverse=True)
        row = self._entries(hashes, lambda i: data[starts[example[i]]:ends[example[i]]].tobytes().decode())[back]
        size = self.first[row + 1] - self.first[row]
        after = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.repeat(self.first[row] - after[:-1], size) + np.arange(after[-1])]
        own = after[np.searchsorted(starts, bounds)]
        at = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
        if len(at):
            parts = np.split(ids, own[1:-1])
            for i, found in zip(at.tolist(), self._direct(texts.take(pa.array(at)).to_pylist())):
                parts[i] = np.array(found, np.uint32)
            ids, own = np.concatenate(parts), np.cumsum([0] + [len(part) for part in parts])
        return ids, own


def encoder(definition: str, special_as_text: bool = False) -> Encoder:
    """An encoder for a tokenizer definition, kept while the worker lives.

    A special token's string gives that token's id, or with ``special_as_text`` the ids
    of its characters, as untrusted text may need.
    """
    key = hash(definition), special_as_text
    if key not in _ENCODERS:
        _ENCODERS[key] = Encoder(definition, special_as_text)
    return _ENCODERS[key]
