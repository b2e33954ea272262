"""Split a slice of texts into words inside a task, as arrays instead of one Python object per word."""

from functools import cached_property

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# A word rule is a table for ``bytes.translate`` that turns every separator into a space.
WHITESPACE_TRANSLATION = bytes.maketrans(b"\t\n\v\f\r", b"     ")
LOWER_ALPHANUMERIC_TRANSLATION = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()


class WordBatch:
    """The words of several texts, numbered through from 0. A null text has none.

    Text ``t`` holds the words from ``first[t]`` up to ``first[t + 1]``, which are ``counts[t]`` many.
    """

    def __init__(self, texts: pa.Array, rule: bytes = WHITESPACE_TRANSLATION):
        self.texts = as_bytes(texts)
        self._text_starts = lengths_to_offsets([len(text) + 1 for text in self.texts])
        data = np.frombuffer(b" ".join([*self.texts, b""]).translate(rule), np.uint8)
        inside = data != _SPACE
        edges = np.flatnonzero(np.diff(inside, prepend=False))
        self._starts, ends = edges[::2], edges[1::2]
        self.first = np.searchsorted(self._starts, self._text_starts)
        self.counts = np.diff(self.first)
        inside[ends] = True
        self._spaced = data[inside].tobytes()
        self._offsets = lengths_to_offsets(ends - self._starts + 1)

    def __len__(self) -> int:
        return len(self._starts)

    @cached_property
    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def as_array(self) -> pa.Array:
        """Every word, each followed by one space."""
        return pa.LargeStringArray.from_buffers(
            len(self), pa.py_buffer(self._offsets), pa.py_buffer(self._spaced)
        )

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Each word's number in a list of the distinct words, and that list in the form of :meth:`as_array`."""
        encoded = self.as_array().dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """The words from each start up to its end, joined by one space."""
        bounds = zip(self._offsets[starts].tolist(), (self._offsets[ends] - 1).tolist())
        return pa.array(
            [self._spaced[start:end] for start, end in bounds], pa.binary()
        ).view(pa.string())

    def byte_starts(self, text: int) -> np.ndarray:
        """Where the words of one text begin in its bytes, followed by its length."""
        starts = (
            self._starts[self.first[text] : self.first[text + 1]]
            - self._text_starts[text]
        )
        return np.append(starts, len(self.texts[text]))

    def shingle_hashes(self, size: int) -> np.ndarray:
        """An unsigned hash of the ``size`` words from each word on; see :meth:`fits` for those that cross texts."""
        n = max(len(self) - size + 1, 0)
        hashes = np.zeros(n, np.uint64)
        for step in range(size):
            hashes += self._hashes[step : step + n]
            hashes *= _HASH_MULTIPLIER
        return hashes

    def fits(self, starts: np.ndarray, size: int) -> np.ndarray:
        """Whether ``size`` words from each start lie within one text."""
        return starts + size <= self.first[1:][self.owner[starts]]

    @cached_property
    def _hashes(self) -> np.ndarray:
        numbers, distinct = self.numbered()
        return np.fromiter(
            map(xxh3_64_intdigest, as_bytes(distinct)), np.uint64, len(distinct)
        )[numbers]


def as_bytes(texts: pa.Array) -> np.ndarray:
    """Each text as UTF-8 ``bytes``; null is empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Where each of several runs starts when they are laid end to end, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ``length`` numbers from each ``start`` on, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])
