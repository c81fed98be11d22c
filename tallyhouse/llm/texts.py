"""Split Arrow text batches into size-bounded chunks and tokenize them into NumPy arrays of bytes and word offsets."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The six ASCII whitespace characters, which separate words and are stripped from lines.
WHITESPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Translation tables for ``split_words``: any byte mapped to a space is a word delimiter.
PRESERVE_CASE_TABLE = bytes.maketrans(WHITESPACE.encode(), b" " * len(WHITESPACE))
LOWERCASE_TABLE = PRESERVE_CASE_TABLE.lower()

CHUNK_BYTES = 1 << 20

# Per-text overhead added to the byte length, so that chunks of empty texts are also bounded.
_TEXT_OVERHEAD = 256

_SPACE = ord(" ")


def iter_text_chunks(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Yield the texts in ``batches`` in slices of about ``CHUNK_BYTES``, without splitting any text."""
    for texts in batches:
        sizes = (
            pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
            + _TEXT_OVERHEAD
        )
        chunk_starts = run_starts((np.cumsum(sizes) - sizes) // CHUNK_BYTES)
        for start, end in pairwise([*chunk_starts, len(texts)]):
            yield texts[start:end]


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + lengths[i])`` into one array."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts, indexed consecutively across the batch.

    ``data`` holds every word followed by one space. Word i starts at byte offset ``starts[i]``, and text t starts at
    word index ``firsts[t]``. Both arrays include a final end offset.
    """

    data: bytes
    starts: np.ndarray
    firsts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.firsts)

    def windows(self, width: int) -> np.ndarray:
        """Return the start index of every sliding window of ``width`` words that fits within a single text."""
        return concat_ranges(self.firsts[:-1], np.maximum(self.counts - width + 1, 0))


def split_words(
    texts: pa.Array, translation_table: bytes = PRESERVE_CASE_TABLE
) -> TokenizedTexts:
    """Apply ``translation_table`` to the bytes of ``texts`` and split on runs of spaces. Null texts have no words."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    data = np.frombuffer(
        b" ".join([*encoded, b""]).translate(translation_table), np.uint8
    )
    in_word = data != _SPACE
    prev_in_word = np.append(False, in_word[:-1])
    text_starts = np.cumsum([0, *(len(text) + 1 for text in encoded)])
    first_word_indices = np.searchsorted(
        np.flatnonzero(in_word & ~prev_in_word), text_starts
    )
    normalized = data[in_word | prev_in_word]
    return TokenizedTexts(
        normalized.tobytes(),
        np.append(0, np.flatnonzero(normalized == _SPACE) + 1),
        first_word_indices,
    )
