"""Vectorized 64-bit hashing of words and word n-grams."""

import numpy as np
import xxhash

from tallyhouse.llm.texts import TokenizedTexts

# Words up to this many bytes are hashed in vectorized 8-byte blocks. Longer words are rare and hashed individually.
_SHORT_WORD_BYTES = 32

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset of ``data``, zero-padded at the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def word_hashes(words: TokenizedTexts, seed: int) -> np.ndarray:
    """Return one hash per word. Different seeds give independent hashes."""
    blocks = sliding_uint64(words.data)
    starts = words.starts[:-1]
    lengths = np.diff(words.starts) - 1
    hashes = lengths.astype(np.uint64) * np.uint64(
        _derive_odd_constant(b"length", seed)
    )
    hashes = mixed(hashes ^ (blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]))
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        remaining = np.flatnonzero(lengths > offset)
        block = (
            blocks[starts[remaining] + offset]
            & _LOW_BYTE_MASKS[np.minimum(lengths[remaining] - offset, 8)]
        )
        hashes[remaining] = mixed(hashes[remaining] ^ block)
    for index in np.flatnonzero(lengths > _SHORT_WORD_BYTES):
        hashes[index] = xxhash.xxh64_intdigest(
            words.data[starts[index] : words.starts[index + 1]], seed
        )
    return hashes


def window_hashes(
    hashes: np.ndarray, starts: np.ndarray, width: int, seed: int
) -> np.ndarray:
    """Return a polynomial rolling hash of the ``width`` word hashes at each start, in time independent of width."""
    base = _derive_odd_constant(b"window", seed)

    def compute_powers(factor: int) -> np.ndarray:
        return np.cumprod(np.full(len(hashes), factor, np.uint64))

    prefix_sums = np.append(np.uint64(0), np.cumsum(hashes * compute_powers(base)))
    return mixed(
        (prefix_sums[starts + width] - prefix_sums[starts])
        * compute_powers(pow(base, -1, 1 << 64))[starts]
    )


def _derive_odd_constant(purpose: bytes, seed: int) -> int:
    return xxhash.xxh64_intdigest(purpose, seed) | 1
