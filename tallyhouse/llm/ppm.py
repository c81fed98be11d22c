"""Prediction by partial matching (PPM) with static counts: escape method C, with exclusion (Moffat, 1990).

An n-gram packs a byte and its context into one integer, with the predicted byte least significant. The context tree is
stored level by level as sorted arrays, so that lookups can be vectorized over many bytes.
"""

import numpy as np

Level = dict[str, np.ndarray]

_BITS_PER_BYTE = np.uint64(8)


def suffix_mask(num_bytes: int) -> np.uint64:
    """Return the bit mask that selects the last ``num_bytes`` bytes of an n-gram."""
    return np.uint64((1 << 8 * num_bytes) - 1)


def build_context_tree(
    ngrams: np.ndarray, counts: np.ndarray, order: int
) -> list[Level]:
    """Build the levels for contexts of 0 to ``order`` bytes from the ``counts`` of the highest-order ``ngrams``.

    Each context has three statistics: the total count of the bytes seen after it, the number of distinct such bytes,
    and their total count in the next shorter context, where they are excluded after an escape.
    """
    tree = []
    for length in range(1, order + 2):
        suffixes, suffix_idx = np.unique(
            ngrams & suffix_mask(length), return_inverse=True
        )
        suffix_counts = np.bincount(suffix_idx, counts)
        contexts, ctx_idx = np.unique(suffixes >> _BITS_PER_BYTE, return_inverse=True)
        backoff_counts = (
            _lookup_or_zero(
                tree[-1]["grams"],
                suffixes & suffix_mask(length - 1),
                tree[-1]["counts"],
            )
            if tree
            else suffix_counts
        )
        statistics = [
            np.bincount(ctx_idx, suffix_counts),
            np.bincount(ctx_idx),
            np.bincount(ctx_idx, backoff_counts),
        ]
        tree.append(
            {
                "grams": suffixes,
                "counts": suffix_counts,
                "contexts": contexts,
                "statistics": np.stack(statistics),
            }
        )
    return tree


def code_lengths(tree: list[Level], ngrams: np.ndarray) -> np.ndarray:
    """Return the exact number of bits an arithmetic coder needs to encode the last byte of each n-gram."""
    bits, excluded_symbols, excluded_count = np.zeros((3, len(ngrams)))
    escaping = np.ones(len(ngrams), bool)
    for length in range(len(tree), 0, -1):
        level = tree[length - 1]
        suffixes = ngrams & suffix_mask(length)
        count = _lookup_or_zero(level["grams"], suffixes, level["counts"])
        total, num_symbols, backoff_count = _lookup_or_zero(
            level["contexts"], suffixes >> _BITS_PER_BYTE, level["statistics"]
        )
        escape = num_symbols - excluded_symbols
        coded = escaping & (escape > 0)
        bits[coded] += np.log2(
            (total - excluded_count + escape)[coded]
            / np.where(count > 0, count, escape)[coded]
        )
        escaping &= count == 0
        excluded_symbols = num_symbols
        excluded_count = backoff_count
    bits[escaping] += np.log2(256 - excluded_symbols[escaping])
    return bits


def _lookup_or_zero(
    keys: np.ndarray, query_keys: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Look up ``query_keys`` in the sorted ``keys`` and return their ``values``, or zero for missing keys."""
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return values[..., indices] * (keys[indices] == query_keys)
