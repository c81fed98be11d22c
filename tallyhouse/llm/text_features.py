"""Language-agnostic text features and a logistic regression model trained on them."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import map_texts
from tallyhouse.llm.hashing import window_hashes, word_hashes
from tallyhouse.llm.texts import split_words

# Each character class yields one feature: the fraction of the text made up of its characters.
_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,;:",
    "exclamations": "!?",
    "symbols": "#$%&*+/<=>@[\\]^_`{|}~",
}
FEATURES = (
    "log_words",
    "log_lines",
    "word_length",
    "short_words",
    "repeated_words",
    "repeated_triples",
    "repeated_lines",
    *_CHARACTER_CLASSES,
)

_KNOT_QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)
_PENALTY = 1.0
_MAX_NEWTON_STEPS = 50


def text_features(text: Column) -> Column:
    """Return a struct of ``FEATURES`` computed over each full text. Null texts are treated as empty."""
    result_type = f"struct<{', '.join(f'{name}: double' for name in FEATURES)}>"
    return map_texts(lambda chunks: map(_compute_features, chunks), result_type, text)


@dataclass(frozen=True)
class AdditiveModel:
    """An additive log-odds model with one piecewise linear function per feature, constant outside the training range.

    Each ramp ``(feature, low, high)`` is a basis function that rises from 0 to 1 between two quantiles of its feature.
    """

    intercept: float
    ramps: list[tuple[str, float, float]]
    weights: list[float]

    @classmethod
    def fit(cls, sample: pa.Table) -> "AdditiveModel":
        """Fit an L2-regularized logistic regression of a 0/1 ``label`` on ``FEATURES``.

        An empty sample gives a model whose log odds are always 0.
        """
        if not len(sample):
            return cls(0.0, [], [])
        features = {name: sample[name].to_numpy() for name in FEATURES}
        knots = {
            name: np.unique(np.quantile(values, [0, *_KNOT_QUANTILES, 1])).tolist()
            for name, values in features.items()
        }
        ramps = [
            (name, low, high)
            for name, points in knots.items()
            for low, high in zip(points, points[1:])
        ]
        basis_columns = [
            np.clip((features[name] - low) / (high - low), 0, 1)
            for name, low, high in ramps
        ]
        design_matrix = np.column_stack([np.ones(len(sample)), *basis_columns])
        labels = sample["label"].to_numpy()
        weights = np.zeros(design_matrix.shape[1])
        for _ in range(_MAX_NEWTON_STEPS):
            probs = 1 / (1 + np.exp(-design_matrix @ weights))
            hessian = design_matrix.T * (
                probs * (1 - probs)
            ) @ design_matrix + _PENALTY * np.eye(len(weights))
            step = np.linalg.solve(
                hessian, design_matrix.T @ (labels - probs) - _PENALTY * weights
            )
            weights += step
            if np.abs(step).max() < 1e-8:
                break
        return cls(float(weights[0]), ramps, weights[1:].tolist())

    def log_odds(self) -> Column:
        """Return the log odds of label 1, computed from the columns named in ``FEATURES``."""
        terms = [
            F.least(
                F.greatest((F.col(name) - low) / (high - low), F.lit(0.0)), F.lit(1.0)
            )
            * weight
            for (name, low, high), weight in zip(self.ramps, self.weights)
        ]
        return F.aggregate(
            F.array(F.lit(0.0), *terms),
            F.lit(self.intercept),
            lambda acc, term: acc + term,
        )


def _compute_features(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    word_text_indices = np.repeat(np.arange(len(texts)), words.counts)
    text_offsets = words.starts[words.firsts]
    n_words = np.maximum(words.counts, 1)
    n_bytes = np.maximum(np.diff(text_offsets), 1)

    def compute_duplicate_ratio(
        hashes: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        keys = np.sort(text_indices << 44 | (hashes >> np.uint64(20)).astype(np.int64))
        return (
            np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 44, minlength=len(texts))
            / n_words
        )

    def compute_character_ratio(characters: str) -> np.ndarray:
        mask = words.data.translate(
            bytes(chr(byte) in characters for byte in range(256))
        )
        return (
            np.diff(
                np.searchsorted(np.flatnonzero(np.frombuffer(mask, bool)), text_offsets)
            )
            / n_bytes
        )

    hashes = word_hashes(words, 0)
    trigram_starts = words.windows(3)
    lines_per_text = [
        text.splitlines()
        for text in texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    ]
    features = {
        "log_words": np.log1p(words.counts),
        "log_lines": np.log1p([len(lines) for lines in lines_per_text]),
        "word_length": n_bytes / n_words - 1,
        "short_words": np.bincount(
            word_text_indices[np.diff(words.starts) <= 4], minlength=len(texts)
        )
        / n_words,
        "repeated_words": compute_duplicate_ratio(hashes, word_text_indices),
        "repeated_triples": compute_duplicate_ratio(
            window_hashes(hashes, trigram_starts, 3, 0),
            word_text_indices[trigram_starts],
        ),
        "repeated_lines": np.array(
            [
                (len(lines) - len(set(lines))) / max(len(lines), 1)
                for lines in lines_per_text
            ]
        ),
        **{
            name: compute_character_ratio(characters)
            for name, characters in _CHARACTER_CLASSES.items()
        },
    }
    return pa.StructArray.from_arrays([features[name] for name in FEATURES], FEATURES)
