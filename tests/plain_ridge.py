"""Reference implementation of ridge regression used to verify fitted weights and predictions."""

from collections import Counter

import numpy as np

from tallyhouse.sources.orders import NUMERIC_FEATURES, TEXT_FEATURES


class ReferenceRidge:
    """Ridge regression on sparse (index, value) features; ``terms`` maps each index to (feature, level)."""

    def __init__(
        self, training: list[dict], numeric=NUMERIC_FEATURES, text=TEXT_FEATURES
    ):
        self.training = training
        self.numeric = numeric
        self.text = text
        self.target = np.array([row["amount"] for row in training])
        non_null = {
            name: [row[name] for row in training if row[name] is not None]
            for name in (*numeric, *text)
        }
        self.fills = {name: np.median(non_null[name]) for name in numeric}
        self.fills |= {
            name: min((-n, level) for level, n in Counter(non_null[name]).items())[1]
            for name in text
        }
        self.terms = [(name, None) for name in ("intercept", *numeric)]
        self.terms += [
            (name, level) for name in text for level in sorted(set(non_null[name]))
        ]

    def _filled(self, rows, name):
        return [self.fills[name] if row[name] is None else row[name] for row in rows]

    def design(self, rows) -> tuple[np.ndarray, np.ndarray]:
        term_index = {term: i for i, term in enumerate(self.terms)}
        indices = [np.zeros(len(rows), int)]
        values = [np.ones(len(rows))]
        for name in self.numeric:
            train_values = np.array(self._filled(self.training, name), float)
            indices.append(np.full(len(rows), term_index[name, None]))
            values.append(
                (np.array(self._filled(rows, name), float) - train_values.mean())
                / (train_values.std() or 1)
            )
        for name in self.text:
            indices.append(
                np.array(
                    [
                        term_index.get((name, level), 0)
                        for level in self._filled(rows, name)
                    ]
                )
            )
            values.append(indices[-1] > 0)
        return np.column_stack(indices), np.column_stack(values)

    def solve(self, alpha: float = 1.0) -> np.ndarray:
        indices, values = self.design(self.training)
        matrix = np.diag([0.0] + [alpha] * (len(self.terms) - 1))
        np.add.at(
            matrix,
            (indices[:, :, None], indices[:, None, :]),
            values[:, :, None] * values[:, None, :],
        )
        return np.linalg.solve(matrix, self.correlate(self.target))

    def correlate(self, row_values: np.ndarray) -> np.ndarray:
        indices, values = self.design(self.training)
        return np.bincount(indices.ravel(), (values * row_values[:, None]).ravel())

    def predict(self, rows, weights: np.ndarray) -> np.ndarray:
        indices, values = self.design(rows)
        return (weights[indices] * values).sum(axis=1)
