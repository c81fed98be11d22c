"""Textbook statistical tests, with tail probabilities computed by numerically integrating the densities."""

import math

import numpy as np

# Nodes and weights for double-exponential quadrature from 0 to infinity.
_STEPS = np.arange(-4, 4, 1 / 64)
_NODES = np.exp(math.pi / 2 * np.sinh(_STEPS))
_WEIGHTS = _NODES * math.pi / 2 * np.cosh(_STEPS) / 64


def _flush_to_zero(probability: float) -> float:
    return 0.0 if probability < 1e-300 else float(probability)


def t_tail(t: float, dof: float) -> float:
    log_norm = (
        math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2) - math.log(dof * math.pi) / 2
    )
    return _flush_to_zero(
        2
        * _WEIGHTS
        @ np.exp(log_norm - (dof + 1) / 2 * np.log1p((abs(t) + _NODES) ** 2 / dof))
    )


def chi_square_tail(statistic: float, dof: int) -> float:
    scale = math.sqrt(dof)
    x = statistic / 2 + _NODES * scale
    return _flush_to_zero(
        scale * _WEIGHTS @ np.exp((dof / 2 - 1) * np.log(x) - x - math.lgamma(dof / 2))
    )


def summary(values) -> tuple[int, float, float]:
    return len(values), float(np.mean(values)), float(np.var(values, ddof=1))


def welch_t_test(summary_a: tuple, summary_b: tuple) -> tuple:
    """Return (n_a, n_b, mean_a, mean_b, t, dof, p-value, is significant) for two ``summary`` results."""
    (n_a, mean_a, var_a), (n_b, mean_b, var_b) = summary_a, summary_b
    if not var_a and not var_b:
        return n_a, n_b, mean_a, mean_b, None, None, None, False
    t = (mean_a - mean_b) / math.sqrt(var_a / n_a + var_b / n_b)
    dof = (var_a / n_a + var_b / n_b) ** 2 / (
        (var_a / n_a) ** 2 / (n_a - 1) + (var_b / n_b) ** 2 / (n_b - 1)
    )
    p_value = t_tail(t, dof)
    return n_a, n_b, mean_a, mean_b, t, dof, p_value, p_value < 0.05


def contingency_table(
    rows: list[dict], field_a: str, field_b: str
) -> tuple[list, list, np.ndarray]:
    pairs = [
        (row[field_a], row[field_b])
        for row in rows
        if row[field_a] is not None and row[field_b] is not None
    ]
    row_index, column_index = (
        {level: i for i, level in enumerate(set(levels))} for levels in zip(*pairs)
    )
    table = np.zeros((len(row_index), len(column_index)))
    for level_a, level_b in pairs:
        table[row_index[level_a], column_index[level_b]] += 1
    return list(row_index), list(column_index), table


def chi_square(table: np.ndarray) -> tuple[float, int, float, float]:
    """Return the chi-square statistic, degrees of freedom, p-value and minimum expected count."""
    expected = np.outer(table.sum(axis=1), table.sum(axis=0)) / table.sum()
    dof = (table.shape[0] - 1) * (table.shape[1] - 1)
    deviations = np.maximum(abs(table - expected) - (0.5 if dof == 1 else 0), 0)
    statistic = float((deviations**2 / expected).sum())
    return statistic, dof, chi_square_tail(statistic, dof), float(expected.min())
