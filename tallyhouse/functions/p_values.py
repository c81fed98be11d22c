"""Tail probabilities of Student's t and chi-square distributions.

Spark SQL has no incomplete beta or gamma function, but Spark ships Apache Commons Math, whose static
methods can be called through reflection. They are applied to aggregated rows only.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SIGNIFICANCE_LEVEL = 0.05
MIN_P_VALUE = 1e-300

# Above this, dof / (dof + t^2) is so close to 1 that t loses precision; the normal approximation is accurate to 1e-7.
_NORMAL_APPROX_DOF = 1e7


def chi_square_p_value(statistic: Column, dof: Column) -> Column:
    """Return the upper-tail p-value of a chi-square ``statistic``; null if either input is null."""
    return _call_special_function("Gamma", "regularizedGammaQ", dof / 2, statistic / 2)


def student_t_p_value(statistic: Column, dof: Column) -> Column:
    """Return the two-sided p-value of a t ``statistic``; null if either input is null."""
    t_squared = statistic * statistic
    exact = _call_special_function(
        "Beta", "regularizedBeta", dof / (dof + t_squared), dof / 2, F.lit(0.5)
    )
    # Hill's normalizing transformation (Algorithm 395, 1970).
    normal_approx = chi_square_p_value((dof - 0.5) * F.log1p(t_squared / dof), F.lit(1))
    return F.when(dof > _NORMAL_APPROX_DOF, normal_approx).otherwise(exact)


def is_significant(p_value: Column) -> Column:
    """Return whether ``p_value`` is below the significance level; false for null."""
    return F.coalesce(p_value < SIGNIFICANCE_LEVEL, F.lit(False))


def _call_special_function(class_name: str, method: str, *args: Column) -> Column:
    double_args = [arg.cast("double") for arg in args]
    raw_result = F.reflect(
        F.lit(f"org.apache.commons.math3.special.{class_name}"),
        F.lit(method),
        *double_args,
    )
    probability = F.when(sum(double_args).isNotNull(), raw_result.cast("double"))
    return F.when(probability < MIN_P_VALUE, 0.0).otherwise(probability)
