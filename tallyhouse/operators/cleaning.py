"""Column selection, row filtering and type coercion. None of these operations triggers a shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import DataError
from tallyhouse.frames import with_columns_once
from tallyhouse.functions.numbers import finite_or_null, to_number


def select_required(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` in order, or raise a ``DataError`` listing every missing column."""
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise DataError(f"required columns are missing: {', '.join(missing)}")
    return df.select(*columns)


def select_by_alias(
    df: DataFrame, aliases: Mapping[str, str], passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Select ``passthrough_cols``, then each column in ``aliases`` under its alias. ``df`` may use either name."""
    source_cols = [
        alias if alias in df.columns else name for name, alias in aliases.items()
    ]
    return select_required(df, [*passthrough_cols, *source_cols]).toDF(
        *passthrough_cols, *aliases.values()
    )


def coerce_numbers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast ``columns`` to double. Non-numeric strings, NaN and infinities become null."""
    dtypes = dict(df.dtypes)
    parse_exprs = {
        name: to_number(F.col(name)) for name in columns if dtypes[name] == "string"
    }
    cast_exprs = {
        name: finite_or_null(F.col(name).cast("double"))
        for name in columns
        if name not in parse_exprs
    }
    converted = df.withColumns(cast_exprs) if cast_exprs else df
    return with_columns_once(converted, parse_exprs) if parse_exprs else converted


def at_least(df: DataFrame, value: str, threshold: float) -> DataFrame:
    """Keep rows where column ``value`` is greater than or equal to ``threshold``."""
    return df.filter(F.col(value) >= threshold)


def above(df: DataFrame, value: str, threshold: float) -> DataFrame:
    """Keep rows where column ``value`` is strictly greater than ``threshold``."""
    return df.filter(F.col(value) > threshold)


def drop_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this allows predicate pushdown."""
    for name in columns:
        df = df.filter(F.isnotnull(name))
    return df


def cohort(df: DataFrame, key: str, members: Sequence, value: str) -> DataFrame:
    """Keep rows where ``key`` exactly matches one of ``members`` and ``value`` is not null."""
    return drop_nulls(df.filter(F.col(key).isin(*members)), [value])
