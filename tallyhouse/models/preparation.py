"""Imputation, standardization and one-hot encoding, fitted on training data and applicable to any dataset.

Spark ML's stages don't meet the requirements here: its imputer approximates the median and rejects strings,
its scaler uses the sample standard deviation, and its indexer collects all values in one process. Instead,
statistics are computed with aggregations, and the vocabulary is kept as a lookup table and joined.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.errors import DataError
from tallyhouse.frames import checkpoint_with_metrics, create_local_dataframe
from tallyhouse.joins import Lookup, size_in_bytes
from tallyhouse.operators.quantiles import exact_quantiles
from tallyhouse.operators.ranking import with_row_number
from tallyhouse.session import run_concurrently
from tallyhouse.sinks.folders import safe_overwrite_writer
from tallyhouse.sinks.parquet import write_parquet


def fill_nulls(
    df: DataFrame, fill_values: Mapping[str, float | str | None]
) -> DataFrame:
    """Replace nulls with each column's fill value. A fill value of None preserves the nulls."""
    return df.withColumns(
        {name: F.coalesce(name, F.lit(value)) for name, value in fill_values.items()}
    )


def fit_medians(train_df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the exact median of each column, or None if it has no non-null values."""
    return {
        name: median
        for name, (median,) in exact_quantiles(train_df, columns, [0.5]).items()
    }


def fit_modes(train_df: DataFrame, columns: Sequence[str]) -> dict[str, str | None]:
    """Return each string column's non-null mode, or None if there is none. Ties resolve to the smallest value."""
    mode_exprs = (_mode_of(i).alias(name) for i, name in enumerate(columns))
    return _count_levels(train_df, columns).agg(*mode_exprs).first().asDict()


def _count_levels(train_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    levels_df = train_df.select(
        F.posexplode(F.array(*columns)).alias("feature_no", "level")
    )
    return levels_df.groupBy("feature_no", "level").agg(F.count("*").alias("support"))


def _mode_of(feature_index: int) -> Column:
    condition = f"feature_no = {feature_index} AND level IS NOT NULL"
    return F.expr(f"min(if({condition}, struct(-support, level), NULL)).level")


class FeatureScale(NamedTuple):
    """Imputation and scaling statistics for a numeric feature. All fields are None if it had no training values."""

    median: float | None
    mean: float | None
    deviation: float | None

    def apply(self, column: str) -> Column:
        """Impute and standardize ``column``. A constant feature is only centred."""
        imputed = F.coalesce(F.col(column).cast("double"), F.lit(self.median))
        return (imputed - F.lit(self.mean)) / (self.deviation or 1.0)


def fit_scales(train_df: DataFrame, columns: Sequence[str]) -> dict[str, FeatureScale]:
    """Compute each column's median, plus its mean and population standard deviation after median imputation."""
    agg_exprs = [
        F.struct(
            F.count(name), F.avg(name), F.var_pop(name), F.min(name) == F.max(name)
        )
        for name in columns
    ]
    medians, (row_count, *column_stats) = run_concurrently(
        train_df.sparkSession,
        lambda: fit_medians(train_df, columns),
        train_df.agg(F.count("*"), *agg_exprs).first,
    )

    def build_scale(
        median: float | None,
        count: int,
        mean: float,
        variance: float,
        is_constant: bool,
    ) -> FeatureScale:
        if not count:
            return FeatureScale(None, None, None)
        if is_constant:
            return FeatureScale(median, median, 0.0)
        # The imputed column is a mixture of the observed values and a point mass at the median.
        observed_ratio = count / row_count
        delta = median - mean
        imputed_variance = (
            observed_ratio * variance + observed_ratio * (1 - observed_ratio) * delta**2
        )
        return FeatureScale(
            median, mean + (1 - observed_ratio) * delta, imputed_variance**0.5
        )

    return {
        name: build_scale(medians[name], *stats)
        for name, stats in zip(columns, column_stats, strict=True)
    }


@dataclass(frozen=True)
class Vocabulary:
    """Maps each categorical level seen in training to its slot (index) in a shared one-hot vector.

    ``levels`` has the columns ``feature``, ``level``, ``slot`` and ``support``, the level's training row count
    after imputation. Slots are assigned in feature order, then by the level's code point order.
    """

    fills: dict[str, str | None]
    sizes: dict[str, int]
    levels: DataFrame
    size_bytes: int

    @property
    def width(self) -> int:
        return sum(self.sizes.values())

    def look_up(self, df: DataFrame, column: str = "slot") -> DataFrame:
        """Add ``<feature>_<column>`` by joining on each feature's imputed value. Unseen levels yield null."""
        for feature, fill_value in self.fills.items():
            levels_df = self.levels.filter(F.col("feature") == feature).select(
                "level", column
            )
            lookup = Lookup(
                levels_df.toDF("_level", f"{feature}_{column}"), self.size_bytes
            )
            imputed_df = df.withColumn("_level", F.coalesce(feature, F.lit(fill_value)))
            df = lookup.join_onto(imputed_df, ["_level"], "left").drop("_level")
        return df


def fit_vocabulary(
    train_df: DataFrame, columns: Sequence[str], fill_value: str | None = None
) -> Vocabulary:
    """Fit a vocabulary on categorical ``columns``, imputing nulls with ``fill_value`` (default: the column's mode)."""
    counts_df = _count_levels(
        fill_nulls(train_df, dict.fromkeys(columns, fill_value)), columns
    )
    metric_exprs = {"bytes": size_in_bytes(counts_df)}
    for i in range(len(columns)):
        metric_exprs[f"mode{i}"] = _mode_of(i)
        metric_exprs[f"size{i}"] = F.expr(f"count(if(feature_no = {i}, level, NULL))")
        metric_exprs[f"nulls{i}"] = F.expr(
            f"sum(if(feature_no = {i} AND level IS NULL, support, 0))"
        )
    counts_df, metrics = checkpoint_with_metrics(counts_df, **metric_exprs)
    modes, sizes, null_counts = (
        [metrics[f"{stat}{n}"] for n in range(len(columns))]
        for stat in ("mode", "size", "nulls")
    )

    def get_for_feature(values: Sequence) -> Column:
        return F.get(F.lit(list(values)), "feature_no")

    imputed_count = F.when(
        F.col("level") == get_for_feature(modes), get_for_feature(null_counts)
    ).otherwise(0)
    indexed_df = with_row_number(
        counts_df.filter(F.isnotnull("level")).orderBy("feature_no", "level"),
        "slot",
        start=0,
    )
    levels_df = indexed_df.select(
        get_for_feature(columns).alias("feature"),
        "level",
        F.col("slot").cast("int").alias("slot"),
        (F.col("support") + imputed_count).alias("support"),
    )
    fill_values = (
        dict(zip(columns, modes, strict=True))
        if fill_value is None
        else dict.fromkeys(columns, fill_value)
    )
    return Vocabulary(
        fill_values, dict(zip(columns, sizes, strict=True)), levels_df, metrics["bytes"]
    )


@dataclass(frozen=True)
class Preprocessor:
    """A model's fitted preprocessing state: numeric scaling statistics and the categorical vocabulary."""

    scales: dict[str, FeatureScale]
    vocabulary: Vocabulary

    @property
    def inputs(self) -> list[str]:
        return [*self.scales, *self.vocabulary.fills]

    @property
    def width(self) -> int:
        return len(self.scales) + self.vocabulary.width

    def with_features(self, df: DataFrame) -> DataFrame:
        """Add a ``features`` array of the standardized numeric features followed by the one-hot indicators."""
        slot_cols = [f"{feature}_slot" for feature in self.vocabulary.fills]
        scaled = F.array(*(scale.apply(name) for name, scale in self.scales.items()))
        indicators = F.transform(
            F.array_repeat(F.lit(0.0), self.vocabulary.width),
            lambda zero, slot: F.when(slot.isin(*map(F.col, slot_cols)), 1.0).otherwise(
                zero
            ),
        )
        return (
            self.vocabulary.look_up(df)
            .withColumn("features", F.concat(scaled, indicators))
            .drop(*slot_cols)
        )


def fit_preprocessor(
    train_df: DataFrame,
    numeric: Sequence[str],
    text: Sequence[str],
    text_fill_value: str | None = None,
) -> Preprocessor:
    """Fit scaling on ``numeric`` and a vocabulary on ``text``. Raise ``DataError`` if a feature cannot be imputed."""
    scales, vocabulary = run_concurrently(
        train_df.sparkSession,
        lambda: fit_scales(train_df, numeric),
        lambda: fit_vocabulary(train_df, text, text_fill_value),
    )
    fill_values = {
        name: scale.median for name, scale in scales.items()
    } | vocabulary.fills
    all_null_cols = [name for name, value in fill_values.items() if value is None]
    if all_null_cols:
        raise DataError(
            f"these features have no value in any training row: {', '.join(all_null_cols)}"
        )
    return Preprocessor(scales, vocabulary)


def save_model_folder(path: str, preprocessor: Preprocessor, parameters: dict) -> None:
    """Save the preprocessor and the model's scalar ``parameters``, overwriting any existing model at ``path``."""
    vocabulary = preprocessor.vocabulary
    spark = vocabulary.levels.sparkSession
    settings = {
        "scales": preprocessor.scales,
        "fills": vocabulary.fills,
        "sizes": vocabulary.sizes,
        "levels_bytes": vocabulary.size_bytes,
        "levels_schema": vocabulary.levels.schema.jsonValue(),
        "parameters": parameters,
    }
    settings_df = create_local_dataframe(
        spark, [(json.dumps(settings, ensure_ascii=False),)], "value string"
    )
    run_concurrently(
        spark,
        lambda: write_parquet(vocabulary.levels, f"{path}/levels"),
        lambda: safe_overwrite_writer(settings_df, f"{path}/settings").text(
            f"{path}/settings"
        ),
    )


def load_model_folder(spark: SparkSession, path: str) -> tuple[Preprocessor, dict]:
    """Load the preprocessor and model parameters written by ``save_model_folder``."""
    settings = json.loads(spark.read.text(f"{path}/settings").first().value)
    levels_df = spark.read.schema(
        StructType.fromJson(settings["levels_schema"])
    ).parquet(f"{path}/levels")
    vocabulary = Vocabulary(
        settings["fills"], settings["sizes"], levels_df, settings["levels_bytes"]
    )
    scales = {name: FeatureScale(*stats) for name, stats in settings["scales"].items()}
    return Preprocessor(scales, vocabulary), settings["parameters"]
