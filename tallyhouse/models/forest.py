"""An ensemble of extremely randomized regression trees (Geurts, Ernst and Wehenkel, 2006), trained with aggregations.

All trees are trained together, one level per pass. Each node samples one random threshold per feature, each block of
rows yields partial sums per node, and an aggregation over these sums selects the best split. Rows are not sampled, and
the nodes are stored in a DataFrame, so neither the data nor the model has to fit on a single machine.

Nodes use binary heap indexing: the children of node n are 2n and 2n + 1.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import chain, starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import ParameterError
from tallyhouse.frames import (
    cached,
    checkpoint_with_metrics,
    union_by_name,
    materialize_as_parquet,
)
from tallyhouse.joins import Lookup
from tallyhouse.models.preparation import (
    Preprocessor,
    fit_preprocessor,
    load_model_folder,
    save_model_folder,
)
from tallyhouse.models.tree_blocks import (
    FeatureLayout,
    sum_leaf_values,
    predict_leaves,
    node_sums,
    pack_examples,
    pack_rows,
    pack_trees,
)
from tallyhouse.operators.sampling import DEFAULT_SEED
from tallyhouse.session import run_concurrently
from tallyhouse.sinks.parquet import write_parquet

_NODES = "depth int, node bigint, value double, feature int, threshold float"


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters: number of trees, maximum depth, minimum leaf size and random seed."""

    trees: int = 50
    max_depth: int = 18
    min_leaf: int = 2
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        if min(self.trees, self.max_depth, self.min_leaf) < 1 or self.seed < 0:
            raise ParameterError(
                f"sizes must be positive and the seed not negative, got {self}"
            )
        if self.trees << (self.max_depth + 1) >= 2**63:
            raise ParameterError(
                f"the nodes of {self.trees} trees of depth {self.max_depth} cannot be numbered"
            )

    def roots(self, spark: SparkSession) -> DataFrame:
        """Return one row per tree, with its root ID in the ``node`` column."""
        return spark.range(self.trees, 2 * self.trees, numPartitions=1).toDF("node")


@dataclass(frozen=True)
class ForestModel:
    """A fitted forest. ``nodes`` holds each node's mean target ``value`` and, for internal nodes, its split."""

    preparation: Preprocessor
    settings: ForestSettings
    target_range: tuple[float, float]
    level_sizes: list[int]
    nodes: DataFrame

    def predict(self, df: DataFrame, name: str = "prediction") -> DataFrame:
        """Add the mean prediction of the trees as column ``name``. Each distinct feature vector is scored once."""
        layout = _get_feature_layout(self.preparation)
        features_df = layout.added_to(self.preparation.with_features(df)).drop(
            "features"
        )
        # Clamp to the training target range, since floating-point rounding can push the mean outside it.
        target_min, target_max = map(F.lit, self.target_range)
        prediction = F.least(
            F.greatest(F.col("total") / self.settings.trees, target_min), target_max
        ).alias(name)
        totals_df = sum_leaf_values(
            pack_rows(features_df.select(*layout.names).distinct()),
            self._groves(),
            layout,
        )
        return (
            Lookup.of(totals_df.select(*layout.names, prediction))
            .join_onto(features_df, layout.names)
            .drop(*layout.names)
        )

    def leaves_of(self, features_df: DataFrame) -> DataFrame:
        """Return the predicted ``leaf`` and its ``value`` for each distinct ``features`` vector and tree."""
        layout = _get_feature_layout(self.preparation)
        distinct_df = layout.added_to(features_df.select("features").distinct())
        leaves_df = predict_leaves(
            pack_rows(distinct_df.select(*layout.names).distinct()),
            self._groves(),
            layout,
        )
        return distinct_df.join(leaves_df, layout.names).select(
            "features", "leaf", "value"
        )

    def _groves(self) -> DataFrame:
        return pack_trees(self.nodes, sum(self.level_sizes), self.settings.trees)

    def save(self, path: str) -> None:
        """Save the trees and preprocessor to ``path``, overwriting any existing model."""
        parameters = {
            "settings": asdict(self.settings),
            "target_range": self.target_range,
            "sizes": self.level_sizes,
        }
        run_concurrently(
            self.nodes.sparkSession,
            lambda: write_parquet(self.nodes, f"{path}/nodes"),
            lambda: save_model_folder(path, self.preparation, parameters),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ForestModel":
        """Load a saved model from its self-contained directory."""
        preprocessor, params = load_model_folder(spark, path)
        nodes_df = spark.read.schema(_NODES).parquet(f"{path}/nodes")
        return cls(
            preprocessor,
            ForestSettings(**params["settings"]),
            (*params["target_range"],),
            params["sizes"],
            nodes_df,
        )


def fit_forest(
    training: DataFrame,
    target: str,
    numeric: Sequence[str],
    text: Sequence[str],
    text_fill: str | None = None,
    settings: ForestSettings = ForestSettings(),
) -> ForestModel:
    """Fit the preprocessor and trees on all rows with a non-null ``target``.

    The model is deterministic for a given dataset and seed, regardless of partitioning or task retries.
    """
    training = training.filter(F.isnotnull(target))
    preprocessor = fit_preprocessor(training, numeric, text, text_fill)
    layout = _get_feature_layout(preprocessor)
    examples_df = layout.added_to(preprocessor.with_features(training))
    weighted_df = examples_df.groupBy(
        F.col(target).cast("double").alias("y"), *layout.names
    ).agg(F.count("*").alias("n"))
    bound_exprs = [
        f"{agg}({column}) AS {column}_{agg}"
        for column in ["y", *layout.numbers]
        for agg in ("min", "max")
    ]
    with cached(weighted_df):
        blocks = pack_examples(weighted_df, layout)
        bounds = weighted_df.selectExpr(*bound_exprs).first()
    frontier_df = settings.roots(training.sparkSession).withColumns(
        {name: F.lit(bound) for name, bound in bounds.asDict().items()}
    )
    level_dfs = []
    level_sizes = []
    frontier_size = settings.trees
    for depth in range(settings.max_depth + 1):
        thresholds_df = _sample_thresholds(frontier_df, layout.numbers, settings.seed)
        nodes_df = union_by_name(
            [_as_leaf_nodes(thresholds_df, depth), *level_dfs]
        ).drop("value")
        partial_sums_df = node_sums(
            blocks,
            pack_trees(nodes_df, sum(level_sizes) + frontier_size, settings.trees),
            layout,
            depth,
        )
        splits_df = _find_best_splits(partial_sums_df, thresholds_df, layout, settings)
        if depth == settings.max_depth:
            splits_df = splits_df.withColumn("feature", F.lit(None).cast("int"))
        level_df, metrics = checkpoint_with_metrics(
            splits_df, nodes=F.count("*"), open=F.count("feature")
        )
        level_dfs.append(
            level_df.selectExpr(
                f"{depth} AS depth", "node", "value", "feature", "threshold"
            )
        )
        level_sizes.append(metrics["nodes"])
        if not metrics["open"]:
            break
        frontier_df = _build_child_nodes(
            level_df.filter("feature IS NOT NULL"), layout.numbers
        )
        frontier_size = 2 * metrics["open"]
    return ForestModel(
        preprocessor,
        settings,
        (bounds.y_min, bounds.y_max),
        level_sizes,
        materialize_as_parquet(union_by_name(level_dfs)),
    )


def _get_feature_layout(preparation: Preprocessor) -> FeatureLayout:
    return FeatureLayout(
        len(preparation.scales), tuple(preparation.vocabulary.sizes.values())
    )


def _as_leaf_nodes(nodes: DataFrame, depth: int) -> DataFrame:
    return nodes.selectExpr(
        "*", f"{depth} AS depth", "int(NULL) AS feature", "float(NULL) AS threshold"
    )


def _sample_thresholds(
    frontier_df: DataFrame, numbers: Sequence[str], seed: int
) -> DataFrame:
    """Sample a threshold for each node and numeric feature from the range inherited from the node's parent."""

    def threshold_expr(feature_index: int, column: str) -> str:
        uniform = f"shiftrightunsigned(xxhash64(node, {seed}L, {feature_index}), 11) * {2.0**-53}D"
        return f"float({column}_min + {uniform} * ({column}_max - {column}_min)) AS {column}_cut"

    return frontier_df.selectExpr("node", *starmap(threshold_expr, enumerate(numbers)))


def _find_best_splits(
    partial_sums_df: DataFrame,
    thresholds_df: DataFrame,
    inputs: FeatureLayout,
    settings: ForestSettings,
) -> DataFrame:
    """Return the ``value``, observed numeric feature ranges and best split of each non-empty node.

    Numeric features use the node's thresholds in ``thresholds_df``; indicator features use 0.5. If no split leaves
    enough rows on both sides, all rows go to the left child, which resamples thresholds from the observed ranges.
    """

    def candidate_split_expr(
        feature_index: int | str, threshold: str, left_count: str, left_sum: str
    ) -> str:
        # Gain is the square root of the squared error reduction, cast to float so summation order does not break ties.
        gain = f"float(abs({left_sum} - {left_count} * value) * sqrt(n / {left_count} / (n - {left_count})))"
        split = f"struct({gain} AS gain, {feature_index} AS feature, {threshold} AS threshold)"
        return f"if(least({left_count}, n - {left_count}) >= {settings.min_leaf}, {split}, NULL)"

    numeric_cols = inputs.numbers
    range_aggs = {
        f"{column}_{agg}": agg for column in numeric_cols for agg in ("min", "max")
    }
    aggregations = {
        "n": "sum",
        "y_sum": "sum",
        "y_min": "min",
        "y_max": "max",
        **range_aggs,
    }
    for column in numeric_cols:
        aggregations |= {
            f"{column}_cut": "max",
            f"{column}_n": "sum",
            f"{column}_sum": "sum",
        }
    # Each partial sum contributes to its node's totals (null indicator) and to every indicator set in its rows.
    indicators = F.explode(F.array(F.lit(None), *inputs.texts).cast("array<int>"))
    exploded_df = (
        union_by_name([partial_sums_df, thresholds_df])
        .repartition("node")
        .withColumn("indicator", indicators)
    )
    totals_df = exploded_df.groupBy("node", "indicator").agg(
        *(
            F.expr(f"{agg}({column}) AS {column}")
            for column, agg in aggregations.items()
        )
    )
    indicator_stats = F.expr(
        "collect_list(nvl2(indicator, struct(indicator, n, y_sum), NULL)) OVER (PARTITION BY node)"
    )
    node_stats = {
        "present": indicator_stats,
        "value": F.expr("y_sum / n"),
        "varies": F.expr("y_min < y_max"),
    }
    nodes_df = totals_df.withColumns(node_stats).filter("indicator IS NULL AND n > 0")

    can_resample = " OR ".join(
        ["false", *(f"{column}_min < {column}_max" for column in numeric_cols)]
    )
    fallback_split = f"if({can_resample}, struct(-1F AS gain, 0 AS feature, float('inf') AS threshold), NULL)"
    numeric_splits = (
        candidate_split_expr(
            feature_index, f"{column}_cut", f"{column}_n", f"{column}_sum"
        )
        for feature_index, column in enumerate(numeric_cols)
    )
    indicator_split = candidate_split_expr(
        "own.indicator", "0.5F", "(n - own.n)", "(y_sum - own.y_sum)"
    )
    best_split = f"greatest({', '.join([fallback_split, *numeric_splits])}, array_max(transform(present, own -> {indicator_split})))"
    best_splits_df = nodes_df.withColumn(
        "best",
        F.expr(f"if(varies AND n >= {2 * settings.min_leaf}, {best_split}, NULL)"),
    )
    return best_splits_df.selectExpr(
        "node", "value", "best.feature", "best.threshold", *range_aggs
    )


def _build_child_nodes(splits_df: DataFrame, numbers: Sequence[str]) -> DataFrame:
    """Return both children of each split node, with the parent's feature ranges narrowed at the split threshold."""

    def child_range_exprs(feature_index: int, column: str) -> list[str]:
        min_expr = f"if(feature = {feature_index} AND is_right, threshold, {column}_min) AS {column}_min"
        return [
            min_expr,
            f"least({column}_max, if(feature = {feature_index} AND NOT is_right, threshold, NULL)) AS {column}_max",
        ]

    children_df = splits_df.selectExpr("*", "explode(array(false, true)) AS is_right")
    range_exprs = chain.from_iterable(starmap(child_range_exprs, enumerate(numbers)))
    return children_df.selectExpr("2 * node + int(is_right) AS node", *range_exprs)
