"""Feature preprocessing, ridge regression and tree ensemble queries. All fitting uses training rows only."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import CheckError
from tallyhouse.frames import cached, checkpoint_with_metrics, repartition_if_needed
from tallyhouse.models import preparation
from tallyhouse.models.evaluation import predict_with_reloaded, score_by_group
from tallyhouse.models.ridge import RidgeModel
from tallyhouse.operators.cleaning import drop_nulls
from tallyhouse.operators.outliers import exact_fence
from tallyhouse.operators.sampling import DEFAULT_SEED, TEST_FRACTION, split_train_test
from tallyhouse.plans import district_sales
from tallyhouse.plans.sales_model import fit_amount_model, fit_on_split
from tallyhouse.queries.orders import read_inlier_orders
from tallyhouse.queries.sql_fragments import DISTRICTS_CTE, INLIERS_CTE, ORDERS_CTE
from tallyhouse.session import run_concurrently
from tallyhouse.sinks.json import write_json
from tallyhouse.sources.districts import AGE_BANDS, read_districts
from tallyhouse.sources.orders import (
    NUMERIC_COLUMNS,
    NUMERIC_FEATURES,
    TEXT_FEATURES,
    read_orders,
)
from tallyhouse.sources.tables import read_table
from tallyhouse.storage import new_scratch_path

_SLOT_NAMES = ("region_slot", "category_slot", "payment_slot", "gender_slot")

_TRAINING_CTE = (
    f"{ORDERS_CTE}, training AS (SELECT * FROM typed_orders WHERE amount IS NOT NULL)"
)
_IMPUTE_MEDIAN_TEMPLATE = (
    "coalesce({0}::DOUBLE, (SELECT median({0}::DOUBLE) FROM training))"
)
_IMPUTE_MODE_TEMPLATE = """coalesce({0}, (
    SELECT {0} FROM training WHERE {0} IS NOT NULL GROUP BY {0} ORDER BY count(*) DESC, {0} LIMIT 1))"""
_STANDARDIZE_TEMPLATE = f"""({_IMPUTE_MEDIAN_TEMPLATE} - (SELECT avg({_IMPUTE_MEDIAN_TEMPLATE}) FROM training))
    / (SELECT coalesce(nullif(stddev_pop({_IMPUTE_MEDIAN_TEMPLATE}), 0), 1) FROM training)"""
_MEDIAN_IMPUTED_EXPRS = ", ".join(
    f"{_IMPUTE_MEDIAN_TEMPLATE.format(name)} AS {name}" for name in NUMERIC_FEATURES
)
_MODE_IMPUTED_EXPRS = ", ".join(
    f"{_IMPUTE_MODE_TEMPLATE.format(name)} AS {name}" for name in TEXT_FEATURES
)


def _read_all_and_labelled_orders(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return all orders (amount neither read nor cast) and the labelled orders (non-null amount)."""
    return read_table(spark, data_dir, "sale_orders"), drop_nulls(
        read_orders(spark, data_dir), ["amount"]
    )


def fit_on_inliers(
    inliers: DataFrame, text: Sequence[str] = TEXT_FEATURES
) -> RidgeModel:
    """Fit the amount model on all ``inliers``, caching the features during training."""
    with cached(
        repartition_if_needed(inliers, "row_id").select(*NUMERIC_COLUMNS, *text)
    ) as training:
        return fit_amount_model(training, text)


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    fraction: float = TEST_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each labelled order to the training or test set and include the exact size of both sets."""
    split = split_train_test(
        read_orders(spark, data_dir), ["row_id"], "amount", fraction, seed
    )
    size_columns = (
        F.lit(getattr(split, name)).cast("bigint").alias(name)
        for name in ("train_rows", "test_rows")
    )
    return split.rows.select("row_id", "is_test", *size_columns)


IMPUTE_MEDIAN_SQL = (
    f"WITH {_TRAINING_CTE} SELECT row_id, {_MEDIAN_IMPUTED_EXPRS} FROM typed_orders"
)


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute null numeric features in all orders with the medians of the labelled orders."""
    orders, labelled = _read_all_and_labelled_orders(spark, data_dir)
    medians = preparation.fit_medians(labelled, NUMERIC_FEATURES)
    return preparation.fill_nulls(_features_as_doubles(orders), medians).drop(
        *TEXT_FEATURES
    )


IMPUTE_MODE_SQL = (
    f"WITH {_TRAINING_CTE} SELECT row_id, {_MODE_IMPUTED_EXPRS} FROM typed_orders"
)


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute null categorical features in all orders with the modes of the labelled orders."""
    orders, labelled = _read_all_and_labelled_orders(spark, data_dir)
    modes = preparation.fit_modes(labelled, TEXT_FEATURES)
    return preparation.fill_nulls(orders, modes).select("row_id", *TEXT_FEATURES)


IMPUTE_MEDIAN_MODE_SQL = f"WITH {_TRAINING_CTE} SELECT row_id, {_MEDIAN_IMPUTED_EXPRS}, {_MODE_IMPUTED_EXPRS} FROM typed_orders"


def impute_median_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute all seven order features, using the median for numeric features and the mode for categorical ones."""
    orders, labelled = _read_all_and_labelled_orders(spark, data_dir)
    medians, modes = run_concurrently(
        spark,
        lambda: preparation.fit_medians(labelled, NUMERIC_FEATURES),
        lambda: preparation.fit_modes(labelled, TEXT_FEATURES),
    )
    return preparation.fill_nulls(_features_as_doubles(orders), medians | modes)


def _features_as_doubles(orders: DataFrame) -> DataFrame:
    return orders.select(
        "row_id",
        *(F.col(name).cast("double") for name in NUMERIC_FEATURES),
        *TEXT_FEATURES,
    )


IMPUTE_CONSTANT_SQL = f"""WITH {DISTRICTS_CTE}
SELECT row_id, coalesce(district_type, '{district_sales.MISSING_TYPE}') AS district_type FROM districts"""


def impute_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's trimmed district type, filling nulls with a dedicated missing-value category."""
    district_types = read_districts(spark, data_dir).select("row_id", "district_type")
    return preparation.fill_nulls(
        district_types, {"district_type": district_sales.MISSING_TYPE}
    )


STANDARD_SCALE_SQL = f"""WITH {_TRAINING_CTE}
SELECT row_id, {", ".join(f"{_STANDARDIZE_TEMPLATE.format(name)} AS {name}_z" for name in NUMERIC_FEATURES)}
FROM typed_orders"""


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and standardize the numeric features of all orders using statistics from the labelled orders."""
    orders, labelled = _read_all_and_labelled_orders(spark, data_dir)
    scalers = preparation.fit_scales(labelled, NUMERIC_FEATURES)
    return orders.select(
        "row_id",
        *(scaler.apply(name).alias(f"{name}_z") for name, scaler in scalers.items()),
    )


_LEVELS_SQL = " UNION ".join(
    f"SELECT {index} AS feature, {name} AS level FROM training"
    for index, name in enumerate(TEXT_FEATURES)
)
_SLOT_EXPRS = ", ".join(
    f"(SELECT slot FROM slots WHERE feature = {index} AND level = {name}) AS {_SLOT_NAMES[index]}"
    for index, name in enumerate(TEXT_FEATURES)
)
ONE_HOT_ENCODE_SQL = f"""WITH {_TRAINING_CTE},
slots AS (
    SELECT *, row_number() OVER (ORDER BY feature, level)::INT - 1 AS slot FROM ({_LEVELS_SQL}) WHERE level IS NOT NULL
)
SELECT row_id, {_SLOT_EXPRS}, (SELECT count(*)::INT FROM slots) AS width
FROM (SELECT row_id, {_MODE_IMPUTED_EXPRS} FROM typed_orders)"""


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each order in sparse form: the active index per categorical feature and the vector size."""
    orders, labelled = _read_all_and_labelled_orders(spark, data_dir)
    vocabulary = preparation.fit_vocabulary(labelled, TEXT_FEATURES)
    indices = vocabulary.look_up(orders).select(
        "row_id", *(f"{name}_slot" for name in TEXT_FEATURES)
    )
    return indices.toDF("row_id", *_SLOT_NAMES).withColumn(
        "width", F.lit(vocabulary.width)
    )


ASSEMBLE_FEATURES_SQL = f"""WITH {DISTRICTS_CTE},
typed AS (SELECT * REPLACE (coalesce(district_type, '{district_sales.MISSING_TYPE}') AS district_type) FROM districts),
training AS (SELECT * FROM typed WHERE monthly_sales IS NOT NULL),
parts AS (
    SELECT *, [{", ".join(map(_STANDARDIZE_TEMPLATE.format, AGE_BANDS))}] AS numbers,
        (SELECT list(DISTINCT district_type ORDER BY district_type) FROM training) AS levels
    FROM typed
)
SELECT row_id, monthly_sales IS NOT NULL AS is_training,
    numbers || [(level = district_type)::DOUBLE FOR level IN levels] AS features
FROM parts"""


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each district row's tree model features: standardized age bands, then one-hot district type."""
    districts = read_districts(spark, data_dir).withColumn(
        "is_training", F.isnotnull(district_sales.TARGET)
    )
    features = district_sales.NUMERIC_FEATURES, district_sales.TEXT_FEATURES
    preprocessor = preparation.fit_preprocessor(
        districts.filter("is_training"), *features, district_sales.MISSING_TYPE
    )
    return preprocessor.with_features(districts).select(
        "row_id", "is_training", "features"
    )


def ridge_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge model of the amount on all inlier orders and return its coefficients."""
    return fit_on_inliers(read_inlier_orders(spark, data_dir)).weights().drop("support")


def ridge_sparse_iterative(
    spark: SparkSession, data_dir: str, report_path: str | None = None
) -> DataFrame:
    """Fit a ridge model that also one-hot encodes the product, and return its coefficients with their support.

    The iterations and final loss are written as JSON to ``report_path``, which defaults to a path in shared storage.
    """
    model = fit_on_inliers(
        read_inlier_orders(spark, data_dir), ("product_name", *TEXT_FEATURES)
    )
    write_json(
        model.fit_report(), report_path or new_scratch_path(spark, "ridge_fit_report")
    )
    return model.weights()


def predict_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge model with a 20% holdout and return actual and predicted amounts for all inlier orders."""
    inliers = repartition_if_needed(
        read_inlier_orders(spark, data_dir), "row_id"
    ).select("row_id", *NUMERIC_COLUMNS, *TEXT_FEATURES)
    with cached(inliers):
        split = split_train_test(inliers, ["row_id"], "amount")
        model = fit_on_split(split)
    return model.predict(split.rows).select("row_id", "is_test", "amount", "prediction")


REGRESSION_METRICS_SQL = f"""WITH {INLIERS_CTE},
scored AS (SELECT category, amount, amount - quantity::DOUBLE * unit_price AS error FROM kept WHERE error IS NOT NULL)
SELECT if(grouping(category) = 1, 'all', 'category') AS scope, category, count(*) AS n,
    CASE WHEN min(amount) < max(amount) THEN 1 - avg(error * error) / var_pop(amount) END AS r2,
    avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse
FROM scored GROUP BY ROLLUP (category)"""


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate quantity times unit price as a baseline predictor of inlier order amounts."""
    list_price = F.col("quantity").cast("double") * F.col("unit_price")
    return score_by_group(
        read_inlier_orders(spark, data_dir).withColumn("list", list_price),
        "amount",
        "list",
        "category",
    )


def model_save_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all orders, including outliers, with the fitted and reloaded ridge models. Raise if they differ."""
    orders = read_orders(spark, data_dir)
    is_inlier = exact_fence(orders, "amount").contains("amount")
    scored = predict_with_reloaded(
        fit_on_inliers(orders.filter(is_inlier)),
        orders,
        new_scratch_path(spark, "model"),
    )
    inlier_flag = F.coalesce(is_inlier, F.lit(False)).alias("was_kept")
    result, metrics = checkpoint_with_metrics(
        scored.select(
            "row_id", inlier_flag, "prediction", "reloaded_prediction", "matches"
        ),
        match=F.bool_and("matches"),
    )
    if not metrics["match"]:
        raise CheckError("the reloaded model predicts differently from the fitted one")
    return result


def tree_ensemble_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a 50-tree ensemble with a 20% holdout and return actual and predicted sales for each district row."""
    columns = (
        "row_id",
        district_sales.TARGET,
        *district_sales.NUMERIC_FEATURES,
        *district_sales.TEXT_FEATURES,
    )
    with cached(
        repartition_if_needed(
            read_districts(spark, data_dir).select(*columns), "row_id"
        )
    ) as districts:
        split, model = district_sales.split_and_fit(districts, ["row_id"])
        return model.predict(split.rows).select(
            "row_id", "is_test", district_sales.TARGET, "prediction"
        )
