"""Remove IQR outliers from orders, compute statistics and hypothesis tests, and fit a ridge model of the amount.

IQR bounds are computed before the train/test split, so the model's metrics apply only to outlier-free orders.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.errors import CheckError
from tallyhouse.frames import cached, create_local_dataframe, repartition_if_needed
from tallyhouse.functions.p_values import SIGNIFICANCE_LEVEL
from tallyhouse.models.evaluation import (
    MODEL_REPORT_SCHEMA,
    ModelReport,
    evaluate_and_save,
)
from tallyhouse.models.ridge import MIN_ROWS, RidgeModel, fit_ridge
from tallyhouse.operators import distributions
from tallyhouse.operators.aggregates import monthly_totals, total_mean_count
from tallyhouse.operators.cleaning import drop_nulls
from tallyhouse.operators.hypothesis import chi_square_test, welch_test
from tallyhouse.operators.outliers import remove_outliers
from tallyhouse.operators.sampling import (
    TEST_FRACTION,
    Split,
    check_test_fraction,
    split_train_test,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sinks.csv import write_csv
from tallyhouse.sinks.json import write_json
from tallyhouse.sinks.runs import recorded_run
from tallyhouse.sources.files import Files
from tallyhouse.sources.orders import (
    GROUP_KEYS,
    MODEL_COLUMNS,
    NUMERIC_COLUMNS,
    NUMERIC_FEATURES,
    TEXT_FEATURES,
    load_model_orders,
)

# Seoul and Busan, the regions whose mean amounts are compared.
COMPARED_REGIONS = ("서울", "부산")

_SUMMARY_SCHEMA = (
    "raw_rows bigint, kept_rows bigint, t_statistic double, t_p_value double, "
    f"chi2 double, chi2_dof bigint, chi2_p_value double, {MODEL_REPORT_SCHEMA}"
)


def run(
    spark: SparkSession,
    source: Files,
    output: str,
    test_fraction: float = TEST_FRACTION,
    regions: Sequence[str] = COMPARED_REGIONS,
    strict: bool = False,
    date_format: str | None = None,
) -> DataFrame:
    """Return one row with the row counts, t-test and chi-square results, and the model's test set metrics.

    ``source`` is an orders table with a unique ``row_id``, or order CSV files. If ``strict``, an invalid
    file fails the run. Features may have decimals. Dates are ``YYYY-MM-DD`` unless ``date_format`` gives a Spark
    datetime pattern. Writes under ``output``: ``charts``, ``tests`` (one JSON object), ``model`` and ``metrics``.
    """
    check_test_fraction(test_fraction)
    orders_context = load_model_orders(
        spark, source, MODEL_COLUMNS, f"{output}/refused", strict, date_format
    )
    with (
        recorded_run(spark, output),
        orders_context as (orders, keys),
        cached(
            repartition_if_needed(remove_outliers(orders, "amount"), keys[-1])
        ) as inliers,
    ):
        split = split_train_test(
            inliers, keys, "amount", test_fraction, min_rows=MIN_ROWS
        )
        raw_count, (t_test, chi_square), report, *_ = run_concurrently(
            spark,
            orders.count,
            lambda: _run_hypothesis_tests(inliers, regions, f"{output}/tests"),
            lambda: _train(split, output),
            *_chart_writers(inliers, f"{output}/charts"),
        )
    test_stats = (
        t_test.t_statistic,
        t_test.p_value,
        chi_square.chi2,
        chi_square.dof,
        chi_square.p_value,
    )
    return create_local_dataframe(
        spark,
        [(raw_count, split.train_rows + split.test_rows, *test_stats, *report)],
        _SUMMARY_SCHEMA,
    )


def fit_amount_model(
    training: DataFrame, text: Sequence[str] = TEXT_FEATURES, min_rows: int = MIN_ROWS
) -> RidgeModel:
    """Fit a ridge model that predicts order amount from quantity, price, customer age and the ``text`` features."""
    return fit_ridge(training, "amount", NUMERIC_FEATURES, text, min_rows=min_rows)


def fit_on_split(split: Split) -> RidgeModel:
    """Fit the amount model on the training set. The minimum row count applies to train and test combined."""
    return fit_amount_model(split.train, min_rows=MIN_ROWS - split.test_rows)


def _run_hypothesis_tests(
    orders: DataFrame, regions: Sequence[str], path: str
) -> list[Row]:
    spark = orders.sparkSession
    t_test, chi_square = run_concurrently(
        spark,
        lambda: welch_test(orders, "region", "amount", *regions),
        lambda: chi_square_test(orders, *GROUP_KEYS),
    )
    results = [t_test.first(), chi_square.first()]
    schema = StructType().add("significance_level", "double")
    schema.add("t_test", t_test.schema).add("chi_square", chi_square.schema)
    write_json(
        create_local_dataframe(
            spark, [(SIGNIFICANCE_LEVEL, *(row.asDict() for row in results))], schema
        ),
        path,
    )
    return results


def _train(split: Split, output: str) -> ModelReport:
    report = evaluate_and_save(fit_on_split(split), split, "amount", f"{output}/model")
    if not report.reload_match:
        raise CheckError("the reloaded model predicts differently from the fitted one")
    write_csv(report.table(split.rows.sparkSession), f"{output}/metrics")
    return report


def _chart_writers(orders: DataFrame, output_dir: str) -> list[Callable[[], None]]:
    stats = distributions.compute_distribution_stats(orders, "amount")
    charts = {
        "histogram": lambda: distributions.histogram(
            orders, "amount", extent=stats
        ).orderBy("bin_no"),
        "density": lambda: distributions.density_curve(
            orders, "amount", extent=stats
        ).orderBy("point_no"),
        "box_plots": lambda: distributions.box_plots(orders, "region", "amount"),
        "monthly_totals": lambda: monthly_totals(
            orders, "order_date", "amount"
        ).orderBy("month"),
        "correlations": lambda: distributions.correlations(orders, NUMERIC_COLUMNS),
        "group_totals": lambda: total_mean_count(
            drop_nulls(orders, GROUP_KEYS), GROUP_KEYS, "amount"
        ),
    }
    return [
        lambda name=name: write_csv(charts[name](), f"{output_dir}/{name}")
        for name in charts
    ]
