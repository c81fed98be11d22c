"""Load district sales files, report data quality, rank services, and train a forest model to predict monthly sales.

Outliers are retained because large districts are valid data that the model should also predict.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.frames import create_local_dataframe, union_by_name
from tallyhouse.functions.numbers import format_thousands, trillions_label
from tallyhouse.functions.text import first_label
from tallyhouse.models.evaluation import ModelReport, evaluate_and_save
from tallyhouse.models.forest import ForestModel, ForestSettings, fit_forest
from tallyhouse.operators.aggregates import column_totals
from tallyhouse.operators.profiling import quality_report
from tallyhouse.operators.ranking import top_k_groups
from tallyhouse.operators.sampling import (
    TEST_FRACTION,
    Split,
    check_test_fraction,
    split_train_test,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sinks.csv import write_csv
from tallyhouse.sinks.json import read_json, write_json
from tallyhouse.sinks.runs import recorded_run
from tallyhouse.sources.csv_pieces import read_landed_csv_files
from tallyhouse.sources.districts import (
    AGE_BANDS,
    DISTRICT_COLUMNS,
    MEASURES,
    district_rows,
    parse_district_files,
)
from tallyhouse.sources.files import Files, loaded, report_refused

TARGET = "monthly_sales"
NUMERIC_FEATURES = tuple(AGE_BANDS)
TEXT_FEATURES = ("district_type",)

# Placeholder category for a missing district type.
MISSING_TYPE = "missing"

MIN_LABELLED_ROWS = 30


def run(
    spark: SparkSession,
    source: Files,
    output: str,
    test_fraction: float = TEST_FRACTION,
    strict: bool = False,
) -> DataFrame:
    """Return a summary with sections top10, age_total, count and model. If ``strict``, a rejected file fails the run.

    Writes under ``output``: ``refused``, ``quality`` (one JSON object), ``top10`` (CSV with a byte order mark),
    ``age_totals``, ``model`` and ``metrics``, which records whether the reloaded model gives the same predictions.
    """
    check_test_fraction(test_fraction)
    parsed_df = parse_district_files(read_landed_csv_files(spark, source))
    with recorded_run(spark, output), loaded(
        parsed_df, district_rows, keep=["file_id", "encoding"]
    ) as (rows, files_without_rows):
        report_refused(files_without_rows, strict, f"{output}/refused")
        top_services_df, age_totals_df, counts, model_report = run_concurrently(
            spark,
            lambda: _publish_table(top_services(rows), f"{output}/top10"),
            lambda: _publish_table(age_totals(rows), f"{output}/age_totals"),
            lambda: _write_quality_report(rows, f"{output}/quality"),
            lambda: _train(rows, test_fraction, output),
        )
    counts |= {
        "train_rows": model_report.train_rows,
        "test_rows": model_report.test_rows,
    }
    metric_rows = [
        ("count", label, None, float(count), None) for label, count in counts.items()
    ]
    metric_rows += [
        ("model", label, None, None, getattr(model_report, label))
        for label in ("r2", "mae", "rmse")
    ]
    return union_by_name(
        [
            create_local_dataframe(
                spark,
                metric_rows,
                "section string, label string, place int, figure double, score double",
            ),
            top_services_df.selectExpr(
                "'top10' AS section",
                "service_name AS label",
                "place",
                "total AS figure",
            ),
            age_totals_df.selectExpr(
                "'age_total' AS section", "column_name AS label", "total AS figure"
            ),
        ]
    )


def top_services(rows: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` services by total sales, with the formatted total in ``total_label``."""
    return top_k_groups(rows, "service_name", TARGET, k).withColumn(
        "total_label", format_thousands(F.col("total"))
    )


def age_totals(rows: DataFrame) -> DataFrame:
    """Return total sales per age band, with labels for the age chart."""
    age_label = first_label(
        (label, F.col("column_name") == name) for name, label in AGE_BANDS.items()
    )
    return column_totals(rows, list(AGE_BANDS)).select(
        "column_name",
        age_label.alias("age_label"),
        "total",
        trillions_label(F.col("total")).alias("trillions_label"),
    )


def split_and_fit(
    rows: DataFrame,
    keys: Sequence[str],
    test_fraction: float = TEST_FRACTION,
    settings: ForestSettings = ForestSettings(),
) -> tuple[Split, ForestModel]:
    """Split rows with non-null sales into training and test sets, and fit the forest on the training set."""
    split = split_train_test(
        rows, keys, TARGET, test_fraction, settings.seed, MIN_LABELLED_ROWS
    )
    return split, fit_forest(
        split.train, TARGET, NUMERIC_FEATURES, TEXT_FEATURES, MISSING_TYPE, settings
    )


def _publish_table(table: DataFrame, path: str) -> DataFrame:
    write_csv(table, path, bom=True, two_decimals=["total"])
    return table


def _write_quality_report(rows: DataFrame, path: str) -> dict[str, int]:
    """Write the data quality report and return its ``rows`` and ``duplicate_rows`` counts."""
    encodings = ", ".join(sorted(rows.agg(F.collect_set("encoding")).first()[0]))
    write_json(
        quality_report(rows, DISTRICT_COLUMNS, MEASURES).select(
            F.lit(encodings).alias("encoding"), "*"
        ),
        path,
    )
    report_df = read_json(
        rows.sparkSession, path, "rows bigint, selected_duplicate_rows bigint"
    )
    return report_df.toDF("rows", "duplicate_rows").first().asDict()


def _train(rows: DataFrame, test_fraction: float, output: str) -> ModelReport:
    split, model = split_and_fit(rows, ["file_id", "record_no"], test_fraction)
    report = evaluate_and_save(model, split, TARGET, f"{output}/model")
    write_csv(report.table(rows.sparkSession), f"{output}/metrics")
    return report
