"""Distribution statistics and hypothesis tests for inlier orders, whose amounts fall within the IQR bounds."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.frames import checkpoint
from tallyhouse.operators import distributions, hypothesis, sampling
from tallyhouse.operators.outliers import remove_outliers
from tallyhouse.plans.sales_model import COMPARED_REGIONS
from tallyhouse.queries.orders import read_inlier_orders
from tallyhouse.queries.sql_fragments import INLIERS_CTE
from tallyhouse.sources.orders import (
    AGGREGATE_COLUMNS,
    GROUP_KEYS,
    NUMERIC_COLUMNS,
    TEXT_FEATURES,
    cached_amounts,
    read_orders,
)

_EXTENT_CTE = """extent AS (
    SELECT count(*) AS n, min(amount) AS low, max(amount) AS high, stddev_samp(amount) * pow(n, -0.2) AS h FROM kept
)"""


def sample_exact(
    spark: SparkSession,
    data_dir: str,
    size: int = sampling.SAMPLE_SIZE,
    seed: int = sampling.DEFAULT_SEED,
) -> DataFrame:
    """Draw a reproducible uniform sample of exactly ``size`` inlier orders, for plotting individual points."""
    sample = sampling.sample_exact(
        read_inlier_orders(spark, data_dir), ["row_id"], size, seed
    )
    return sample.select("row_id", *AGGREGATE_COLUMNS)


HISTOGRAM_SQL = f"""WITH {INLIERS_CTE}, {_EXTENT_CTE},
bins AS (
    SELECT bin_no::INT AS bin_no, low + (bin_no - 1) * ((high - low) / 50) AS bin_start,
        if(bin_no = 50, high, low + bin_no * ((high - low) / 50)) AS bin_end
    FROM (SELECT low - if(low = high, 0.5, 0) AS low, high + if(low = high, 0.5, 0) AS high,
        unnest(range(1, 51)) AS bin_no FROM extent)
)
SELECT bin_no, bin_start, bin_end, count(amount) AS n
FROM bins LEFT JOIN kept ON amount >= bin_start AND amount < if(bin_no = 50, 'infinity'::DOUBLE, bin_end)
GROUP BY ALL"""


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of all inlier amounts with 50 equal-width bins."""
    return distributions.histogram(read_inlier_orders(spark, data_dir), "amount")


KERNEL_DENSITY_SQL = f"""WITH {INLIERS_CTE}, {_EXTENT_CTE},
points AS (
    SELECT *, low + (point_no - 1) * ((high - low) / 199) AS x
    FROM (SELECT *, unnest(range(1, 201))::INT AS point_no FROM extent)
),
curve AS (
    SELECT *, (SELECT avg(exp(-pow((x - amount) / h, 2) / 2)) FROM kept) / (h * sqrt(2 * pi())) AS density FROM points
)
SELECT point_no, x, density, density * n * (high - low) / 50 AS scaled_count FROM curve WHERE low < high"""


def kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the exact Gaussian KDE of all inlier amounts at 200 points, scaled to overlay the histogram."""
    return distributions.density_curve(read_inlier_orders(spark, data_dir), "amount")


def approx_kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the KDE of inlier amounts per category, with an error within 1% of each curve's peak."""
    return distributions.estimated_density_curves(
        read_inlier_orders(spark, data_dir), "category", "amount"
    )


BOXPLOT_STATS_SQL = f"""WITH {INLIERS_CTE},
boxes AS (
    SELECT region, count(*) AS n, quantile_cont(amount, 0.25) AS q1, median(amount) AS median,
        quantile_cont(amount, 0.75) AS q3
    FROM kept GROUP BY region
),
judged AS (
    SELECT boxes.*, amount, amount BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM kept JOIN boxes USING (region)
)
SELECT region, n, q1, median, q3, least(min(amount) FILTER (inside), q1) AS whisker_low,
    greatest(max(amount) FILTER (inside), q3) AS whisker_high, count(*) FILTER (NOT inside) AS outliers
FROM judged GROUP BY region, n, q1, median, q3"""


def boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics of inlier amounts per region."""
    with cached_amounts(spark, data_dir, ["region"]) as orders:
        return checkpoint(
            distributions.box_plots(
                remove_outliers(orders, "amount"), "region", "amount"
            )
        )


def approx_boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics per region from approximate quartiles of all numeric amounts, including outliers."""
    return distributions.box_plots(
        read_orders(spark, data_dir), "region", "amount", exact=False
    )


CORRELATION_MATRIX_SQL = f"WITH {INLIERS_CTE} " + " UNION ALL ".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n,
        CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation
    FROM kept WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for a, b in product(NUMERIC_COLUMNS, repeat=2)
)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations of quantity, price, age and amount for inlier orders."""
    return distributions.correlations(
        read_inlier_orders(spark, data_dir), NUMERIC_COLUMNS
    )


CONTINGENCY_TABLE_SQL = f"""WITH {INLIERS_CTE},
cells AS (
    SELECT region, category, count(*) AS n FROM kept WHERE region IS NOT NULL AND category IS NOT NULL GROUP BY ALL
),
regions AS (SELECT region, sum(n)::BIGINT AS region_total FROM cells GROUP BY ALL),
categories AS (SELECT category, sum(n)::BIGINT AS category_total FROM cells GROUP BY ALL),
grid AS (SELECT *, unnest((SELECT list(categories) FROM categories), recursive := true) FROM regions)
SELECT region, category, coalesce(n, 0) AS observed, region_total, category_total,
    region_total::DOUBLE * category_total / (SELECT sum(n) FROM cells) AS expected
FROM grid LEFT JOIN cells USING (region, category)"""


def contingency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute observed and expected inlier order counts for every combination of region and category."""
    return hypothesis.contingency_table(
        read_inlier_orders(spark, data_dir), *GROUP_KEYS
    ).drop("n")


def welch_t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the mean inlier amount differs between Seoul (a) and Busan (b)."""
    return hypothesis.welch_test(
        read_inlier_orders(spark, data_dir), "region", "amount", *COMPARED_REGIONS
    )


def welch_region_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test on inlier amounts for each pair of regions, without multiple-testing correction."""
    return hypothesis.welch_tests_between_groups(
        read_inlier_orders(spark, data_dir), "region", "amount"
    )


def welch_region_against_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test on inlier amounts for each region (a) against all other regions combined (b)."""
    return hypothesis.welch_tests_against_rest(
        read_inlier_orders(spark, data_dir), "region", "amount"
    )


def chi_square_independence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether region and category are independent among inlier orders."""
    result = hypothesis.chi_square_test(
        read_inlier_orders(spark, data_dir), *GROUP_KEYS
    )
    level_counts = result.levels_a.alias("n_regions"), result.levels_b.alias(
        "n_categories"
    )
    return result.select(
        *level_counts,
        "chi2",
        "dof",
        "p_value",
        "min_expected",
        "significant",
        "interpretation",
    )


def chi_square_feature_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each pair of the model's categorical features for independence among inlier orders."""
    return hypothesis.chi_square_tests(
        read_inlier_orders(spark, data_dir), sorted(TEXT_FEATURES)
    ).drop("min_expected")


def chi_square_cell_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each region and category cell against the rest of the contingency table of inlier orders."""
    return hypothesis.chi_square_cell_tests(
        read_inlier_orders(spark, data_dir), *GROUP_KEYS
    )
