"""Test row numbering, top-k ranking and exact-size sampling, including across multiple partitions."""

import pytest
from pyspark.sql import functions as F

from tallyhouse.errors import DataError, ParameterError
from tallyhouse.frames import create_local_dataframe
from tallyhouse.operators import aggregates, cleaning, ranking, sampling
from tests.support import assert_same_rows, get_physical_plan, collect_rows


@pytest.fixture
def sales(spark):
    rows = [
        (0, "서울", 1000, "2026-01", "A"),
        (1, "부산", 1500, "2026-01", "B"),
        (2, "서울", 2500, "2026-02", "A"),
        (3, "부산", 500, "2026-02", "A"),
    ]
    return create_local_dataframe(
        spark,
        rows,
        "row_id bigint, region string, amount double, month string, category string",
    )


def test_threshold_filters(sales):
    assert collect_rows(cleaning.at_least(sales, "amount", 1000).select("row_id")) == [
        (0,),
        (1,),
        (2,),
    ]
    assert collect_rows(cleaning.above(sales, "amount", 1000).select("row_id")) == [
        (1,),
        (2,),
    ]


def test_rank_by_frequency_breaks_ties_by_first_occurrence(sales):
    assert collect_rows(
        ranking.rank_by_frequency(sales, "region", F.col("row_id"))
    ) == [("서울", 2, 0, 1), ("부산", 2, 1, 2)]


def test_nested_totals_omit_missing_key_pairs(sales):
    totals_df = aggregates.totals_by(sales, ["month", "category"], "amount")
    actual = aggregates.collect_sorted_arrays(
        totals_df, "month", [F.col("category")], names="category", totals="total"
    )
    assert_same_rows(
        actual, [("2026-01", ["A", "B"], [1000, 1500]), ("2026-02", ["A"], [3000])]
    )


def test_top_rows(sales):
    tied_df = sales.withColumn("amount", F.least("amount", F.lit(1000.0)))
    assert collect_rows(
        ranking.top_rows(tied_df, "amount", ["row_id"], 2).select("row_id", "place")
    ) == [(0, 1), (1, 2)]
    assert ranking.top_rows(sales, "amount", ["row_id"], 9).count() == 4
    assert ranking.top_rows(sales, "amount", ["row_id"], 0).isEmpty()
    with pytest.raises(ParameterError):
        ranking.top_rows(sales, "amount", ["row_id"], -1)


def test_ranking_and_totals_raise_on_all_null_column(sales):
    null_amounts_df = sales.withColumn("amount", F.lit(None).cast("double"))
    with pytest.raises(DataError):
        ranking.top_k_groups(null_amounts_df, "region", "amount")
    with pytest.raises(DataError, match="amount"):
        aggregates.column_totals(null_amounts_df, ["row_id", "amount"])


def test_tied_totals_are_ordered_by_keys_with_nulls_last(spark):
    sorted_rows = [
        ("b", "x", 9),
        ("", "x", 5),
        ("a", "x", 5),
        ("a", None, 5),
        (None, "x", 5),
        ("a", "y", None),
    ]
    totals_df = create_local_dataframe(
        spark, sorted_rows[::-1], "region string, category string, total double"
    )
    ranked_df = ranking.rank_by_total(totals_df, ["region", "category"])
    assert collect_rows(ranked_df) == [
        (*row, rank) for rank, row in enumerate(sorted_rows, start=1)
    ]
    assert collect_rows(ranking.preview(ranked_df, 1)) == [("b", "x", 9, 1, 6)]
    with pytest.raises(ParameterError):
        ranking.preview(ranked_df, 0)


def test_row_numbers_are_consecutive_across_partitions(spark, like_a_cluster):
    numbered_df = ranking.with_row_number(spark.range(5000).orderBy(F.desc("id")))
    assert numbered_df.rdd.getNumPartitions() > 1
    assert sorted(collect_rows(numbered_df)) == [
        (row_id, 5000 - row_id) for row_id in range(5000)
    ]
    assert ranking.with_row_number(
        spark.range(9).filter("id > 9").orderBy("id")
    ).isEmpty()


def test_large_group_is_indexed_without_window(spark, like_a_cluster):
    df = spark.range(9000).withColumn("key", F.when(F.col("id") % 3 == 0, "small"))
    indexed_df = ranking.with_group_index(df.repartition(5), ["key"], ["id"], "index")
    expected = [
        (n, "small", n // 3) if n % 3 == 0 else (n, None, n - n // 3 - 1)
        for n in range(9000)
    ]
    assert_same_rows(indexed_df, expected)
    assert "Window" not in get_physical_plan(indexed_df)


def test_top_k_groups_per_parent_applies_limit_before_shuffle(sales):
    top_df = ranking.top_k_groups_per_parent(sales, "region", "category", "amount", k=1)
    assert "Partial" in next(
        line
        for line in get_physical_plan(top_df).splitlines()[::-1]
        if "WindowGroupLimit" in line
    )
    assert_same_rows(
        top_df, [("서울", "A", 3500.0, 1, 3500.0), ("부산", "B", 1500.0, 1, 2000.0)]
    )


def test_sample_is_exact_uniform_and_deterministic(spark):
    df = spark.range(200_000)
    sample_df = sampling.sample_exact(df, ["id"])
    sampled_rows = set(collect_rows(sample_df))
    assert len(sampled_rows) == 50_000 and "Exchange" not in get_physical_plan(
        sample_df
    )
    assert sum(row_id < 50_000 for (row_id,) in sampled_rows) / 50_000 == pytest.approx(
        0.25, abs=0.015
    )
    assert sampled_rows == set(
        collect_rows(sampling.sample_exact(df.repartition(3), ["id"]))
    )
    assert sampled_rows != set(collect_rows(sampling.sample_exact(df, ["id"], seed=7)))
    with pytest.raises(ParameterError):
        sampling.sample_exact(df, ["id"], 99)


def test_multi_pass_sampling_matches_single_pass(spark, monkeypatch):
    df = spark.range(3000).selectExpr("id DIV 7 AS file_id", "string(id % 7) AS record")
    single_pass_rows = collect_rows(sampling.sample_exact(df, df.columns, 1234))
    monkeypatch.setattr(sampling, "PREFIX_BITS", 2)
    monkeypatch.setattr(sampling, "MAX_CANDIDATES", 5)
    assert collect_rows(sampling.sample_exact(df, df.columns, 1234)) == single_pass_rows


@pytest.mark.parametrize(
    ("rows", "fraction", "held_out"),
    [(200, 0.2, 40), (21, 0.2, 5), (100, 0.07, 7), (973_806, 0.2, 194_762)],
)
def test_split_sizes(spark, rows, fraction, held_out):
    df = spark.range(rows + 3).withColumn("y", F.when(F.col("id") < rows, 1.0))
    split = sampling.split_train_test(df, ["id"], "y", fraction)
    assert (split.test_rows, split.train_rows) == (held_out, rows - held_out)
    assert (split.test.count(), split.train.count()) == (held_out, rows - held_out)


def test_split_rejects_too_few_rows_and_out_of_range_fractions(spark):
    with pytest.raises(DataError):
        sampling.split_train_test(spark.range(19), ["id"], "id")
    for fraction in (0.04, 0.51):
        with pytest.raises(ParameterError):
            sampling.split_train_test(spark.range(100), ["id"], "id", fraction)
