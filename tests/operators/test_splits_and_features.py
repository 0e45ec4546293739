"""Tests for dataset splitting, one-hot encoding and feature scaling."""

import math
from collections import Counter

import pytest

from tablewright.operators import splits
from tablewright.operators.encoding import OneHotEncoder, fit_one_hot
from tablewright.operators.scaling import fit_min_max, fit_standard
from tests.helpers import assert_same_rows, column, physical_plan, rows


@pytest.mark.parametrize(
    "num_rows, sizes",
    [
        (0, [0, 0, 0]),
        (1, [0, 0, 1]),
        (2, [0, 1, 1]),
        (11, [5, 3, 3]),
        (200, [112, 48, 40]),
        (50_000, [28_000, 12_000, 10_000]),
    ],
)
def test_splits_have_exact_sizes(spark, num_rows, sizes):
    split_df = splits.train_validate_test_split(spark.range(num_rows), "id")
    assert [
        subset_df.count() for subset_df in splits.separate_splits(split_df).values()
    ] == sizes
    assert column(splits.set_sizes(split_df), "num_rows") == sizes


def test_holdout_sizes_avoid_floating_point_error():
    assert splits.holdout_sizes(100, [0.07]) == [7]


def test_split_depends_only_on_key_and_seed(spark, monkeypatch):
    ids_df = spark.range(30_000)
    split_df = splits.train_validate_test_split(ids_df, "id")
    assert "Exchange" not in physical_plan(split_df)
    assert rows(splits.train_validate_test_split(ids_df, "id", seed=1)) != rows(
        split_df
    )
    monkeypatch.setattr(splits, "MAX_WHOLE_HASHES", 1)
    assert_same_rows(
        splits.train_validate_test_split(ids_df.repartition(7), "id"), split_df
    )


@pytest.mark.parametrize("keys, complaint", [([1] * 5, "unique"), ([1, None], "null")])
def test_split_rejects_duplicate_or_null_keys(table, keys, complaint):
    with pytest.raises(ValueError, match=complaint):
        splits.train_test_split(table("id int", *keys), "id")


def test_duplicate_rows_are_split_proportionally_and_deterministically(
    spark, monkeypatch
):
    df = spark.range(9000).selectExpr(
        "if(id % 3 = 0, 5, NULL) AS a", "if(id % 3 = 1, 5, NULL) AS b"
    )
    split_rows = rows(splits.train_test_split(df))
    test_row_counts = Counter(row for row in split_rows if row[2] == "test")
    assert test_row_counts.total() == 1800 and len(test_row_counts) == 3
    assert all(520 < count < 680 for count in test_row_counts.values())
    monkeypatch.setattr(splits, "COPIES_PER_BATCH", 70)
    assert_same_rows(splits.train_test_split(df.repartition(5)), split_rows)


def test_one_hot_replaces_input_column_and_drops_first_category(table):
    encoder = fit_one_hot(table("g string", "b", "a", "c", None), ["g"])
    encoded_df = encoder.transform(
        table(
            "g string, id int", ("b", 1), ("a", 2), ("c", 3), (None, 4), ("unseen", 5)
        )
    )
    assert encoded_df.columns == ["id", "g_b", "g_c"]
    assert rows(encoded_df) == [(1, 1, 0), (2, 0, 0), (3, 0, 1), (4, 0, 0), (5, 0, 0)]


def test_one_hot_avoids_case_insensitive_column_name_collisions(table):
    df = table("g string", "A", "a")
    assert fit_one_hot(df, ["g"], drop_first=False).transform(df).columns == [
        "g_A",
        "g_a_",
    ]


def test_one_hot_column_names_do_not_trigger_sql_variable_substitution(table):
    df = table("g string", "${env:HOME}")
    encoded_df = fit_one_hot(df, ["g"], drop_first=False).transform(df)
    assert fit_min_max(encoded_df, encoded_df.columns).offsets == {
        "g_$_{env:HOME}": 1.0
    }


def test_one_hot_adds_no_indicator_for_single_category(table):
    df = table("id int, g string", (1, "a"))
    encoder = fit_one_hot(df, ["g"])
    assert (
        encoder.transform(df).columns == ["id"]
        and encoder.long_form(df, ["id"]).isEmpty()
    )


def test_reloaded_multi_column_encoder_produces_long_form(table, outputs):
    df = table("id int, g string", (1, "a"), (2, "b")).selectExpr(
        "*", "make_date(2017, 1, id) AS day"
    )
    outputs.save_model("encoder", fit_one_hot(df, ["g", "day"]))
    long_df = outputs.load_model("encoder", OneHotEncoder).long_form(df, ["id"])
    assert_same_rows(
        long_df,
        [
            (1, "g_b", 0),
            (1, "day_2017-01-02", 0),
            (2, "g_b", 1),
            (2, "day_2017-01-02", 1),
        ],
    )


@pytest.mark.parametrize(
    "fitted_on, value, scaled",
    [([10, 20], 25, 1.5), ([7, 7], 9, 2.0), ([None], 9, None)],
)
def test_min_max_does_not_clip(table, fitted_on, value, scaled):
    assert column(
        fit_min_max(table("x int", *fitted_on), ["x"]).transform(table("x int", value)),
        "x",
    ) == [scaled]


def test_standard_scaler_uses_population_stddev_and_is_stable_at_large_offsets(table):
    df = table("x double", *(1e12 + n for n in range(4)), math.nan)
    *scores, nan_score = column(fit_standard(df, ["x"]).transform(df), "x")
    assert nan_score is None and scores == pytest.approx(
        [-1.341641, -0.447214, 0.447214, 1.341641], abs=1e-6
    )


def test_constant_column_scales_to_exactly_zero(spark):
    df = spark.range(1000, numPartitions=7).selectExpr("if(id < 0, 0D, 0.1D) AS x")
    assert set(column(fit_standard(df, ["x"]).transform(df), "x")) == {0.0}
