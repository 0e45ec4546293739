"""Tests for missing value and outlier handling, with hand-computed expected results."""

import math

import pytest

from tablewright.operators import missing, outliers
from tablewright.operators.cleaning import CleaningModel, CleaningRules, fit_cleaning
from tablewright.operators.columns import set_row_key
from tests.helpers import column, rows


@pytest.mark.parametrize(
    "share, total, needed",
    [(0.5, 5, 2), (0.5, 7, 4), (0.75, 6, 4), (0.75, 22, 16), (0.75, 31, 23)],
)
def test_min_non_null_count_rounds_half_to_even(share, total, needed):
    assert missing.min_non_null_count(share, total) == needed


def test_row_threshold_applies_after_dropping_sparse_columns(table):
    schema = "a string, b double, c int"
    df = table(
        schema, ("", 1.0, None), ("x", math.nan, None), ("y", 2.0, 1), (None, 3.0, None)
    )
    assert rows(missing.handle_missing_values(df)) == [("", 1.0), ("y", 2.0)]


def test_row_key_is_excluded_from_non_null_count(table):
    df = table("id int, a int, b int", (1, 5, None))
    assert missing.drop_sparse_rows(df).count() == 1
    assert missing.drop_sparse_rows(set_row_key(df, "id")).count() == 0


@pytest.mark.parametrize(
    "strategy, schema, present, fill_value, filled_type",
    [
        ("median", "x int", [1, 2, 3, 4], 2.5, "double"),
        ("mean", "x int", [1, 2], 1.5, "double"),
        ("most_frequent", "x int", [3, 3, 1, 1, 2], 1, "int"),
        ("most_frequent", "x string", ["b", "it's", "it's"], "it's", "string"),
        ("constant", "x int", [7], 0, "int"),
        ("constant", "x string", [""], "missing_value", "string"),
        ("median", "x double", [], None, "double"),
        ("most_frequent", "x int", [], None, "int"),
    ],
)
def test_imputation_strategies(
    table, strategy, schema, present, fill_value, filled_type
):
    imputed = missing.impute(table(schema, *present, None, None, None), strategy, ["x"])
    assert (column(imputed, "x"), imputed.dtypes) == (
        [*present, *[fill_value] * 3],
        [("x", filled_type)],
    )


def test_most_frequent_strategy_ignores_nan(table):
    assert (
        column(
            missing.impute(
                table("x double", math.nan, math.nan, 4.0), "most_frequent", ["x"]
            ),
            "x",
        )
        == [4.0] * 3
    )


def test_unknown_strategy_raises(table):
    with pytest.raises(ValueError, match="mode"):
        missing.impute(table("x int", 1), "mode", ["x"])


@pytest.mark.parametrize(
    "values, kept",
    [
        ([1, 2, 3, 4, 7, None, math.nan], [1, 2, 3, 4]),
        ([5, 5, 5, 5, 9], []),
        ([None], []),
    ],
)
def test_remove_outliers_keeps_values_strictly_within_iqr_fences(table, values, kept):
    assert (
        column(outliers.remove_outliers(table("x double", *values), ["x"]), "x") == kept
    )


def test_remove_outliers_depends_on_column_order(table):
    df = table(
        "a int, b int, a_upper_outliers int",
        *[(n, n, 0) for n in range(1, 5)],
        (3, 7, 0),
        (99, 8, 0)
    )
    assert rows(outliers.remove_outliers(df, ["a", "b"])) == [
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
    ]
    assert (3, 7) in rows(outliers.remove_outliers(df, ["b", "a"]))


def test_outlier_distances_are_measured_from_iqr_fences(table):
    df = table("a int, b int", (1, -5), (2, 2), (3, 3), (4, 4), (10, 5), (None, None))
    scored = outliers.add_outlier_distances(
        outliers.add_outlier_distances(df, sides=["upper"]), sides=["lower"]
    )
    assert scored.columns[2:] == [
        "a_upper_outliers",
        "b_upper_outliers",
        "a_lower_outliers",
        "b_lower_outliers",
    ]
    assert column(scored, "a_upper_outliers") == [0, 0, 0, 0, 3, None]
    assert column(scored, "b_lower_outliers") == [4, 0, 0, 0, 0, None]


def test_outlier_summary_includes_sides_without_outliers(table):
    summary = outliers.outlier_summary(table("`floor area` int", 1, 2, 3, 4, 10))
    assert rows(summary) == [
        ("floor area", "upper", 1, 3.0, None, *[3.0] * 5),
        ("floor area", "lower", 0, *[None] * 7),
    ]


def test_saved_cleaning_model_applies_training_statistics_to_new_rows(table, outputs):
    schema = "size int, tax double, rare int, note string"
    train_df = table(schema, *[(n, 10.0 * n, None, "x") for n in range(1, 6)])
    fill_columns = {"median": ["tax", "rare"]}
    rules = CleaningRules(
        outlier_columns=["size"],
        drop_columns=["note", "rare"],
        fill_columns=fill_columns,
    )
    outputs.save_model("cleaning", fit_cleaning(train_df, rules))
    new_df = table(schema, (6, math.nan, 1, "x"), (7, 1.0, 1, "x"), (2, None, 1, None))
    assert rows(outputs.load_model("cleaning", CleaningModel).transform(new_df)) == [
        (6, 30.0)
    ]
