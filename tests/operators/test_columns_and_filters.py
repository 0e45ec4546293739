"""Tests for column operators and row filters."""

import datetime
import math

import pytest

from tablewright.operators import columns, filters
from tests.helpers import column, rows


@pytest.fixture
def mixed(table):
    return table(
        "code string, size double, id bigint, size_outliers int",
        ("007", math.nan, 1, 0),
    )


def test_unknown_columns_raise(mixed):
    for operator in (columns.select_columns, columns.remove_columns):
        with pytest.raises(KeyError, match="sise"):
            operator(mixed, ["code", "sise"])
    with pytest.raises(KeyError, match="sise"):
        columns.rename_columns(mixed, {"sise": "area"})


def test_positional_rename_requires_one_name_per_column(mixed):
    assert columns.rename_columns(mixed, list("abcd")).columns == list("abcd")
    with pytest.raises(ValueError, match="3 names"):
        columns.rename_columns(mixed, list("abc"))


def test_rename_can_swap_column_names(mixed):
    assert columns.rename_columns(mixed, {"code": "size", "size": "code"}).columns[
        :2
    ] == ["size", "code"]


def test_drop_by_suffix(mixed):
    assert columns.drop_by_suffix(mixed, "_outliers").columns == ["code", "size", "id"]


def test_row_key_stays_first_and_excluded_from_data_columns_after_write(mixed, outputs):
    stored = outputs.deliver("keyed", columns.set_row_key(mixed, "id").filter("id > 0"))
    assert stored.columns[0] == "id"
    assert columns.numeric_columns(stored) == ["size", "size_outliers"]
    assert columns.categorical_columns(stored) == ["code"]


def test_nan_to_null_preserves_data_types(table):
    cleaned = columns.nan_to_null(
        table("`a.b` float, c double", (math.nan, math.nan), (1.5, 2.5))
    )
    assert (cleaned.dtypes, rows(cleaned)) == (
        [("a.b", "float"), ("c", "double")],
        [(None, None), (1.5, 2.5)],
    )


@pytest.mark.parametrize(
    "comparison, kept",
    [
        ("=", [2]),
        ("!=", [1, 3]),
        ("<", [1]),
        ("<=", [1, 2]),
        (">", [3]),
        (">=", [2, 3]),
    ],
)
def test_filter_by_comparison_excludes_null_and_nan(table, comparison, kept):
    df = table("x double", 1.0, 2.0, 3.0, None, math.nan)
    assert column(filters.filter_by_comparison(df, "x", comparison, 2), "x") == kept


def test_filter_isin_and_filter_not_null(table):
    df = table("x double", 1.0, 2.0, None, math.nan)
    assert column(filters.filter_isin(df, "x", [2, 5]), "x") == [2.0]
    assert filters.filter_isin(df, "x", []).isEmpty()
    assert column(filters.filter_not_null(df, ["x"]), "x") == [1.0, 2.0]


@pytest.mark.parametrize("data_type", ["date", "string", "timestamp", "timestamp_ntz"])
def test_filter_by_year(table, data_type):
    days = [
        datetime.date(2016, 12, 31),
        datetime.date(2017, 1, 1),
        datetime.date(2017, 12, 31),
    ]
    df = table("day date", *days, datetime.date(2018, 1, 1), None).selectExpr(
        "*", f"CAST(day AS {data_type}) AS at"
    )
    assert column(filters.filter_by_year(df, "at", 2017), "day") == days[1:]
