"""Check that single-pass approximate jobs stay within their documented error bounds."""

import pandas as pd
import pytest

from tablewright.plans.roll import clean, profile
from tablewright.sources.catalog import PROPERTIES
from tests.helpers import read_pandas


@pytest.fixture(params=["medium_data", "awkward_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_rank_within(
    values: pd.Series, estimate: float, p: float, rank_error: float
) -> None:
    assert (values < estimate).sum() <= (p + rank_error) * len(values) + 1
    assert (values <= estimate).sum() >= (p - rank_error) * len(values) - 1


def test_approx_quartiles(spark, data_dir):
    numeric_df = read_pandas(data_dir, PROPERTIES).select_dtypes("number").astype(float)
    result = profile.approx_quartiles(spark, data_dir).collect()
    assert [row.column_name for row in result] == list(numeric_df.columns)
    for name, num_values, min_value, *quartiles, max_value in result:
        values = numeric_df[name].dropna()
        assert num_values == len(values)
        if values.empty:
            assert {min_value, *quartiles, max_value} == {None}
            continue
        assert (min_value, max_value) == (values.min(), values.max())
        for p, estimate in zip((0.25, 0.5, 0.75), quartiles):
            assert_rank_within(values, estimate, p, 0.001)


def test_approx_level_counts(spark, data_dir):
    properties = read_pandas(data_dir, PROPERTIES)
    result = profile.approx_level_counts(spark, data_dir).collect()
    assert [row.column_name for row in result] == list(properties.columns)
    for name, num_values, num_distinct in result:
        assert num_values == properties[name].count()
        assert num_distinct == pytest.approx(properties[name].nunique(), rel=0.05)


def test_approx_boxplot_stats(spark, data_dir):
    taxes_by_zip = (
        read_pandas(data_dir, PROPERTIES)[["regionidzip", "taxamount"]]
        .dropna()
        .groupby("regionidzip")
        .taxamount
    )
    result = profile.approx_boxplot_stats(spark, data_dir).collect()
    assert len(result) == len(taxes_by_zip)
    for box in result:
        taxes = taxes_by_zip.get_group(box.regionidzip)
        max_whisker_length = 1.5 * (box.q3 - box.q1)
        for p, estimate in ((0.25, box.q1), (0.5, box.median_value), (0.75, box.q3)):
            assert_rank_within(taxes, estimate, p, 0.01)
        assert box.whisker_low == min(
            taxes[taxes >= box.q1 - max_whisker_length].min(), box.q1
        )
        assert box.whisker_high == max(
            taxes[taxes <= box.q3 + max_whisker_length].max(), box.q3
        )
        assert (box.num_rows, box.num_fliers) == (
            len(taxes),
            (~taxes.between(box.whisker_low, box.whisker_high)).sum(),
        )


def test_approx_remove_outliers(spark, data_dir, outputs):
    remaining_df = read_pandas(data_dir, PROPERTIES)
    pass_stats = clean.approx_remove_outliers(spark, data_dir, outputs.folder).collect()
    assert [row.pass_no for row in pass_stats] == [1, 2, 3]
    for row in pass_stats:
        values = remaining_df[row.column_name]
        assert row.rows_in == len(remaining_df)
        if values.count():
            assert_rank_within(values.dropna(), row.q1, 0.25, 0.001)
            assert_rank_within(values.dropna(), row.q3, 0.75, 0.001)
            remaining_df = remaining_df[
                values.between(row.lower_bound, row.upper_bound, inclusive="neither")
            ]
        assert row.rows_kept == len(remaining_df)
    assert sorted(outputs.read("kept").toPandas().parcelid) == sorted(
        remaining_df.parcelid
    )
