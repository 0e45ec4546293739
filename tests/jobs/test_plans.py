"""Tests that physical query plans scale to large tables."""

import re

import pytest

from tablewright.operators import quantiles
from tablewright.plans.customers import segments
from tablewright.plans.properties import acquire
from tablewright.plans.roll import clean, extracts, profile
from tablewright.plans.sales import records
from tests.helpers import physical_plan


def count_plan_nodes(plan: str, node: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "job", [acquire.acquire_properties, acquire.acquire_properties_column_max]
)
def test_acquisition_shuffles_each_large_table_once(
    spark, small_data, without_broadcasts, job
):
    plan = physical_plan(job(spark, small_data))
    assert (
        count_plan_nodes(plan, "Exchange"),
        count_plan_nodes(plan, "BroadcastHashJoin"),
    ) == (3, 7)
    assert "partial_max" in plan and "IsNotNull(latitude)" in plan


@pytest.mark.parametrize(
    "job, pushed",
    [
        (records.sales_of_year, "GreaterThanOrEqual(transactiondate,2017-01-01)"),
        (acquire.acquire_properties, "GreaterThanOrEqual(transactiondate,2017-01-01)"),
        (
            acquire.acquire_properties_per_error,
            "GreaterThanOrEqual(transactiondate,2017-01-01)",
        ),
        (extracts.single_homes, "In(propertylandusetypeid"),
        (extracts.large_parcels, "GreaterThan(calculatedfinishedsquarefeet,1600.0)"),
        (clean.remove_outliers, "LessThan(bathroomcnt"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, small_data, job, pushed):
    assert pushed in physical_plan(job(spark, small_data))


@pytest.mark.parametrize(
    "job", [clean.impute_median, clean.standard_scale, segments.kmeans_predict]
)
def test_applying_fitted_values_needs_no_shuffle_join_or_udf(spark, small_data, job):
    assert not re.search(
        "Exchange|Join|Python|Arrow", physical_plan(job(spark, small_data))
    )


@pytest.mark.parametrize(
    "job", [profile.sort_rows, profile.value_counts, records.train_test_split]
)
def test_ranking_avoids_single_partition_and_window(spark, small_data, job):
    assert not re.search(
        "SinglePartition|Window", physical_plan(job(spark, small_data))
    )


def test_per_cluster_sample_limit_is_applied_before_shuffle(spark, small_data):
    assert (
        count_plan_nodes(
            physical_plan(segments.cluster_scatter(spark, small_data)),
            "WindowGroupLimit",
        )
        == 2
    )


def test_cluster_filter_does_not_recompute_distances(spark, small_data):
    assigned = segments.kmeans_predict(spark, small_data)
    assert (
        physical_plan(assigned.filter("cluster = 3")).count("pow(")
        == physical_plan(assigned).count("pow(")
        > 0
    )


def test_quantile_bounds_are_pushed_down_to_scan(spark, medium_data, monkeypatch):
    plans, original_pin = [], quantiles.pin

    def spy_pin(summary, **options):
        plans.append(physical_plan(summary))
        return original_pin(summary, **options)

    monkeypatch.setattr(quantiles, "pin", spy_pin)
    clean.impute_median(spark, medium_data, ["taxamount"])
    assert (
        "GreaterThanOrEqual(taxamount," in plans[-1]
        and "LessThanOrEqual(taxamount," in plans[-1]
    )
