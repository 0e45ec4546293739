"""Distribution of the estimation error and comparisons across cohorts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators import charts, cohorts
from tablewright.operators.filters import filter_not_null
from tablewright.operators.joins import join_skewed
from tablewright.operators.quantiles import column_quantiles
from tablewright.plans.properties.rules import COMPARISONS, PARCEL_KEY, TARGET
from tablewright.plans.sales.records import latest_per_key
from tablewright.sources.catalog import PROPERTIES, SALES, read_table
from tablewright.workspace import create_constant_table, pin, temporary_copy

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def exact_quantiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute exact quantiles of the error across all sales."""
    quantiles = column_quantiles(
        read_table(spark, data_dir, SALES), [TARGET], [pct / 100 for pct in percents]
    )[TARGET]
    rows = [
        (pct, quantiles.num_values, value)
        for pct, value in zip(percents, quantiles.values)
    ]
    return create_constant_table(
        spark, rows, "pct int, num_values bigint, quantile_value double"
    )


def levene_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Levene's test for equal error variance across counties."""
    with temporary_copy(
        _read_errors_with_attributes(spark, data_dir, ["fips"])
    ) as errors_df:
        return cohorts.levene_test(errors_df, "fips", TARGET)


def welch_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test on the mean error for each pair of counties."""
    return cohorts.welch_between_groups(
        _read_errors_with_attributes(spark, data_dir, ["fips"]), "fips", TARGET
    )


def compare_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the error variance and mean differ by county, bathroom count and bedroom count, using all sales."""
    with temporary_copy(
        _read_errors_with_attributes(
            spark, data_dir, [comparison.column for comparison in COMPARISONS]
        )
    ) as errors_df:
        return cohorts.compare_cohorts(errors_df, TARGET, COMPARISONS)


def compare_cities_to_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each city for biased estimates with a one-vs-rest Welch's t-test on the error of each parcel's latest sale."""
    parcel_cities_df = read_table(spark, data_dir, PROPERTIES).select(
        PARCEL_KEY, "regionidcity"
    )
    return cohorts.welch_against_rest(
        latest_per_key(spark, data_dir).join(parcel_cities_df, PARCEL_KEY),
        "regionidcity",
        TARGET,
    )


def boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of the error per city."""
    with temporary_copy(
        _read_errors_with_attributes(spark, data_dir, ["regionidcity"])
    ) as errors_df:
        return pin(charts.boxplot_stats(errors_df, ["regionidcity"], TARGET))


def scatter_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 2D histograms of the error against bathroom count and against bedroom count."""
    room_columns = ["bathroomcnt", "bedroomcnt"]
    with temporary_copy(
        _read_errors_with_attributes(spark, data_dir, room_columns)
    ) as errors_df:
        return pin(charts.scatter_density(errors_df, room_columns, TARGET))


def join_errors_with_attributes(
    sales_df: DataFrame, properties_df: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Join each sale's error to its parcel's attributes, dropping sales with a missing error or no matching parcel."""
    errors_df = filter_not_null(sales_df, [PARCEL_KEY, TARGET]).select(
        PARCEL_KEY, TARGET
    )
    return join_skewed(
        errors_df, properties_df.select(PARCEL_KEY, *attributes), [PARCEL_KEY]
    ).drop(PARCEL_KEY)


def _read_errors_with_attributes(
    spark: SparkSession, data_dir: str, attributes: Sequence[str]
) -> DataFrame:
    return join_errors_with_attributes(
        read_table(spark, data_dir, SALES),
        read_table(spark, data_dir, PROPERTIES),
        attributes,
    )
