"""Profiling jobs on the properties table: schema, summary statistics, value counts and missing values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators import (
    charts,
    counts,
    describe,
    grouping,
    missing,
    ordering,
    profile,
    sketches,
)
from tablewright.operators.columns import numeric_columns, split_by_type
from tablewright.operators.quantiles import group_quantiles
from tablewright.plans.properties.rules import FLOOR_AREA, PARCEL_KEY
from tablewright.sources.catalog import (
    PROPERTIES,
    read_with_inferred_schema,
    read_table,
)
from tablewright.sources.outputs import Outputs

CATEGORICAL_COLUMNS = ["fips", "propertycountylandusecode", "propertyzoningdesc"]
MEAN_AGGREGATES = {
    "mean_square_feet": FLOOR_AREA,
    "mean_tax_value": "taxvaluedollarcnt",
    "mean_tax_amount": "taxamount",
}


def shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of the properties table."""
    return profile.shape(read_with_inferred_schema(spark, data_dir, PROPERTIES))


def column_info(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each column's position, stored data type and non-null count, along with the table's shape.

    Writes ``numeric_columns`` and ``categorical_columns``, each with the parcel key.
    """
    properties_df = read_with_inferred_schema(spark, data_dir, PROPERTIES)
    numeric_df, categorical_df = split_by_type(properties_df, PARCEL_KEY)
    Outputs(spark, output_dir).deliver_all(
        numeric_columns=numeric_df, categorical_columns=categorical_df
    )
    return profile.column_info(properties_df)


def describe_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each numeric column.

    Writes ``by_statistic``, the same table transposed to one row per statistic.
    """
    stats_df = describe.describe(read_table(spark, data_dir, PROPERTIES))
    Outputs(spark, output_dir).deliver(
        "by_statistic", describe.transpose_description(stats_df)
    )
    return stats_df


def summarize(spark: SparkSession, data_dir: str, table: str = PROPERTIES) -> DataFrame:
    """Profile a table: counts, summary statistics, value counts and missing values by column and by row."""
    return profile.summarize(read_with_inferred_schema(spark, data_dir, table))


def tax_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact deciles of the tax amount per county."""
    deciles = [i / 10 for i in range(1, 10)]
    return group_quantiles(
        read_table(spark, data_dir, PROPERTIES), ["fips"], "taxamount", deciles
    )


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of each numeric column in a single pass, with a rank error of at most 0.1%."""
    properties_df = read_table(spark, data_dir, PROPERTIES)
    return sketches.approx_quartiles(
        properties_df, numeric_columns(properties_df), rank_error=0.001
    )


def approx_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality, to decide which are suitable for value counts or encoding."""
    return sketches.approx_level_counts(read_table(spark, data_dir, PROPERTIES))


def approx_boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of the tax amount per ZIP code, using quartiles with at most 1% rank error."""
    properties_df = read_table(spark, data_dir, PROPERTIES)
    return charts.boxplot_stats(
        properties_df, ["regionidzip"], "taxamount", sketches.approx_group_quartiles
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts and frequency ranks for the county, county land use code and zoning columns."""
    return counts.ranked_value_counts(
        read_table(spark, data_dir, PROPERTIES), CATEGORICAL_COLUMNS
    )


def value_counts_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values of each numeric column in ten equal-width, right-closed bins."""
    return counts.binned_value_counts(read_table(spark, data_dir, PROPERTIES))


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a ten-bin histogram for each numeric column."""
    return counts.histogram(read_table(spark, data_dir, PROPERTIES))


def nulls_by_col(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column, ranked from most to fewest."""
    return profile.nulls_by_col(read_table(spark, data_dir, PROPERTIES))


def nulls_by_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count parcels grouped by their number of missing values."""
    return profile.nulls_by_row(read_table(spark, data_dir, PROPERTIES))


def row_null_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of missing values for each parcel."""
    missing_counts_df = missing.with_missing_counts(
        read_table(spark, data_dir, PROPERTIES)
    )
    return missing_counts_df.select(
        PARCEL_KEY, "num_cols_missing", "percent_cols_missing"
    )


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count parcels by city and zoning."""
    return grouping.group_count(
        read_table(spark, data_dir, PROPERTIES), ["regionidcity", "propertyzoningdesc"]
    )


def group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean floor area, assessed value and tax per ZIP code."""
    return grouping.group_mean(
        read_table(spark, data_dir, PROPERTIES), ["regionidzip"], MEAN_AGGREGATES
    )


def column_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean floor area, assessed value and tax across all parcels."""
    return grouping.group_mean(
        read_table(spark, data_dir, PROPERTIES), [], MEAN_AGGREGATES
    )


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parcel's sort position by tax amount, descending with nulls last."""
    taxes_df = read_table(spark, data_dir, PROPERTIES).select(PARCEL_KEY, "taxamount")
    return ordering.sort_rows(taxes_df, "taxamount", PARCEL_KEY)
