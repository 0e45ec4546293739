"""Commonly requested extracts of the properties table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators import columns, filters
from tablewright.plans.properties.rules import (
    FLOOR_AREA,
    LOCATION,
    PARCEL_KEY,
    REDUNDANT_COLUMNS,
    SINGLE_HOME_LAND_USE_IDS,
    SMALL_HOME_SQUARE_FEET,
)
from tablewright.sources.catalog import PROPERTIES, read_table

COLUMN_ALIASES = {
    PARCEL_KEY: "parcel",
    "fips": "county",
    "bathroomcnt": "bathrooms",
    "bedroomcnt": "bedrooms",
    FLOOR_AREA: "square_feet",
    "yearbuilt": "year_built",
    "taxvaluedollarcnt": "assessed_value",
}


def single_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parcels with a single-home land use type."""
    properties_df = read_table(spark, data_dir, PROPERTIES)
    return columns.nan_to_null(
        filters.filter_isin(
            properties_df, "propertylandusetypeid", SINGLE_HOME_LAND_USE_IDS
        )
    )


def located_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parcels with non-null latitude and longitude."""
    return columns.nan_to_null(
        filters.filter_not_null(read_table(spark, data_dir, PROPERTIES), LOCATION)
    )


def large_parcels(
    spark: SparkSession, data_dir: str, square_feet: float = SMALL_HOME_SQUARE_FEET
) -> DataFrame:
    """Return parcels whose floor area exceeds ``square_feet``, excluding those where it is missing."""
    return columns.nan_to_null(
        filters.filter_by_comparison(
            read_table(spark, data_dir, PROPERTIES), FLOOR_AREA, ">", square_feet
        )
    )


def key_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each parcel's county, room counts, floor area, year built and assessed value."""
    return columns.nan_to_null(
        columns.select_columns(read_table(spark, data_dir, PROPERTIES), COLUMN_ALIASES)
    )


def readable_key_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``key_facts`` with the columns renamed for reporting."""
    return columns.rename_columns(key_facts(spark, data_dir), COLUMN_ALIASES)


def without_redundant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the columns that the analysis does not use."""
    properties_df = read_table(spark, data_dir, PROPERTIES)
    return columns.nan_to_null(
        columns.remove_columns(
            properties_df, set(REDUNDANT_COLUMNS) - {"heatingorsystemdesc"}
        )
    )


def numeric_roll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the numeric columns, with the parcel key set as the row key."""
    numeric_df, _ = columns.split_by_type(
        read_table(spark, data_dir, PROPERTIES), PARCEL_KEY
    )
    return columns.nan_to_null(numeric_df)
