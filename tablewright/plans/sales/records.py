"""Jobs that deduplicate, aggregate, assign keys to, split and upsert sales records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators import grouping, ordering, sketches, splits
from tablewright.operators.columns import nan_to_null, set_row_key
from tablewright.operators.filters import filter_by_year
from tablewright.plans.properties.rules import PARCEL_KEY, SALE_ORDER, SALE_YEAR, TARGET
from tablewright.sources.catalog import PROPERTIES, SALES, read_table
from tablewright.sources.keyed import KeyedTable
from tablewright.sources.outputs import Outputs

# Selects the sales for the initial load of the last_sales table.
INITIAL_LOAD_CONDITION = (
    "transactiondate BETWEEN DATE '2017-01-01' AND DATE '2017-09-30'"
)


def sales_of_year(
    spark: SparkSession, data_dir: str, year: int = SALE_YEAR
) -> DataFrame:
    """Return sales with a transaction date in the given year."""
    return nan_to_null(
        filter_by_year(read_table(spark, data_dir, SALES), "transactiondate", year)
    )


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sales, keeping the full latest record for each parcel."""
    return grouping.latest_per_key(
        read_table(spark, data_dir, SALES), PARCEL_KEY, SALE_ORDER
    )


def column_max_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parcel's maximum error and latest sale date, which may come from different rows."""
    return grouping.column_max_per_key(read_table(spark, data_dir, SALES), PARCEL_KEY)


def max_date_per_key_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest transaction date for each distinct (parcel, error) pair."""
    return grouping.max_date_per_key_value(
        read_table(spark, data_dir, SALES), PARCEL_KEY, TARGET, "transactiondate"
    )


def ever_sold_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parcels sold in any year, joined with their maximum error and latest sale date."""
    return nan_to_null(read_table(spark, data_dir, PROPERTIES)).join(
        column_max_per_key(spark, data_dir), PARCEL_KEY
    )


def key_multiplicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each parcel would have after joining sales to properties.

    Sales are aggregated before the join, so the fan-out is never materialized.
    """
    sale_counts_df = grouping.count_rows_per_key(
        read_table(spark, data_dir, SALES), PARCEL_KEY
    )
    return sale_counts_df.join(
        read_table(spark, data_dir, PROPERTIES), PARCEL_KEY, "left_semi"
    )


def approx_frequent_parcels(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Find hot keys: parcels with a large enough share of the sales to skew a join."""
    hot_keys_df = sketches.frequent_keys(
        read_table(spark, data_dir, SALES), PARCEL_KEY, min_share
    )
    return hot_keys_df.withColumnRenamed("num_rows", "estimated_rows")


def assign_row_key(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each sale a zero-based surrogate ``row_key``. Writes ``keyed_sales`` so keys stay stable across reads."""
    indexed_df = ordering.with_parquet_row_index(
        read_table(spark, data_dir, SALES), "row_key"
    )
    return Outputs(spark, output_dir).deliver(
        "keyed_sales", set_row_key(nan_to_null(indexed_df), "row_key")
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically split the sales, which have no primary key, into exactly 80% train and 20% test."""
    return splits.train_test_split(read_table(spark, data_dir, SALES))


def upsert_latest_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_load: str = INITIAL_LOAD_CONDITION,
) -> DataFrame:
    """Store each parcel's latest sale from an initial load, then upsert all earlier, later and undated sales.

    Writes the keyed table ``last_sales``. The job is idempotent: a rerun, even after an interruption,
    skips a committed initial load and leaves already merged rows unchanged.
    """
    sales_df = read_table(spark, data_dir, SALES)
    table = KeyedTable(Outputs(spark, output_dir).table("last_sales"), PARCEL_KEY)
    if table.storage.latest() is None:
        table.merge_latest(sales_df.filter(first_load), SALE_ORDER)
    table.merge_latest(sales_df.filter(f"({first_load}) IS NOT TRUE"), SALE_ORDER)
    return table.read()
