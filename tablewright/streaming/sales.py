"""Streaming jobs that incrementally update output tables from the sales stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.cohorts import COHORT_KEYS, cohort_values, welch_by_question
from tablewright.operators.filters import year_condition
from tablewright.operators.grouping import latest_per_key
from tablewright.operators.joins import decode, join_skewed
from tablewright.operators.moments import SAMPLE_STDDEV, group_moments
from tablewright.operators.outliers import IqrBounds, fit_iqr_bounds, flag_outliers
from tablewright.plans.properties.acquire import sold_since_condition, read_lookup_table
from tablewright.plans.properties.rules import (
    COMPARISONS,
    LOCATION,
    PARCEL_KEY,
    SALE_ORDER,
    SALE_YEAR,
    TARGET,
)
from tablewright.plans.roll.extracts import located_parcels
from tablewright.plans.sales.errors import join_errors_with_attributes
from tablewright.sources.catalog import PROPERTIES, SALES, read_table, stream_table
from tablewright.sources.keyed import KeyedTable
from tablewright.sources.outputs import Outputs
from tablewright.streaming import sinks
from tablewright.workspace import temporary_copy


def stream_acquire_properties(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    year: int = SALE_YEAR,
) -> DataFrame:
    """Maintain the keyed table ``sold_parcels``: parcels with coordinates whose latest sale is in ``year``.

    The streaming state holds each parcel's latest sale, even if it is after ``year``, so a
    late-arriving older sale cannot reinsert a deleted parcel. Each micro-batch writes only the
    current state of the parcels it affects, which makes replays idempotent.
    """
    outputs = Outputs(spark, output_dir)
    table = KeyedTable(outputs.table("sold_parcels"), PARCEL_KEY)
    land_uses = read_lookup_table(spark, data_dir, "propertylandusetype")
    parcels = decode(located_parcels(spark, data_dir), [land_uses])
    parcels = parcels.select(PARCEL_KEY, "fips", *LOCATION, "propertylandusedesc")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch so state is updated exactly once and Spark knows if it is small enough to broadcast.
        with temporary_copy(batch_df) as updates_df:
            delete_condition = (
                f"NOT {year_condition(updates_df, 'transactiondate', year)}"
            )
            table.apply(
                updates_df.join(parcels, PARCEL_KEY),
                remove_where=delete_condition,
                batch_id=batch_id,
            )

    # Sales before the year can neither insert a parcel nor supersede a sale that did, so they need no state.
    recent_sales = stream_table(spark, data_dir, SALES).filter(
        sold_since_condition(year)
    )
    sinks.for_each_batch(
        latest_per_key(recent_sales, PARCEL_KEY, SALE_ORDER),
        upsert_batch,
        outputs,
        "sold_parcels",
        interval,
    )
    return table.read()


def stream_monthly_error(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain ``monthly_error``: log error statistics and null counts by sale month and county."""
    keys = ["sale_month", "fips"]
    counties = read_table(spark, data_dir, PROPERTIES).select(PARCEL_KEY, "fips")
    dated_sales = stream_table(spark, data_dir, SALES).filter(
        "transactiondate IS NOT NULL"
    )
    sales = dated_sales.selectExpr(
        PARCEL_KEY, TARGET, "trunc(transactiondate, 'month') AS sale_month"
    )

    def compute_moments(batch_df: DataFrame) -> DataFrame:
        return group_moments(
            join_skewed(batch_df, counties, [PARCEL_KEY], "left"), keys, TARGET
        )

    def build_report(moments: DataFrame) -> DataFrame:
        return moments.selectExpr(
            *keys,
            "num_rows",
            "num_rows - num_values AS num_missing",
            "mean_value",
            f"{SAMPLE_STDDEV} AS std_value",
            "min_value",
            "max_value",
        )

    return sinks.maintain_running_statistics(
        sales,
        compute_moments,
        keys,
        build_report,
        Outputs(spark, output_dir),
        "monthly_error",
        interval,
    )


def stream_welch_ttest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain ``mean_comparisons``: Welch's t-tests of the mean log error by county, bathrooms and bedrooms."""
    properties = read_table(spark, data_dir, PROPERTIES)
    comparison_columns = [comparison.column for comparison in COMPARISONS]

    def compute_moments(batch_df: DataFrame) -> DataFrame:
        values = cohort_values(
            join_errors_with_attributes(batch_df, properties, comparison_columns),
            TARGET,
            COMPARISONS,
        )
        return group_moments(values, COHORT_KEYS, "value")

    def build_report(moments: DataFrame) -> DataFrame:
        return welch_by_question(moments, COMPARISONS)

    sales = stream_table(spark, data_dir, SALES)
    outputs = Outputs(spark, output_dir)
    return sinks.maintain_running_statistics(
        sales,
        compute_moments,
        COHORT_KEYS,
        build_report,
        outputs,
        "mean_comparisons",
        interval,
    )


def stream_outlier_flags(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    year: int = SALE_YEAR,
) -> DataFrame:
    """Append sales from ``year`` onward to ``flagged_sales`` if their log error is outside the IQR bounds.

    The bounds are fitted on earlier sales and saved as ``fences`` before the first micro-batch.
    A restarted stream reuses them.
    """
    outputs = Outputs(spark, output_dir)
    if not outputs.has("fences"):
        historical_sales = read_table(spark, data_dir, SALES).filter(
            f"NOT {sold_since_condition(year)}"
        )
        outputs.save_model("fences", fit_iqr_bounds(historical_sales, [TARGET])[0])
    recent_sales = stream_table(spark, data_dir, SALES).filter(
        sold_since_condition(year)
    )
    flagged_sales = flag_outliers(recent_sales, outputs.load_model("fences", IqrBounds))
    return sinks.append_rows(flagged_sales, outputs, "flagged_sales", interval)
