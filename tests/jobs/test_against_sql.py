"""Every job with a fixed result against its statement in DuckDB, on usual, awkward and empty tables."""

from functools import partial

import pytest

from tablewright.concurrency import run_concurrently
from tablewright.plans import flowers, flowers_sql, points, points_sql
from tablewright.plans.customers import prepare as customers
from tablewright.plans.customers import prepare_sql as customers_sql
from tablewright.plans.customers import segments, segments_sql
from tablewright.plans.properties import (
    acquire,
    acquire_sql,
    explore,
    explore_sql,
    prepare,
    prepare_sql,
)
from tablewright.plans.roll import (
    clean,
    clean_sql,
    extracts,
    extracts_sql,
    profile,
    profile_sql,
)
from tablewright.plans.sales import errors, errors_sql, records, records_sql
from tablewright.streaming import customers as customer_streams
from tablewright.streaming import customers_sql as customer_streams_sql
from tablewright.streaming import sales as sales_streams
from tablewright.streaming import sales_sql as sales_streams_sql
from tests.helpers import assert_matches_sql

REFERENCE_SQL_BY_JOB = {
    acquire.acquire_properties: acquire_sql.PARCELS_WITH_LAST_SALE,
    acquire.acquire_properties_per_error: acquire_sql.PARCELS_PER_ERROR,
    acquire.acquire_properties_column_max: acquire_sql.PARCELS_WITH_COLUMN_MAXIMA,
    acquire.cached_acquire: acquire_sql.PARCELS_WITH_LAST_SALE,
    acquire.decode_properties: acquire_sql.DECODED_PARCELS,
    acquire.mark_special_parcels: acquire_sql.PARCELS_WITH_SPECIAL_FLAG,
    prepare.profile_properties: prepare_sql.ACQUIRED_PROFILE,
    prepare.prepare_properties: prepare_sql.PREPARED_HOMES,
    prepare.columns_with_nulls: prepare_sql.REMAINING_NULL_COUNTS,
    prepare.wrangle_properties: prepare_sql.STAGE_SHAPES,
    prepare.split_features_target: prepare_sql.SPLIT_TARGETS,
    prepare.prepare_properties_train_only: prepare_sql.PREPARED_WITH_TRAIN_STATS,
    prepare.apply_saved_preparation: prepare_sql.PREPARED_ROLL,
    explore.explore_properties: explore_sql.TRAIN_COMPARISONS,
    explore.explore_distributions: explore_sql.TRAIN_DISTRIBUTIONS,
    explore.explore_boxplots: explore_sql.TRAIN_BOXPLOTS,
    explore.explore_tax_by_size: explore_sql.ERROR_BY_TAX_AND_SIZE,
    profile.shape: profile_sql.SHAPE,
    profile.column_info: profile_sql.COLUMN_INFO,
    profile.describe_columns: profile_sql.COLUMN_STATISTICS,
    profile.summarize: profile_sql.ROLL_SUMMARY,
    profile.tax_deciles: profile_sql.TAX_DECILES,
    profile.value_counts: profile_sql.RANKED_VALUE_COUNTS,
    profile.value_counts_binned: profile_sql.BINNED_VALUE_COUNTS,
    profile.histogram: profile_sql.HISTOGRAMS,
    profile.nulls_by_col: profile_sql.NULLS_BY_COLUMN,
    profile.nulls_by_row: profile_sql.NULLS_BY_ROW,
    profile.row_null_count: profile_sql.NULLS_PER_PARCEL,
    profile.group_count: profile_sql.PARCELS_BY_CITY_AND_ZONING,
    profile.group_mean: profile_sql.MEANS_BY_POSTAL_AREA,
    profile.column_mean: profile_sql.OVERALL_MEANS,
    profile.sort_rows: profile_sql.PARCELS_BY_TAX,
    clean.drop_sparse_rows: clean_sql.DENSE_PARCELS,
    clean.handle_missing_values: clean_sql.DENSE_ROLL,
    clean.data_prep: clean_sql.RETAINED_VALUE_COUNTS,
    clean.impute_median: clean_sql.FILLED_WITH_MEDIANS,
    clean.impute_most_frequent: clean_sql.FILLED_WITH_MODES,
    clean.impute_mean: clean_sql.FILLED_WITH_MEANS,
    clean.impute_constant: clean_sql.FILLED_WITH_CONSTANTS,
    clean.iqr_bounds: clean_sql.OUTLIER_COUNTS,
    clean.outlier_summary: clean_sql.OUTLIER_STATISTICS,
    clean.add_upper_outlier_columns: clean_sql.UPPER_OUTLIER_DISTANCES,
    clean.add_lower_outlier_columns: clean_sql.LOWER_OUTLIER_DISTANCES,
    clean.remove_outliers: clean_sql.PARCELS_WITHIN_BOUNDS,
    clean.cut_bins: clean_sql.ROOM_BINS,
    clean.min_max_scale: clean_sql.MIN_MAX_SCALED,
    clean.standard_scale: clean_sql.Z_SCORES,
    extracts.single_homes: extracts_sql.SINGLE_HOMES,
    extracts.located_parcels: extracts_sql.PARCELS_WITH_COORDINATES,
    extracts.large_parcels: extracts_sql.LARGE_PARCELS,
    extracts.key_facts: extracts_sql.CORE_ATTRIBUTES,
    extracts.readable_key_facts: extracts_sql.RENAMED_CORE_ATTRIBUTES,
    extracts.without_redundant_columns: extracts_sql.NON_REDUNDANT_COLUMNS,
    extracts.numeric_roll: extracts_sql.NUMERIC_COLUMNS,
    records.sales_of_year: records_sql.SALES_OF_YEAR,
    records.latest_per_key: records_sql.LAST_SALES,
    records.column_max_per_key: records_sql.COLUMN_MAXIMA,
    records.max_date_per_key_value: records_sql.LATEST_DATE_PER_ERROR,
    records.ever_sold_parcels: records_sql.EVER_SOLD_PARCELS,
    records.key_multiplicity: records_sql.ROWS_PER_PARCEL,
    records.approx_frequent_parcels: records_sql.FREQUENT_PARCELS,
    records.upsert_latest_sales: records_sql.MERGED_LAST_SALES,
    errors.exact_quantiles: errors_sql.ERROR_QUANTILES,
    errors.levene_test: errors_sql.COUNTY_VARIANCES,
    errors.welch_ttest: errors_sql.COUNTY_MEANS,
    errors.compare_cohorts: errors_sql.COHORT_COMPARISONS,
    errors.compare_cities_to_rest: errors_sql.CITY_VS_REST_COMPARISONS,
    errors.boxplot_stats: errors_sql.CITY_BOXPLOTS,
    errors.scatter_density: errors_sql.ERROR_BY_ROOMS,
    customers.keyed_customers: customers_sql.ALL_CUSTOMERS,
    customers.head_rows: customers_sql.FIRST_CUSTOMERS,
    customers.summarize_customers: customers_sql.CUSTOMER_SUMMARY,
    customers.outlier_distances: customers_sql.OUTLIER_DISTANCES,
    customers.unremarkable_customers: customers_sql.CUSTOMERS_WITHIN_BOUNDS,
    customers.train_validate_test_split: customers_sql.SPLIT_CUSTOMERS,
    customers.one_hot_encode: customers_sql.GENDER_ONE_HOT,
    customers.prepare_customers: customers_sql.PREPARED_CUSTOMERS,
    segments.kmeans_predict: segments_sql.NEAREST_SEGMENTS,
    segments.cluster_scatter: segments_sql.SEGMENT_SAMPLES,
    flowers.sample_n: flowers_sql.FLOWER_SAMPLE,
    flowers.cluster_centroids: flowers_sql.PROPOSED_CLUSTERS,
    points.read_points_csv: points_sql.PARSED_POINTS,
    sales_streams.stream_acquire_properties: sales_streams_sql.SOLD_PARCELS,
    sales_streams.stream_monthly_error: sales_streams_sql.MONTHLY_ERROR,
    sales_streams.stream_welch_ttest: sales_streams_sql.MEAN_COMPARISONS,
    sales_streams.stream_outlier_flags: sales_streams_sql.FLAGGED_SALES,
    customer_streams.stream_assign_segments: customer_streams_sql.LABELLED_CUSTOMERS,
}


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_sql(spark, small_data, awkward_data, empty_data, job):
    def check(data_dir):
        try:
            assert_matches_sql(
                job(spark, data_dir), REFERENCE_SQL_BY_JOB[job], data_dir
            )
        except Exception as failure:
            failure.add_note(f"on the tables in {data_dir}")
            raise

    # Running side by side is quicker, and shows that two runs of a job do not disturb each other.
    run_concurrently(
        spark,
        *(
            partial(check, data_dir)
            for data_dir in (small_data, awkward_data, empty_data)
        ),
    )


@pytest.mark.parametrize(
    "job",
    [
        acquire.acquire_properties,
        acquire.acquire_properties_per_error,
        errors.boxplot_stats,
        errors.welch_ttest,
        sales_streams.stream_monthly_error,
    ],
    ids=lambda job: job.__name__,
)
def test_job_matches_sql_when_tables_are_too_large_to_broadcast(
    spark, medium_data, without_broadcasts, job
):
    assert_matches_sql(job(spark, medium_data), REFERENCE_SQL_BY_JOB[job], medium_data)
