"""Tests for the outputs that jobs write and for resuming from those outputs."""

import math

import pytest

from tablewright.operators.cleaning import CleaningModel
from tablewright.operators.columns import nan_to_null
from tablewright.plans.customers import prepare as customers
from tablewright.plans.properties import acquire, explore, prepare
from tablewright.plans.roll import clean, profile
from tablewright.plans.sales import records
from tablewright.sources.catalog import PROPERTIES, SALES, read_table
from tests.helpers import assert_same_rows, column, read_pandas, rows

SPLIT_NAMES = ("train", "validate", "test")
MISSING_DATA_DIR = "/no/such/folder"


def test_cache_hit_does_not_read_source_tables(spark, small_data, outputs, caplog):
    first_run = acquire.cached_acquire(spark, small_data, outputs.folder)
    assert_same_rows(
        acquire.cached_acquire(spark, MISSING_DATA_DIR, outputs.folder), first_run
    )
    assert f"made from {small_data} and not from {MISSING_DATA_DIR}" in caplog.text


def test_refresh_rereads_source_tables(spark, small_data, empty_data, outputs):
    assert acquire.cached_acquire(spark, empty_data, outputs.folder).isEmpty()
    assert not acquire.cached_acquire(
        spark, small_data, outputs.folder, refresh=True
    ).isEmpty()


def test_prepare_properties_uses_refreshed_acquisition(
    spark, small_data, empty_data, outputs
):
    acquire.refresh_acquisition(spark, empty_data, outputs.folder)
    acquire.refresh_acquisition(spark, small_data, outputs.folder)
    assert not prepare.prepare_properties(
        spark, MISSING_DATA_DIR, outputs.folder
    ).isEmpty()


def test_wrangle_properties_resumes_from_cache_and_overwrites_output(
    spark, small_data, outputs
):
    stages = prepare.wrangle_properties(spark, small_data, outputs.folder).collect()
    assert (
        prepare.wrangle_properties(spark, MISSING_DATA_DIR, outputs.folder).collect()
        == stages
    )
    wrangled = outputs.read("wrangled")
    last_stage = stages[-1]
    assert (wrangled.count(), ",".join(sorted(wrangled.columns))) == (
        last_stage.num_rows,
        last_stage.column_names,
    )
    assert (
        sum(column(outputs.read("columns_with_nulls"), "num_rows_missing"))
        == last_stage.null_cells
    )


def test_prepared_table_excludes_dropped_columns(spark, awkward_data, outputs):
    result = prepare.prepare_properties(spark, awkward_data, outputs.folder)
    assert set(column(result, "landtaxvaluedollarcnt")) == {None}
    assert "landtaxvaluedollarcnt" not in outputs.read("prepared").columns
    assert set(column(result, "num_columns")) == {len(outputs.read("prepared").columns)}


def test_splits_have_features_and_target_and_match_exploration_sizes(
    spark, small_data, outputs
):
    result = prepare.split_features_target(spark, small_data, outputs.folder)
    for name in SPLIT_NAMES:
        split_df = outputs.read(name)
        assert_same_rows(
            outputs.read(f"{name}_target"),
            result.filter(result["split"] == name).drop("split"),
        )
        assert_same_rows(outputs.read(f"{name}_features"), split_df.drop("logerror"))
    explore.explore_properties(spark, MISSING_DATA_DIR, outputs.folder)
    assert_same_rows(outputs.read("set_sizes"), result.groupBy("split").count())


def test_cleaning_fitted_on_train_gives_all_splits_same_columns(
    spark, small_data, outputs
):
    result = prepare.prepare_properties_train_only(spark, small_data, outputs.folder)
    assert len({tuple(outputs.read(name).columns) for name in SPLIT_NAMES}) == 1
    assert sum(outputs.read(name).count() for name in SPLIT_NAMES) == result.count()


def test_saved_cleaning_model_reapplies_using_only_properties_table(
    spark, small_data, outputs
):
    first_run = prepare.apply_saved_preparation(spark, small_data, outputs.folder)
    model = outputs.load_model("cleaning", CleaningModel)
    assert_same_rows(
        prepare.prepare_roll(read_table(spark, small_data, PROPERTIES), model),
        first_run,
    )


def test_profile_properties_writes_reports(spark, small_data, outputs):
    num_rows = (
        prepare.profile_properties(spark, small_data, outputs.folder).first().num_rows
    )
    assert outputs.read("column_types").count() == 41
    assert column(outputs.read("rows_per_parcel"), "num_rows") == [1] * num_rows
    assert sum(column(outputs.read("nulls_by_row"), "num_rows")) == num_rows
    assert (
        sum(
            column(
                outputs.read("histograms").filter("column_name = 'latitude'"),
                "num_rows",
            )
        )
        == num_rows
    )


def test_column_info_writes_columns_by_type(spark, small_data, outputs):
    profile.column_info(spark, small_data, outputs.folder)
    string_columns = ["propertycountylandusecode", "propertyzoningdesc"]
    assert outputs.read("categorical_columns").columns == ["parcelid", *string_columns]
    assert outputs.read("numeric_columns").columns == list(
        read_pandas(small_data, PROPERTIES).select_dtypes("number")
    )


def test_by_statistic_output_matches_pandas_describe(spark, small_data, outputs):
    profile.describe_columns(spark, small_data, outputs.folder)
    expected = read_pandas(small_data, PROPERTIES).taxamount.describe()
    assert_same_rows(
        outputs.read("by_statistic").select("statistic", "taxamount"),
        list(expected.items()),
    )


def test_dropping_sparse_columns_preserves_column_order(spark, awkward_data, outputs):
    properties = read_pandas(awkward_data, PROPERTIES)
    dense_columns = [
        name for name in properties if properties[name].count() >= len(properties) / 2
    ]
    clean.handle_missing_values(spark, awkward_data, outputs.folder)
    assert outputs.read("dense").columns == dense_columns
    dense_df = clean.drop_sparse_columns(spark, awkward_data)
    assert (dense_df.columns, dense_df.count()) == (dense_columns, len(properties))


def test_data_prep_rejects_unknown_column(spark, small_data):
    with pytest.raises(KeyError, match="bathrooms"):
        clean.data_prep(spark, small_data, remove=["id", "bathrooms"])


def test_prepared_customer_splits_share_indicator_columns(spark, awkward_data, outputs):
    result = customers.prepare_customers(spark, awkward_data, outputs.folder)
    (columns,) = {tuple(outputs.read(name).columns) for name in SPLIT_NAMES}
    assert "gender" not in columns and "gender_Male" in columns
    for name in SPLIT_NAMES:
        expected = result.filter(result["split"] == name).drop("split", "gender_column")
        assert_same_rows(outputs.read(f"{name}_scaled"), expected)
    assert_same_rows(outputs.read("set_sizes"), result.groupBy("split").count())


def test_one_hot_wide_format_matches_long_format(spark, awkward_data, outputs):
    long = customers.one_hot_encode(spark, awkward_data, outputs.folder).toPandas()
    wide = (
        outputs.read("encoded")
        .toPandas()
        .set_index("customer_id")
        .sort_index()
        .drop(columns=customers.NUMERIC_FEATURES)
    )
    assert (
        long.pivot(index="customer_id", columns="column_name").to_numpy()
        == wide.to_numpy()
    ).all()


def test_summarize_customers_writes_reports(spark, small_data, outputs):
    customers.summarize_customers(spark, small_data, outputs.folder)
    assert [
        outputs.read(name).count()
        for name in ("column_types", "first_rows", "histograms")
    ] == [4, 3, 30]


@pytest.mark.parametrize(
    "job", [customers.train_validate_test_split, clean.min_max_scale]
)
def test_split_jobs_write_three_splits(spark, small_data, outputs, job):
    result = job(spark, small_data, outputs.folder)
    for name in SPLIT_NAMES:
        assert_same_rows(
            outputs.read(name), result.filter(result["split"] == name).drop("split")
        )


def test_row_keys_are_contiguous_from_zero_and_stable(spark, data_dir, outputs):
    keyed = records.assign_row_key(spark, data_dir, outputs.folder)
    sales = rows(nan_to_null(read_table(spark, data_dir, SALES)))
    assert sorted(column(keyed, "row_key")) == list(range(len(sales)))
    assert_same_rows(keyed.drop("row_key"), sales)
    assert_same_rows(outputs.read("keyed_sales"), keyed)


def test_sales_split_has_exact_sizes_and_preserves_rows(spark, data_dir):
    result = records.train_test_split(spark, data_dir)
    sales = rows(nan_to_null(read_table(spark, data_dir, SALES)))
    assert_same_rows(result.drop("split"), sales)
    assert column(result, "split").count("test") == math.ceil(len(sales) / 5)


def test_resumed_upsert_skips_initial_load(spark, small_data, outputs):
    first_run = rows(records.upsert_latest_sales(spark, small_data, outputs.folder))
    assert_same_rows(
        records.upsert_latest_sales(spark, small_data, outputs.folder), first_run
    )
    assert outputs.table("last_sales").current().number == 3
