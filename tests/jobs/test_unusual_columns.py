"""Tests for jobs on tables with mostly null or high-cardinality columns."""

import os
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tablewright.concurrency import run_concurrently
from tablewright.plans.customers import prepare as customers
from tablewright.plans.customers import prepare_sql as customers_sql
from tablewright.plans.customers import segments
from tablewright.plans.properties import explore, explore_sql, prepare, prepare_sql
from tablewright.sources.catalog import (
    CUSTOMERS,
    PROPERTIES,
    SALES,
    SCHEMAS,
    table_path,
)
from tests.helpers import assert_matches_sql


def write_with_modified_column(
    source_dir: str, target_dir, name: str, column: str, transform
) -> str:
    target_dir.mkdir()
    for other_table in SCHEMAS.keys() - {name}:
        os.symlink(
            table_path(source_dir, other_table),
            table_path(str(target_dir), other_table),
        )
    table = pq.read_table(table_path(source_dir, name))
    modified = table.set_column(
        table.column_names.index(column), column, transform(table[column])
    )
    pq.write_table(modified, table_path(str(target_dir), name))
    return str(target_dir)


def mostly_null(values: pa.ChunkedArray) -> pa.ChunkedArray:
    return pc.if_else(np.arange(len(values)) % 4 == 0, values, None)


def test_sparse_target_is_null_in_all_outputs(spark, small_data, tmp_path, outputs):
    data_dir = write_with_modified_column(
        small_data, tmp_path / "data", SALES, "logerror", mostly_null
    )
    result = prepare.split_features_target(spark, data_dir, outputs.folder)
    assert_matches_sql(result, prepare_sql.SPLIT_TARGETS, data_dir)
    for suffix in ("", "_features", "_target"):
        assert (
            sum(
                outputs.read(name + suffix).count()
                for name in ("train", "validate", "test")
            )
            == result.count()
            > 0
        )
    comparisons = explore.explore_properties(spark, data_dir, outputs.folder)
    assert_matches_sql(comparisons, explore_sql.TRAIN_COMPARISONS, data_dir)
    assert {
        row.train_rows
        for row in explore.regress_error(spark, data_dir, outputs.folder).collect()
    } == {0}


def test_prepare_properties_handles_any_sparse_property_column(
    spark, small_data, tmp_path
):
    def check_sparse_column(column: str) -> None:
        data_dir = write_with_modified_column(
            small_data, tmp_path / column, PROPERTIES, column, mostly_null
        )
        assert_matches_sql(
            prepare.prepare_properties(spark, data_dir),
            prepare_sql.PREPARED_HOMES,
            data_dir,
        )

    property_columns = [
        column
        for column in prepare.PREPARED_COLUMNS[1:]
        if f" {column} " in SCHEMAS[PROPERTIES]
    ]
    run_concurrently(
        spark, *(partial(check_sparse_column, column) for column in property_columns)
    )


@pytest.fixture(scope="module")
def many_genders(medium_data, tmp_path_factory):
    def make_categories(values: pa.ChunkedArray) -> pa.Array:
        return pa.array(f"g{i % 2500}" for i in range(len(values)))

    return write_with_modified_column(
        medium_data,
        tmp_path_factory.mktemp("genders") / "data",
        CUSTOMERS,
        "gender",
        make_categories,
    )


def test_one_hot_encodes_high_cardinality_column(spark, many_genders, outputs):
    long_df = customers.one_hot_encode(spark, many_genders, outputs.folder)
    assert tuple(long_df.selectExpr("count(*)", "sum(indicator)").first()) == (
        10_000 * 2499,
        10_000 - 4,
    )
    encoded = outputs.read("encoded")
    assert (
        len(encoded.columns) == 4 + 2499
        and encoded.selectExpr("sum(gender_g2499)").first()[0] == 4
    )


def test_prepares_and_segments_customers_with_high_cardinality_column(
    spark, many_genders
):
    prepared, segmented, held_out = run_concurrently(
        spark,
        partial(customers.prepare_customers, spark, many_genders),
        partial(segments.segment_customers, spark, many_genders),
        partial(segments.segment_customers_holdout, spark, many_genders),
    )
    assert_matches_sql(prepared, customers_sql.PREPARED_CUSTOMERS, many_genders)
    assert (segmented.count(), held_out.count()) == (10_000, 9)
