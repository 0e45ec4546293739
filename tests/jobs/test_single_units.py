"""Tests for classifying single-unit homes when the unit count is missing."""

import os
import re

import pytest

from tablewright.plans.properties import acquire, prepare, prepare_sql
from tablewright.plans.properties.rules import SINGLE_HOME_LAND_USE_IDS
from tablewright.plans.roll import single_units
from tablewright.plans.roll.single_units import (
    classify_units,
    infer_single_unit_parcels,
)
from tablewright.sources.catalog import PROPERTIES, UNIT_COUNTS, read_table, table_path
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    column,
    physical_plan,
    read_pandas,
    rows,
)

SCHEMA = """parcelid bigint, propertylandusetypeid bigint, unitcnt int, bedroomcnt double, bathroomcnt double,
            calculatedfinishedsquarefeet double"""
HOUSE = 261
DUPLEX = 252
EMPTY_LOT = 280
SHOP = 120


def test_every_parcel_is_classified(spark, data_dir):
    result = infer_single_unit_parcels(spark, data_dir)
    assert sorted(column(result, "parcelid")) == sorted(
        read_pandas(data_dir, PROPERTIES).parcelid
    )
    assert None not in column(result, "is_single_unit") + column(
        result, "is_single_unit_home"
    )
    assert None not in column(result, "single_unit")


def test_classifies_single_and_multi_unit_parcels_with_masked_counts(
    spark, medium_data
):
    properties = read_table(spark, medium_data, PROPERTIES)
    masked = properties.withColumnRenamed("unitcnt", "truth").selectExpr(
        "*", "if(pmod(hash(parcelid), 3) = 0, NULL, truth) AS unitcnt"
    )
    classified = (
        classify_units(masked)
        .join(masked.select("parcelid", "truth"), "parcelid")
        .toPandas()
    )
    held_out = classified[classified.unitcnt.isna() & classified.truth.notna()]
    assert held_out.is_single_unit[held_out.truth == 1].mean() > 0.97
    assert held_out.is_single_unit[held_out.truth > 1].mean() < 0.1


@pytest.mark.parametrize(
    "parcel, decision",
    [
        ((HOUSE, 4, 3.0, 2.0, 1500.0), ("reported", False, False)),
        ((HOUSE, None, 3.0, 2.0, float("nan")), ("inferred", True, True)),
        ((DUPLEX, None, 3.0, 2.0, 1500.0), ("inferred", False, False)),
        ((None, None, 3.0, 2.0, 1500.0), ("inferred", True, True)),
        ((None, None, 6.0, 4.0, 3000.0), ("inferred", False, False)),
        ((EMPTY_LOT, None, 0.0, 0.0, None), ("no_dwelling", False, False)),
        ((SHOP, 1, 3.0, 2.0, 1500.0), ("reported", True, False)),
    ],
)
def test_classification_basis_and_flags(table, parcel, decision):
    houses = [(n, HOUSE, 1, 3.0, 2.0, 1500.0) for n in range(1, 31)]
    duplexes = [(n, DUPLEX, 2, 6.0, 4.0, 3000.0) for n in range(31, 61)]
    classified = classify_units(table(SCHEMA, (0, *parcel), *houses, *duplexes)).filter(
        "parcelid = 0"
    )
    assert rows(
        classified.select("basis", "is_single_unit", "is_single_unit_home")
    ) == [decision]


def test_inference_beats_land_use_baseline_on_held_out_site_counts(
    spark, medium_data, tmp_path
):
    counts = read_pandas(medium_data, UNIT_COUNTS)
    counts[::2].astype({"counted_units": "Int32"}).to_parquet(
        table_path(str(tmp_path), UNIT_COUNTS)
    )
    os.symlink(
        table_path(medium_data, PROPERTIES), table_path(str(tmp_path), PROPERTIES)
    )
    labelled = (
        infer_single_unit_parcels(spark, str(tmp_path))
        .toPandas()
        .merge(counts[counts.counted_units >= 0])
    )
    is_correct = labelled.single_unit == (labelled.counted_units == 1)
    is_held_out = labelled.known_single.isna()
    baseline_correct = labelled.propertylandusetypeid.isin(
        SINGLE_HOME_LAND_USE_IDS
    ) == (labelled.counted_units == 1)
    assert is_correct[~is_held_out].all() and is_correct[is_held_out].mean() > max(
        0.9, baseline_correct[is_held_out].mean()
    )


def test_single_unit_preparation_matches_single_home_sql_and_covers_all_parcels(
    spark, data_dir, outputs
):
    result = prepare.prepare_single_unit_properties(spark, data_dir, outputs.folder)
    label_columns = ["parcelid", "known_single", "single_unit"]
    inferred = infer_single_unit_parcels(spark, data_dir).join(
        acquire.acquire_properties(spark, data_dir), "parcelid"
    )
    assert_same_rows(result.select(*label_columns), inferred.select(*label_columns))

    single_unit_ids = (
        ", ".join(map(str, column(result.filter("single_unit"), "parcelid"))) or "NULL"
    )
    land_use_pattern = r"propertylandusetypeid IN \([^)]*\)"
    sql, num_replacements = re.subn(
        land_use_pattern, f"parcelid IN ({single_unit_ids})", prepare_sql.PREPARED_HOMES
    )
    prepared = result.filter("outcome = 'kept'").select(
        *prepare.PREPARED_COLUMNS, "num_columns"
    )
    assert (
        num_replacements
        and outputs.read("prepared_single_units").count() == prepared.count()
    )
    assert_matches_sql(prepared, sql, data_dir)

    parcels = result.collect()
    assert all((row.outcome == "not_single") != row.single_unit for row in parcels)
    assert all(set(row[5:]) == {None} for row in parcels if row.outcome != "kept")
    changes = [row.single_unit - row.land_use_kept for row in parcels]
    assert rows(outputs.read("against_land_use")) == [
        (changes.count(1), changes.count(-1))
    ]


@pytest.mark.parametrize("module", [single_units, prepare])
def test_single_unit_labelling_does_not_broadcast_parcel_tables(
    spark, small_data, monkeypatch, module
):
    plans = []
    original_materialize = module.materialize

    def spy_materialize(parcels):
        plans.append(physical_plan(parcels))
        return original_materialize(parcels)

    monkeypatch.setattr(module, "materialize", spy_materialize)
    prepare.prepare_single_unit_properties(spark, small_data)
    assert re.findall(r"(\w+Join)\nLeft keys \[1\]: \[parcelid#", "".join(plans)) == [
        "SortMergeJoin"
    ]
