"""Classify parcels as single-unit homes when the unit count may be missing.

Some counties rarely report unit counts, so filtering on ``unitcnt = 1`` would drop most of their homes.
The properties table also reports one unit for vacant lots and apartment buildings. An on-site count
therefore takes precedence where available, and other parcels are inferred from similar visited parcels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.functions.sql import to_column_map, is_in, aliased_columns
from tablewright.operators.columns import nan_to_null
from tablewright.operators.joins import join_group_stats
from tablewright.plans.properties.rules import (
    FLOOR_AREA,
    PARCEL_KEY,
    SINGLE_HOME_LAND_USE_IDS,
)
from tablewright.sources.catalog import PROPERTIES, UNIT_COUNTS, read_table
from tablewright.workspace import materialize, pin

# Binned features for grouping similar parcels; -1 means unknown. Floor area uses log2 bins of width 0.5.
FEATURE_BANDS = {
    "use_band": "coalesce(propertylandusetypeid, -1)",
    "bedroom_band": "floor(least(coalesce(bedroomcnt, -1), 8))",
    "bathroom_band": "floor(least(coalesce(bathroomcnt, -1), 6))",
    "area_band": f"if({FLOOR_AREA} >= 1, floor(2 * log2({FLOOR_AREA})), -1)",
}

# Grouping keys from least to most informative: size, land use, then both.
GROUPING_LEVELS = [
    ["bedroom_band", "bathroom_band", "area_band"],
    ["use_band"],
    list(FEATURE_BANDS),
]

# Grouping keys for visited parcels: start with land use, then add the reported unit count, then size.
VISITED_GROUPING_LEVELS = [
    ["use_band"],
    ["use_band", "unit_band"],
    ["use_band", "unit_band", "area_band"],
    ["unit_band", *FEATURE_BANDS],
]

# Pseudo-count given to the previous level's estimate, so that small groups have little effect on it.
PRIOR_WEIGHT = 5

_EVIDENCE_COLUMNS = [
    PARCEL_KEY,
    "propertylandusetypeid",
    "unitcnt",
    "single_unit_chance",
    "basis",
    "is_single_unit",
    "is_single_unit_home",
]


def infer_single_unit_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag parcels with exactly one dwelling, using the on-site count or falling back to rooms, size and land use.

    ``single_unit`` is the final classification. ``known_single`` is the on-site result (null if there is none),
    and ``counted_chance`` is the smoothed single-unit rate among similar visited parcels. The other columns
    come from the properties table alone and determine the prior for that rate; see ``classify_units``.
    """
    visits_df = read_table(spark, data_dir, UNIT_COUNTS).filter("counted_units >= 0")
    # Force a sort-merge join to avoid an auto-broadcast: the visits are many times larger in memory than on disk.
    labels_df = visits_df.selectExpr(
        PARCEL_KEY, "counted_units = 1 AS known_single"
    ).hint("merge")
    parcels_df = _classify_from_roll(read_table(spark, data_dir, PROPERTIES)).join(
        labels_df, PARCEL_KEY, "left"
    )
    parcels_df = materialize(
        parcels_df.selectExpr("*", "least(coalesce(unitcnt, -1), 5) AS unit_band")
    )
    prior_expr = "if(is_single_unit_home, 0.9D, 0.1D)"
    scored_df = _with_smoothed_rate(
        parcels_df,
        "known_single",
        VISITED_GROUPING_LEVELS,
        prior_expr,
        "counted_chance",
    )
    return scored_df.selectExpr(
        *_EVIDENCE_COLUMNS,
        "known_single",
        "counted_chance",
        "coalesce(known_single, counted_chance >= 0.5) AS single_unit",
    )


def classify_units(properties_df: DataFrame) -> DataFrame:
    """Classify each parcel using only the properties table, and include the supporting evidence.

    ``single_unit_chance`` is the smoothed single-unit rate among similar parcels with a reported unit count.
    ``basis`` is ``reported`` if the parcel has a unit count, ``no_dwelling`` if it has no rooms, floor area
    or single-home land use, and ``inferred`` otherwise. ``is_single_unit`` is derived from these.
    ``is_single_unit_home`` also excludes other land uses, such as shops and vacant lots.
    """
    return _classify_from_roll(properties_df).select(*_EVIDENCE_COLUMNS)


def _classify_from_roll(properties_df: DataFrame) -> DataFrame:
    parcels_df = nan_to_null(properties_df).withColumns(to_column_map(FEATURE_BANDS))
    parcels_df = _with_smoothed_rate(
        parcels_df, "unitcnt = 1", GROUPING_LEVELS, "0.5D", "single_unit_chance"
    )
    has_home_land_use = is_in("use_band", SINGLE_HOME_LAND_USE_IDS)
    has_building = (
        f"coalesce(greatest(bedroomcnt, bathroomcnt, {FLOOR_AREA}) > 0, false)"
    )
    basis_cases = f"CASE WHEN unitcnt IS NOT NULL THEN 'reported' WHEN {has_home_land_use} OR {has_building} THEN 'inferred'"
    return (
        parcels_df.selectExpr("*", f"{basis_cases} ELSE 'no_dwelling' END AS basis")
        .selectExpr(
            "*",
            "coalesce(unitcnt = 1, basis = 'inferred' AND single_unit_chance >= 0.5) AS is_single_unit",
        )
        .selectExpr(
            "*",
            f"is_single_unit AND ({has_home_land_use} OR (use_band = -1 AND {has_building})) AS is_single_unit_home",
        )
        .select(*_EVIDENCE_COLUMNS, *FEATURE_BANDS)
    )


def _with_smoothed_rate(
    df: DataFrame,
    label_expr: str,
    grouping_levels: list[list[str]],
    prior_expr: str,
    name: str,
) -> DataFrame:
    """Add the smoothed rate at which ``label_expr`` is true among similar parcels, updating the prior at each level."""
    labeled_groups = df.filter(f"({label_expr}) IS NOT NULL").groupBy(
        *grouping_levels[-1]
    )
    counts_df = pin(
        labeled_groups.agg(
            *aliased_columns(counted="count(*)", singles=f"count_if({label_expr})")
        )
    )
    df = df.selectExpr("*", f"{prior_expr} AS {name}")
    smoothed_rate_expr = f"coalesce((singles + {PRIOR_WEIGHT} * {name}) / (counted + {PRIOR_WEIGHT}), {name})"
    for group_keys in grouping_levels:
        group_counts_df = counts_df.groupBy(*group_keys).agg(
            *aliased_columns(counted="sum(counted)", singles="sum(singles)")
        )
        joined_df = join_group_stats(df, group_counts_df, group_keys, "left")
        df = joined_df.withColumns(to_column_map({name: smoothed_rate_expr})).drop(
            "counted", "singles"
        )
    return df
