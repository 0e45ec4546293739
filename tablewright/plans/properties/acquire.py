"""Jobs that join the assessor's roll, sales and lookup tables into the analysis table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.functions.sql import literal
from tablewright.operators import grouping
from tablewright.operators.columns import nan_to_null, select_columns
from tablewright.operators.filters import filter_by_year
from tablewright.operators.joins import decode, join_skewed, require_unique
from tablewright.plans.properties.rules import PARCEL_KEY, SALE_ORDER, SALE_YEAR, TARGET
from tablewright.plans.roll.extracts import located_parcels
from tablewright.sources.catalog import (
    BUILDING_CODES,
    PROPERTIES,
    SALES,
    SCHEMAS,
    SPECIAL_PARCELS,
    read_table,
)
from tablewright.sources.formats import LosslessCsv
from tablewright.sources.outputs import Outputs

# Maps each lookup table to its description column. The join key is ``<lookup name>id``.
LOOKUP_DESCRIPTION_COLUMNS = {
    "airconditioningtype": "airconditioningdesc",
    "architecturalstyletype": "architecturalstyledesc",
    "buildingclasstype": "buildingclassdesc",
    "heatingorsystemtype": "heatingorsystemdesc",
    "propertylandusetype": "propertylandusedesc",
    "storytype": "storydesc",
    "typeconstructiontype": "typeconstructiondesc",
}


def acquire_properties(
    spark: SparkSession, data_dir: str, year: int = SALE_YEAR
) -> DataFrame:
    """Return parcels with coordinates whose latest sale was in ``year``, with that sale and their lookup descriptions.

    The year filter is applied after selecting the latest sale, so parcels resold in a later year are excluded.
    Sales before ``year`` cannot appear in the result, so they are filtered out at read time.
    """
    recent_sales = read_table(spark, data_dir, SALES).filter(sold_since_condition(year))
    return _build_deduplicated_parcels(
        spark,
        data_dir,
        grouping.latest_per_key(recent_sales, PARCEL_KEY, SALE_ORDER),
        year,
    )


def acquire_properties_column_max(
    spark: SparkSession, data_dir: str, year: int = SALE_YEAR
) -> DataFrame:
    """Build the analysis table from each parcel's maximum log error and date, which may come from different sales."""
    maxima = grouping.column_max_per_key(read_table(spark, data_dir, SALES), PARCEL_KEY)
    return _build_deduplicated_parcels(spark, data_dir, maxima, year)


def acquire_properties_per_error(
    spark: SparkSession, data_dir: str, year: int = SALE_YEAR
) -> DataFrame:
    """Build the analysis table with one row per parcel and distinct log error, using that pair's latest sale date."""
    sales = read_table(spark, data_dir, SALES).filter(sold_since_condition(year))
    latest_per_error = grouping.max_date_per_key_value(
        sales, PARCEL_KEY, TARGET, "transactiondate"
    )
    sales_in_year = filter_by_year(latest_per_error, "transactiondate", year)
    roll = located_parcels(spark, data_dir)
    # Sales can be heavily skewed towards one parcel, so join the notes before the one-to-many join fans out.
    parcels = roll.join(
        read_table(spark, data_dir, SPECIAL_PARCELS), PARCEL_KEY, "left"
    )
    sold = join_skewed(
        sales_in_year, parcels, [PARCEL_KEY], frequencies_from=sales, spread_by=[TARGET]
    )
    return _build_analysis_table(spark, data_dir, sold, roll.columns)


def cached_acquire(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Read the analysis table from a CSV cache, populating the cache first if it is missing or incomplete.

    The first call to ``read_or_compute`` computes and saves the table on a cache miss. The second and any
    later calls are cache hits: they read the cache with its saved schema and do not scan the source tables.
    """
    cache = Outputs(spark, output_dir).table("acquired_csv", LosslessCsv())

    def compute() -> DataFrame:
        return acquire_properties(spark, data_dir)

    cache.read_or_compute(compute, refresh, data_dir)
    return cache.read_or_compute(compute, source=data_dir)


def decode_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parcel's seven lookup descriptions, along with ``special_note`` and ``is_special``."""
    decoded = decode(
        mark_special_parcels(spark, data_dir), _read_lookup_tables(spark, data_dir)
    )
    return decoded.select(
        PARCEL_KEY, *LOOKUP_DESCRIPTION_COLUMNS.values(), "special_note", "is_special"
    )


def mark_special_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``special_note`` and ``is_special`` to the full roll. A special parcel is flagged even if its note is null."""
    roll = nan_to_null(read_table(spark, data_dir, PROPERTIES))
    special_parcels = read_table(spark, data_dir, SPECIAL_PARCELS).selectExpr(
        "*", "true AS is_special"
    )
    return roll.join(special_parcels, PARCEL_KEY, "left").fillna({"is_special": False})


def refresh_acquisition(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the ``acquired`` cache read by the preparation and exploration jobs that share this output directory."""
    return get_cached_acquisition(Outputs(spark, output_dir), data_dir, refresh=True)


def get_cached_acquisition(
    outputs: Outputs, data_dir: str, refresh: bool = False
) -> DataFrame:
    """Return the result of ``acquire_properties``, reusing the ``acquired`` cache in ``outputs`` if it is complete."""
    cache = outputs.table("acquired")
    return cache.read_or_compute(
        lambda: acquire_properties(outputs.spark, data_dir), refresh, data_dir
    )


def sold_since_condition(year: int) -> str:
    """Return a SQL predicate matching sales in ``year`` or later."""
    return f"transactiondate >= DATE '{year:04d}-01-01'"


def read_lookup_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a lookup's codes and descriptions, falling back to ``building_codes`` if it has no dedicated table."""
    if name in SCHEMAS:
        return read_table(spark, data_dir, name)
    entries = read_table(spark, data_dir, BUILDING_CODES).filter(
        f"code_list = {literal(name)}"
    )
    return entries.selectExpr(
        f"typeid AS {name}id", f"typedesc AS {LOOKUP_DESCRIPTION_COLUMNS[name]}"
    )


def _read_lookup_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_lookup_table(spark, data_dir, name) for name in LOOKUP_DESCRIPTION_COLUMNS
    ]


def _build_deduplicated_parcels(
    spark: SparkSession, data_dir: str, sale_per_parcel: DataFrame, year: int
) -> DataFrame:
    """Build the analysis table with one row per parcel.

    The sales aggregation, both joins and the uniqueness check share the same partitioning by parcel.
    """
    roll = located_parcels(spark, data_dir)
    sold = roll.join(
        filter_by_year(sale_per_parcel, "transactiondate", year), PARCEL_KEY
    )
    with_notes = sold.join(
        read_table(spark, data_dir, SPECIAL_PARCELS), PARCEL_KEY, "left"
    )
    return require_unique(
        _build_analysis_table(spark, data_dir, with_notes, roll.columns), PARCEL_KEY
    )


def _build_analysis_table(
    spark: SparkSession, data_dir: str, sold: DataFrame, roll_columns: list[str]
) -> DataFrame:
    decoded = decode(sold, _read_lookup_tables(spark, data_dir))
    return select_columns(
        decoded,
        [
            *roll_columns,
            TARGET,
            "transactiondate",
            *LOOKUP_DESCRIPTION_COLUMNS.values(),
            "special_note",
        ],
    )
