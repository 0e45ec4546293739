"""DuckDB reference queries for the profiling jobs on the properties table."""

from tablewright.plans import shared_sql as sql

_ROLL_CTE = (
    f"WITH roll AS {sql.ROLL}, numbers AS {sql.cells('roll', sql.ROLL_NUMERIC_COLUMNS)}"
)
_MEAN_AGGREGATES = """count(*) AS num_rows, avg(calculatedfinishedsquarefeet) AS mean_square_feet,
            avg(taxvaluedollarcnt) AS mean_tax_value, avg(taxamount) AS mean_tax_amount"""
_SCHEMA_VALUES = ", ".join(
    str((name, position, data_type))
    for position, (name, data_type) in enumerate(sql.ROLL_TYPES.items())
)

SHAPE = "SELECT count(*) AS num_rows, 31 AS num_columns FROM properties_2017"

COLUMN_INFO = f"""
{_ROLL_CTE}
SELECT layout.*, data_type <> 'string' AS is_numeric, num_rows - num_rows_missing AS non_null,
       num_rows, 31 AS num_columns
FROM (VALUES {_SCHEMA_VALUES}) layout (column_name, column_position, data_type)
JOIN {sql.null_counts("roll", sql.ROLL_TYPES)} USING (column_name)
"""

COLUMN_STATISTICS = f"""
{_ROLL_CTE} SELECT * FROM {sql.aggregate_per_column("roll", sql.ROLL_NUMERIC_COLUMNS, f"count(v) AS num_values, {sql.STATISTICS}")}
"""

ROLL_SUMMARY = sql.summary(
    sql.ROLL,
    sql.ROLL_NUMERIC_COLUMNS,
    ["propertycountylandusecode", "propertyzoningdesc"],
)

_DECILES = [i / 10 for i in range(1, 10)]

TAX_DECILES = f"""
SELECT fips, unnest({_DECILES})::DOUBLE AS probability, count(*) AS num_values,
       unnest(quantile_cont(taxamount, {_DECILES})) AS quantile_value
FROM {sql.ROLL} WHERE fips IS NOT NULL AND taxamount IS NOT NULL GROUP BY fips
"""

RANKED_VALUE_COUNTS = f"""
SELECT column_name, v AS value, count(*) AS num_rows,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, v) AS frequency_rank
FROM {sql.cells("properties_2017", ["fips", "propertycountylandusecode", "propertyzoningdesc"], "VARCHAR")}
WHERE v IS NOT NULL GROUP BY column_name, v
"""

BINNED_VALUE_COUNTS = (
    f"{_ROLL_CTE} SELECT * FROM {sql.right_closed_histogram('numbers')}"
)

HISTOGRAMS = f"{_ROLL_CTE} SELECT * FROM {sql.histogram('numbers')}"

NULLS_BY_COLUMN = f"""
{_ROLL_CTE}
SELECT * EXCLUDE (num_rows), (row_number() OVER (ORDER BY num_rows_missing DESC, column_name))::INT AS missing_rank
FROM {sql.null_counts("roll", sql.ROLL_TYPES)}
"""

NULLS_PER_PARCEL = f"""
SELECT parcelid, {sql.null_cells(sql.ROLL_TYPES)} AS num_cols_missing,
       100 * num_cols_missing / 31 AS percent_cols_missing
FROM {sql.ROLL}
"""

NULLS_BY_ROW = f"SELECT * EXCLUDE (parcelid), count(*) AS num_rows FROM ({NULLS_PER_PARCEL}) GROUP BY ALL"

PARCELS_BY_CITY_AND_ZONING = """
SELECT regionidcity, propertyzoningdesc, count(*) AS num_rows FROM properties_2017
WHERE regionidcity IS NOT NULL AND propertyzoningdesc IS NOT NULL GROUP BY ALL
"""

MEANS_BY_POSTAL_AREA = f"SELECT regionidzip, {_MEAN_AGGREGATES} FROM {sql.ROLL} WHERE regionidzip IS NOT NULL GROUP BY ALL"

OVERALL_MEANS = f"SELECT {_MEAN_AGGREGATES} FROM {sql.ROLL}"

PARCELS_BY_TAX = f"""
SELECT parcelid, taxamount, row_number() OVER (ORDER BY taxamount DESC NULLS LAST, parcelid) AS sort_position
FROM {sql.ROLL}
"""
