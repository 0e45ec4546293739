"""DuckDB reference queries for the cleaning jobs on the properties table."""

from tablewright.plans import shared_sql as sql
from tablewright.plans.properties.rules import MEDIAN_FILL_COLUMNS, MODE_FILL_COLUMNS
from tablewright.plans.roll.clean import DUPLICATE_COLUMNS, KEY_NUMERIC_COLUMNS

_ROLL_CTE = f"WITH roll AS MATERIALIZED {sql.ROLL}"
_FLOOR_AREA = "calculatedfinishedsquarefeet"

BATHROOM_BIN = (
    "CASE ceil(bathroomcnt / 2) WHEN 1 THEN '(0, 2]' WHEN 2 THEN '(2, 4]' END"
)
BEDROOM_BIN = "CASE ceil(bedroomcnt / 3) WHEN 1 THEN '(0, 3]' WHEN 2 THEN '(3, 6]' END"


def _per_parcel_query(column_exprs: dict[str, str]) -> str:
    return f"{_ROLL_CTE} SELECT parcelid, {sql.select_list(column_exprs)} FROM roll"


DENSE_PARCELS = f"""
SELECT *, {sql.null_cells(sql.ROLL_TYPES)} AS num_cols_missing, 100 * num_cols_missing / 31 AS percent_cols_missing
FROM {sql.ROLL} WHERE 31 - num_cols_missing >= 23
"""

DENSE_ROLL = f"""
{_ROLL_CTE}
SELECT {sql.select_list({name: f"if(list_contains(kept, '{name}'), {name}, NULL)" for name in sql.ROLL_TYPES})},
       len(kept)::INT AS num_columns
FROM {sql.filter_dense_rows("roll", sql.dense_columns("roll", sql.ROLL_TYPES, 0.5), sql.ROLL_TYPES)}
"""

_NON_DUPLICATE_COLUMNS = [
    name for name in sql.ROLL_TYPES if name not in DUPLICATE_COLUMNS
]

RETAINED_VALUE_COUNTS = f"""
{_ROLL_CTE}
SELECT parcelid, num_values, list_aggregate(kept, 'string_agg', ',') AS kept_columns
FROM {sql.filter_dense_rows("roll", sql.dense_columns("roll", _NON_DUPLICATE_COLUMNS, 0.6), _NON_DUPLICATE_COLUMNS)}
"""

FILLED_WITH_MEDIANS = _per_parcel_query(
    {
        name: f"coalesce({name}, {sql.exact_median('roll', name)})"
        for name in MEDIAN_FILL_COLUMNS
    }
)

FILLED_WITH_MODES = _per_parcel_query(
    {
        name: f"coalesce({name}, {sql.column_mode('roll', name)})"
        for name in MODE_FILL_COLUMNS
    }
)

FILLED_WITH_MEANS = _per_parcel_query(
    {
        name: f"coalesce({name}, avg({name}) OVER ())"
        for name in (_FLOOR_AREA, "lotsizesquarefeet", "taxamount", "yearbuilt")
    }
)

FILLED_WITH_CONSTANTS = _per_parcel_query(
    {name: f"coalesce({name}, 0)" for name in ("unitcnt", "lotsizesquarefeet")}
    | {
        name: f"coalesce({name}, 'missing_value')"
        for name in ("propertyzoningdesc", "propertycountylandusecode")
    }
)

OUTLIER_COUNTS = f"""
{_ROLL_CTE}
SELECT column_name, q1, q3, lower_bound, upper_bound,
       count(*) FILTER (v < lower_bound) AS num_below, count(*) FILTER (v > upper_bound) AS num_above
FROM {sql.aggregate_per_column("roll", sql.ROLL_NUMERIC_COLUMNS, sql.IQR_BOUNDS)}
LEFT JOIN {sql.cells("roll", sql.ROLL_NUMERIC_COLUMNS)} USING (column_name)
GROUP BY ALL
"""

OUTLIER_STATISTICS = _ROLL_CTE + " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, '{side}' AS side, count(*) AS num_outliers, {sql.STATISTICS}
    FROM (SELECT {sql.distance_beyond_bound("roll", name, side)} AS v FROM roll) WHERE v > 0
    """ for name in KEY_NUMERIC_COLUMNS for side in ("upper", "lower"))

UPPER_OUTLIER_DISTANCES = _per_parcel_query(
    {name: name for name in KEY_NUMERIC_COLUMNS}
    | {
        f"{name}_upper_outliers": sql.distance_beyond_bound("roll", name, "upper")
        for name in KEY_NUMERIC_COLUMNS
    }
)

LOWER_OUTLIER_DISTANCES = _per_parcel_query(
    {name: name for name in KEY_NUMERIC_COLUMNS}
    | {
        f"{name}_lower_outliers": sql.distance_beyond_bound("roll", name, "lower")
        for name in KEY_NUMERIC_COLUMNS
    }
)

PARCELS_WITHIN_BOUNDS = f"""
{_ROLL_CTE},
usual_baths AS (SELECT * FROM roll WHERE {sql.within_iqr_bounds("roll", "bathroomcnt")}),
usual_beds AS (SELECT * FROM usual_baths WHERE {sql.within_iqr_bounds("usual_baths", "bedroomcnt")})
SELECT parcelid, bathroomcnt, bedroomcnt, {_FLOOR_AREA} FROM usual_beds WHERE {sql.within_iqr_bounds("usual_beds", _FLOOR_AREA)}
"""

ROOM_BINS = f"""
SELECT parcelid, bathroomcnt, bedroomcnt, {BATHROOM_BIN} AS bathroom_bin, {BEDROOM_BIN} AS bedroom_bin FROM {sql.ROLL}
"""

_MIN_MAX_COLUMNS = (_FLOOR_AREA, "lotsizesquarefeet", "taxvaluedollarcnt", "taxamount")

MIN_MAX_SCALED = f"""
SELECT parcelid, split, {sql.select_list({name: sql.min_max_scaled(name) for name in _MIN_MAX_COLUMNS})}
FROM {sql.with_split(sql.ROLL, "parcelid")}
"""

Z_SCORES = _per_parcel_query(
    {
        name: sql.z_score(name)
        for name in (
            "latitude",
            "longitude",
            _FLOOR_AREA,
            "yearbuilt",
            "taxvaluedollarcnt",
        )
    }
)
