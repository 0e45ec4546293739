"""DuckDB reference queries for the preparation jobs."""

from __future__ import annotations

from collections.abc import Sequence

from tablewright.plans import shared_sql as sql
from tablewright.plans.properties.acquire import LOOKUP_DESCRIPTION_COLUMNS
from tablewright.plans.properties.acquire_sql import (
    PARCELS_WITH_COLUMN_MAXIMA,
    PARCELS_WITH_LAST_SALE,
)
from tablewright.plans.properties.prepare import PREPARED_COLUMNS
from tablewright.plans.properties.rules import (
    MEDIAN_FILL_COLUMNS,
    MODE_FILL_COLUMNS,
    REDUNDANT_COLUMNS,
)

_COLUMNS = [
    *sql.ROLL_TYPES,
    "logerror",
    "transactiondate",
    *LOOKUP_DESCRIPTION_COLUMNS.values(),
    "special_note",
]
_NUMERIC_COLUMNS = [*sql.ROLL_NUMERIC_COLUMNS, "logerror"]
_SINGLE_HOME_CONDITION = (
    "propertylandusetypeid IN (261, 262, 263, 264, 266, 268, 273, 276)"
)

_FILL_VALUES = {
    **{name: sql.exact_median("teachers", name) for name in MEDIAN_FILL_COLUMNS},
    **{name: sql.column_mode("teachers", name) for name in MODE_FILL_COLUMNS},
}
_IMPUTED_SELECT_LIST = ", ".join(
    f"coalesce({name}, if(list_contains((SELECT kept FROM dense), '{name}'), {value}, NULL)) AS {name}"
    for name, value in _FILL_VALUES.items()
)
_OUTPUT_SELECT_LIST = ", ".join(
    f"if(list_contains(kept, '{name}'), {name}, NULL) AS {name}"
    for name in PREPARED_COLUMNS
)


def _stage_ctes(
    acquired_query: str,
    learn_where: str = "true",
    drop: Sequence[str] = REDUNDANT_COLUMNS,
) -> str:
    """Build a WITH clause with a CTE for each cleaning stage. Later stages list their retained columns in ``kept``."""

    def filter_outliers(table: str, column: str) -> str:
        return f"(SELECT * FROM {table} WHERE {sql.within_iqr_bounds(f'{table} WHERE {learn_where}', column)})"

    return f"""
        WITH acquired AS MATERIALIZED ({acquired_query}),
        land_use AS (SELECT * FROM acquired WHERE {_SINGLE_HOME_CONDITION}),
        usual_baths AS MATERIALIZED {filter_outliers("land_use", "bathroomcnt")},
        usual_beds AS MATERIALIZED {filter_outliers("usual_baths", "bedroomcnt")},
        outliers AS MATERIALIZED {filter_outliers("usual_beds", "calculatedfinishedsquarefeet")},
        dense AS MATERIALIZED {sql.dense_columns(f"outliers WHERE {learn_where}", _COLUMNS, 0.5)},
        sparse AS MATERIALIZED {sql.filter_dense_rows("outliers", "dense", _COLUMNS)},
        dropped AS (
            SELECT * REPLACE (list_filter(kept, lambda name: NOT list_contains({list(drop)}, name)) AS kept) FROM sparse
        ),
        teachers AS (SELECT * FROM sparse WHERE {learn_where}),
        imputed AS MATERIALIZED (SELECT * REPLACE ({_IMPUTED_SELECT_LIST}) FROM dropped)
    """


ACQUIRED_PROFILE = f"""
WITH acquired AS MATERIALIZED ({PARCELS_WITH_LAST_SALE}),
gaps AS {sql.null_counts("acquired", _COLUMNS)},
numbers AS (SELECT column_name, {sql.STATISTICS} FROM {sql.cells("acquired", _NUMERIC_COLUMNS)} GROUP BY column_name)
SELECT column_name, list_contains({_NUMERIC_COLUMNS}, column_name) AS is_numeric, num_rows, num_rows_missing,
       percent_rows_missing, numbers.* EXCLUDE (column_name)
FROM gaps LEFT JOIN numbers USING (column_name)
"""

PREPARED_HOMES = f"{_stage_ctes(PARCELS_WITH_LAST_SALE)} SELECT {_OUTPUT_SELECT_LIST}, len(kept)::INT AS num_columns FROM imputed"

REMAINING_NULL_COUNTS = f"""
{_stage_ctes(PARCELS_WITH_LAST_SALE)}
SELECT column_name, count(*) AS num_rows_missing FROM {sql.cells("imputed", _COLUMNS, "VARCHAR")}
WHERE v IS NULL AND list_contains((SELECT any_value(kept) FROM imputed), column_name) GROUP BY column_name
"""

SPLIT_TARGETS = f"SELECT parcelid, split, logerror FROM {sql.with_split(f'({PREPARED_HOMES})', 'parcelid')}"

PREPARED_WITH_TRAIN_STATS = f"""
{_stage_ctes(sql.with_split(f"({PARCELS_WITH_LAST_SALE})", "parcelid"), learn_where="split = 'train'")}
SELECT {_OUTPUT_SELECT_LIST}, split FROM imputed
"""

PREPARED_ROLL = f"""
{_stage_ctes(PARCELS_WITH_LAST_SALE)}
SELECT parcelid,
       coalesce({sql.within_iqr_bounds("land_use", "bathroomcnt")} AND {sql.within_iqr_bounds("usual_baths", "bedroomcnt")}
                AND {sql.within_iqr_bounds("usual_beds", "calculatedfinishedsquarefeet")}, false) AS inside_fences,
       {_IMPUTED_SELECT_LIST}
FROM {sql.ROLL} WHERE {_SINGLE_HOME_CONDITION}
"""

_WRANGLE_DROP_COLUMNS = [*REDUNDANT_COLUMNS, "unitcnt"]
_DENSE_COLUMNS = "(SELECT kept FROM dense)"
_RETAINED_COLUMNS = f"(SELECT list_filter(kept, lambda name: NOT list_contains({_WRANGLE_DROP_COLUMNS}, name)) FROM dense)"
_STAGE_COLUMNS = {
    "acquired": _COLUMNS,
    "land_use": _COLUMNS,
    "outliers": _COLUMNS,
    "sparse": _DENSE_COLUMNS,
    "dropped": _RETAINED_COLUMNS,
    "imputed": _RETAINED_COLUMNS,
}

STAGE_SHAPES = _stage_ctes(
    PARCELS_WITH_COLUMN_MAXIMA, drop=_WRANGLE_DROP_COLUMNS
) + " UNION ALL ".join(
    f"""
    SELECT {stage_no} AS stage_no, '{stage}' AS stage, count(*) AS num_rows, len({columns})::INT AS num_columns,
           coalesce(sum(len(names) - {sql.count_non_null_values("names", _COLUMNS)}), 0)::BIGINT AS null_cells,
           list_aggregate(list_sort({columns}), 'string_agg', ',') AS column_names
    FROM (SELECT *, {columns} AS names FROM {stage})
    """ for stage_no, (stage, columns) in enumerate(_STAGE_COLUMNS.items())
)
