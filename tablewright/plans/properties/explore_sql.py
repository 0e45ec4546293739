"""DuckDB reference queries for the exploration jobs."""

from tablewright.plans import shared_sql as sql
from tablewright.plans.properties.prepare import PREPARED_COLUMNS
from tablewright.plans.properties.prepare_sql import PREPARED_HOMES
from tablewright.plans.roll.clean_sql import BATHROOM_BIN, BEDROOM_BIN

_TRAIN_CTE = f"""
WITH homes AS MATERIALIZED {sql.with_split(f"({PREPARED_HOMES})", "parcelid")},
train AS MATERIALIZED (SELECT * FROM homes WHERE split = 'train')
"""

_CATEGORICAL_COLUMNS = ["transactiondate", "propertylandusedesc"]

TRAIN_COMPARISONS = _TRAIN_CTE + sql.cohort_comparisons("train")

TRAIN_DISTRIBUTIONS = f"""
{_TRAIN_CTE}, numbers AS {sql.cells("train", [name for name in PREPARED_COLUMNS if name not in _CATEGORICAL_COLUMNS])}
SELECT column_name, bin::VARCHAR AS item, lower_edge, upper_edge, num_rows FROM {sql.histogram("numbers")}
UNION ALL
SELECT column_name, v, NULL, NULL, count(*) FROM {sql.cells("train", _CATEGORICAL_COLUMNS, "VARCHAR")}
WHERE v IS NOT NULL GROUP BY column_name, v
"""

_LABELLED_ERRORS = sql.union(
    f"SELECT '{chart}' AS chart, {label} AS label, logerror AS v FROM train WHERE logerror IS NOT NULL"
    for chart, label in {
        "fips": "fips::VARCHAR",
        "bathroom_bin": BATHROOM_BIN,
        "bedroom_bin": BEDROOM_BIN,
    }.items()
)

TRAIN_BOXPLOTS = (
    f"{_TRAIN_CTE} SELECT * FROM ({sql.boxplots(_LABELLED_ERRORS, 'chart, label')})"
)

ERROR_BY_TAX_AND_SIZE = f"""
{_TRAIN_CTE}, points AS (SELECT * FROM train WHERE taxamount IS NOT NULL AND logerror IS NOT NULL)
SELECT if(calculatedfinishedsquarefeet <= 1600, 'small', 'large') AS size_group, fips, x.bin AS x_bin, y.bin AS y_bin,
       count(*) AS num_rows, (SELECT avg(calculatedfinishedsquarefeet) FROM homes) AS mean_square_feet
FROM points
JOIN {sql.left_closed_bins(sql.cells("points", ["taxamount"]))} x ON {sql.in_bin("taxamount", "x")}
JOIN {sql.left_closed_bins(sql.cells("points", ["logerror"]))} y ON {sql.in_bin("logerror", "y")}
GROUP BY size_group, fips, x_bin, y_bin
"""
