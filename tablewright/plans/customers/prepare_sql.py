"""DuckDB reference queries for the customer preprocessing jobs."""

from tablewright.plans import shared_sql as sql
from tablewright.plans.customers.prepare import NUMERIC_FEATURES

_COLUMNS = ["gender", *NUMERIC_FEATURES]

ALL_CUSTOMERS = "SELECT * FROM mall_customers"

FIRST_CUSTOMERS = "SELECT * FROM mall_customers ORDER BY customer_id LIMIT 5"

CUSTOMER_SUMMARY = sql.summary("mall_customers", NUMERIC_FEATURES, ["gender"])

_OUTLIER_DISTANCE_EXPRS = {
    f"{name}_{side}_outliers": sql.distance_beyond_bound("mall_customers", name, side)
    for side in ("upper", "lower")
    for name in NUMERIC_FEATURES
}

OUTLIER_DISTANCES = (
    f"SELECT *, {sql.select_list(_OUTLIER_DISTANCE_EXPRS)} FROM mall_customers"
)

CUSTOMERS_WITHIN_BOUNDS = f"SELECT * FROM mall_customers WHERE greatest(0, {', '.join(_OUTLIER_DISTANCE_EXPRS.values())}) = 0"

SPLIT_CUSTOMERS = f"SELECT * FROM {sql.with_split('mall_customers', 'customer_id')}"

GENDER_ONE_HOT = """
SELECT customer_id, 'gender_' || level AS column_name, (gender IS NOT DISTINCT FROM level)::INT AS indicator
FROM (
    SELECT *, unnest((SELECT list_sort(list_distinct(list(gender)))[2:] FROM mall_customers)) AS level
    FROM mall_customers
)
"""


def _filter_outliers(table: str, column: str) -> str:
    return f"(SELECT * FROM {table} WHERE NOT list_contains(kept, '{column}') OR ({sql.within_iqr_bounds(table, column)}))"


_SCALED_EXPRS = {
    name: f"if(list_contains(kept, '{name}'), {sql.min_max_scaled(name)}, NULL)"
    for name in NUMERIC_FEATURES
}

PREPARED_CUSTOMERS = f"""
WITH dense AS {sql.filter_dense_rows("mall_customers", sql.dense_columns("mall_customers", _COLUMNS, 0.5), _COLUMNS)},
usual_age AS {_filter_outliers("dense", "age")},
usual_income AS {_filter_outliers("usual_age", "annual_income")},
usual_score AS {_filter_outliers("usual_income", "spending_score")},
customers AS {sql.with_split("usual_score", "customer_id")},
levels AS (
    SELECT DISTINCT gender FROM customers
    WHERE split = 'train' AND gender IS NOT NULL AND list_contains(kept, 'gender') ORDER BY gender OFFSET 1
)
SELECT customer_id, split, if(gender IN (SELECT gender FROM levels), 'gender_' || gender, NULL) AS gender_column,
       {sql.select_list(_SCALED_EXPRS)}
FROM customers
"""
