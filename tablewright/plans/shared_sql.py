"""DuckDB SQL fragments shared by several queries. They favour simplicity over scalability."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from tablewright.sources import catalog

NUMERIC_TYPES = ("int", "bigint", "double")


def column_types(table: str) -> dict[str, str]:
    """Map each column in a source table's declared schema to its data type."""
    return dict(re.findall(r"(\w+) (\w+)", catalog.SCHEMAS[table]))


def _select_nan_as_null(table: str) -> str:
    columns = (
        f"if(isnan({name}), NULL, {name}) AS {name}" if data_type == "double" else name
        for name, data_type in column_types(table).items()
    )
    return f"(SELECT {', '.join(columns)} FROM {table})"


# Subqueries over the source tables with NaN converted to null.
ROLL = _select_nan_as_null(catalog.PROPERTIES)
SALES = _select_nan_as_null(catalog.SALES)
FLOWERS = _select_nan_as_null(catalog.FLOWERS)

ROLL_TYPES = column_types(catalog.PROPERTIES)
ROLL_NUMERIC_COLUMNS = [
    name for name, data_type in ROLL_TYPES.items() if data_type in NUMERIC_TYPES
]

# Aggregate expressions over a value column named ``v``.
QUARTILES = "quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median_value, quantile_cont(v, 0.75) AS q3"
STATISTICS = f"avg(v) AS mean_value, stddev_samp(v) AS std_value, min(v) AS min_value, {QUARTILES}, max(v) AS max_value"
IQR_BOUNDS = f"{QUARTILES}, q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound"


def union(selects: Iterable[str]) -> str:
    """Combine SELECT statements into one subquery with UNION ALL."""
    return "(" + " UNION ALL ".join(selects) + ")"


def select_list(columns: Mapping[str, str]) -> str:
    """Build a SELECT list from a mapping of aliases to expressions."""
    return ", ".join(f"{expr} AS {name}" for name, expr in columns.items())


def cells(table: str, columns: Iterable[str], data_type: str = "DOUBLE") -> str:
    """Unpivot the columns into ``(column_name, v)`` rows, including nulls."""
    return union(
        f"SELECT '{name}' AS column_name, {name}::{data_type} AS v FROM {table}"
        for name in columns
    )


def aggregate_per_column(table: str, columns: Iterable[str], aggregates: str) -> str:
    """Aggregate each numeric column, aliased as ``v``, into one row, even if the table is empty."""
    return union(
        f"SELECT '{name}' AS column_name, {aggregates} FROM (SELECT {name}::DOUBLE AS v FROM {table})"
        for name in columns
    )


def null_counts(table: str, columns: Iterable[str]) -> str:
    """Select the row count, null count and null percentage for each column."""
    return union(
        f"""SELECT '{name}' AS column_name, count(*) AS num_rows, count(*) - count({name}) AS num_rows_missing,
                   100 * num_rows_missing / nullif(count(*), 0) AS percent_rows_missing FROM {table}"""
        for name in columns
    )


def null_cells(columns: Iterable[str]) -> str:
    """Build an expression that counts a row's nulls across the given columns."""
    return "(" + " + ".join(f"({name} IS NULL)::INT" for name in columns) + ")"


def column_iqr_bounds(relation: str, column: str) -> str:
    """Select a column's quartiles and IQR bounds as a single row."""
    return f"(SELECT {IQR_BOUNDS} FROM (SELECT {column}::DOUBLE AS v FROM {relation}))"


def within_iqr_bounds(relation: str, column: str) -> str:
    """Build a predicate that checks a value is strictly within the column's IQR bounds in ``relation``."""
    bounds = column_iqr_bounds(relation, column)
    return f"{column} > (SELECT lower_bound FROM {bounds}) AND {column} < (SELECT upper_bound FROM {bounds})"


def distance_beyond_bound(relation: str, column: str, side: str) -> str:
    """Compute a value's distance beyond the column's ``upper`` or ``lower`` IQR bound in ``relation``."""
    bound = f"(SELECT {side}_bound FROM {column_iqr_bounds(relation, column)})"
    distance = f"{column} - {bound}" if side == "upper" else f"{bound} - {column}"
    return f"if({column} IS NULL, NULL, greatest({distance}, 0))"


def z_score(column: str) -> str:
    """Build a z-score expression using the population standard deviation."""
    return f"({column} - avg({column}) OVER ()) / coalesce(nullif(stddev_pop({column}) OVER (), 0), 1)"


def min_max_scaled(column: str) -> str:
    """Build a min-max scaling expression that maps the training split to [0, 1]."""
    train_min, train_max = (
        f"{agg}({column}::DOUBLE) FILTER (split = 'train') OVER ()"
        for agg in ("min", "max")
    )
    return (
        f"({column} - {train_min}) / coalesce(nullif({train_max} - {train_min}, 0), 1)"
    )


def dense_columns(relation: str, columns: Iterable[str], min_fraction: float) -> str:
    """Select one row whose ``kept`` list names the columns that are non-null in at least ``min_fraction`` of rows."""
    name_exprs = (
        f"if(count({name}) >= round_even({min_fraction}::DOUBLE * count(*), 0), '{name}', NULL)"
        for name in columns
    )
    return f"(SELECT list_filter([{', '.join(name_exprs)}], lambda name: name IS NOT NULL) AS kept FROM {relation})"


def count_non_null_values(column_list_expr: str, columns: Iterable[str]) -> str:
    """Build an expression that counts a row's non-null values in the columns listed in ``column_list_expr``."""
    return (
        "("
        + " + ".join(
            f"({name} IS NOT NULL AND list_contains({column_list_expr}, '{name}'))::INT"
            for name in columns
        )
        + ")"
    )


def filter_dense_rows(
    relation: str, dense_columns_sql: str, columns: Iterable[str]
) -> str:
    """Select rows that are non-null in at least 75% of the dense columns, adding ``kept`` and ``num_values``."""
    return f"""(
        SELECT *, {count_non_null_values("kept", columns)} AS num_values
        FROM (SELECT *, (SELECT kept FROM {dense_columns_sql}) AS kept FROM {relation})
        WHERE num_values >= round_even(0.75::DOUBLE * len(kept), 0)
    )"""


def exact_median(relation: str, column: str) -> str:
    """Select the exact median of a column."""
    return f"(SELECT quantile_cont({column}, 0.5) FROM {relation})"


def column_mode(relation: str, column: str) -> str:
    """Select the mode of a column, breaking ties by the smallest value."""
    return f"(SELECT {column} FROM {relation} WHERE {column} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"


def with_split(relation: str, key: str) -> str:
    """Add a ``split`` column in key hash order: 20% test, 30% of the remainder validate, and the rest train."""
    return f"""(
        SELECT * EXCLUDE (place, total, tested),
               CASE WHEN place <= tested THEN 'test'
                    WHEN place <= tested + (3 * (total - tested) + 9) // 10 THEN 'validate'
                    ELSE 'train' END AS split
        FROM (
            SELECT *, row_number() OVER (ORDER BY md5('1234:' || {key}), {key}) AS place,
                   count(*) OVER () AS total, (total + 4) // 5 AS tested
            FROM {relation}
        )
    )"""


def left_closed_bins(unpivoted: str) -> str:
    """Select ten equal-width bins for each ``column_name`` in an unpivoted table."""
    return f"""(
        SELECT column_name, bin, low + bin * ((high - low) / 10) AS lower_edge,
               if(bin = 9, high, low + (bin + 1) * ((high - low) / 10)) AS upper_edge
        FROM (
            SELECT column_name, unnest(range(10))::INT AS bin,
                   min(v) - if(min(v) = max(v), 0.5, 0) AS low, max(v) + if(min(v) = max(v), 0.5, 0) AS high
            FROM {unpivoted} WHERE v IS NOT NULL GROUP BY column_name
        )
    )"""


def in_bin(value: str, bins_alias: str) -> str:
    """Build a predicate that checks whether a value falls in a bin from ``left_closed_bins``."""
    return f"{value} >= {bins_alias}.lower_edge AND ({value} < {bins_alias}.upper_edge OR {bins_alias}.bin = 9)"


def histogram(unpivoted: str) -> str:
    """Count the values of an unpivoted table in left-closed bins."""
    return f"""(
        SELECT bins.*, count(v) AS num_rows
        FROM {left_closed_bins(unpivoted)} bins
        LEFT JOIN {unpivoted} cells ON cells.column_name = bins.column_name AND {in_bin("v", "bins")}
        GROUP BY ALL
    )"""


def right_closed_histogram(unpivoted: str) -> str:
    """Count the values of an unpivoted table in right-closed bins."""
    return f"""(
        SELECT bins.*, count(v) AS num_rows
        FROM (
            SELECT column_name, bin,
                   low + bin * ((high - low) / 10) - if(bin = 0 AND margin = 0, (high - low) * 0.001, 0) AS lower_edge,
                   if(bin = 9, high, low + (bin + 1) * ((high - low) / 10)) AS upper_edge
            FROM (
                SELECT column_name, unnest(range(10))::INT AS bin,
                       if(min(v) < max(v), 0, 0.001 * if(min(v) = 0, 1, abs(min(v)))) AS margin,
                       min(v) - margin AS low, max(v) + margin AS high
                FROM {unpivoted} WHERE v IS NOT NULL GROUP BY column_name
            )
        ) bins
        LEFT JOIN {unpivoted} cells ON cells.column_name = bins.column_name AND v > lower_edge AND v <= upper_edge
        GROUP BY ALL
    )"""


def summary(table: str, numeric_columns: list[str], string_columns: list[str]) -> str:
    """Profile a table's numeric and string columns in long format."""
    return f"""
        WITH source AS (SELECT * FROM {table}), gaps AS {null_counts("source", numeric_columns + string_columns)}
        SELECT 'info' AS section, column_name, 'non_null' AS item, (num_rows - num_rows_missing)::DOUBLE AS value
        FROM gaps
        UNION ALL
        SELECT 'describe', column_name, unnest(['count', 'mean', 'std', 'min', '25%', '50%', '75%', 'max']),
               unnest([n, mean_value, std_value, min_value, q1, median_value, q3, max_value])
        FROM {aggregate_per_column("source", numeric_columns, f"count(v) AS n, {STATISTICS}")}
        UNION ALL
        SELECT 'value_counts', column_name, v, count(*) FROM {cells("source", string_columns, "VARCHAR")}
        WHERE v IS NOT NULL GROUP BY column_name, v
        UNION ALL
        SELECT 'value_counts', column_name, bin::VARCHAR, num_rows FROM {right_closed_histogram(cells("source", numeric_columns))}
        UNION ALL
        SELECT 'nulls_by_col', column_name, unnest(['num_rows_missing', 'percent_rows_missing']),
               unnest([num_rows_missing, percent_rows_missing])
        FROM gaps
        UNION ALL
        SELECT 'nulls_by_row', '*', {null_cells(numeric_columns + string_columns)}::VARCHAR, count(*) FROM source GROUP BY 3
    """


def boxplots(relation: str, group_keys: str) -> str:
    """Compute box plot statistics of ``v`` for each group."""
    return f"""
        WITH fences AS (SELECT {group_keys}, {IQR_BOUNDS} FROM {relation} GROUP BY {group_keys}),
        boxes AS (
            SELECT {group_keys}, count(*) AS num_rows, q1, median_value, q3,
                   least(min(v) FILTER (v >= lower_bound), q1) AS whisker_low,
                   greatest(max(v) FILTER (v <= upper_bound), q3) AS whisker_high
            FROM {relation} JOIN fences USING ({group_keys}) GROUP BY {group_keys}, q1, median_value, q3
        )
        SELECT boxes.*, count(*) FILTER (v < whisker_low OR v > whisker_high) AS num_fliers
        FROM boxes JOIN {relation} USING ({group_keys}) GROUP BY ALL
    """


def with_f_p_value(relation: str, statistic: str, d1: str, d2: str, name: str) -> str:
    """Add the F distribution's upper-tail p-value, using the incomplete beta function's continued fraction."""
    term = """if(j % 2 = 1, -(a + j // 2) * (a + b + j // 2), (j // 2) * (b - j // 2)) * x / ((a + j - 1) * (a + j))"""
    return f"""(
        SELECT * EXCLUDE (z, mirrored, x, a, b, part),
               CASE WHEN mirrored THEN 1 - part WHEN part < 1e-300 THEN 0 ELSE part END AS {name}
        FROM (
            SELECT *, if(x = 0, 0,
                exp(a * ln(x) + b * ln(1 - x) + lgamma(a + b) - lgamma(a) - lgamma(b)) / a
                / list_reduce([1::DOUBLE] || [{term} FOR j IN range(4000, 0, -1)], lambda below, d: 1 + d / below)
            ) AS part
            FROM (
                SELECT *, ({d2}) / (({d2}) + ({d1}) * {statistic}) AS z,
                       z > (({d2}) + 2) / (({d1}) + ({d2}) + 4) AS mirrored,
                       if(mirrored, ({d1}) * {statistic} / (({d2}) + ({d1}) * {statistic}), z) AS x,
                       if(z IS NULL, NULL, if(mirrored, {d1}, {d2}) / 2) AS a,
                       if(z IS NULL, NULL, if(mirrored, {d2}, {d1}) / 2) AS b
                FROM {relation}
            )
        )
    )"""


def cohort_moments(conditions: Mapping[str, str]) -> str:
    """Build aggregates for the count, mean and variance of ``v`` in cohorts a and b."""
    return ", ".join(
        f"{agg}(v) FILTER ({condition}) AS {name}_{cohort}"
        for name, agg in (("n", "count"), ("mean", "avg"), ("var", "var_samp"))
        for cohort, condition in conditions.items()
    )


def with_welch_test(moments: str) -> str:
    """Add Welch's t-test results to rows of ``cohort_moments`` and drop the variance columns."""
    test_stats = f"""(
        SELECT * EXCLUDE (var_a, var_b, u), (mean_a - mean_b) / sqrt(u) AS welch_t,
               u * u / (pow(var_a / n_a, 2) / (n_a - 1) + pow(var_b / n_b, 2) / (n_b - 1)) AS welch_df
        FROM (SELECT *, nullif(var_a / n_a + var_b / n_b, 0) AS u FROM {moments})
    )"""
    test_results = with_f_p_value(
        test_stats, "pow(welch_t, 2)", "1", "welch_df", "welch_p"
    )
    return f"(SELECT *, welch_p < 0.05 AS means_differ FROM {test_results})"


def levene_test(relation: str) -> str:
    """Compute Levene's test for each ``question`` in a relation of ``(question, cohort, v)`` rows."""
    test_stats = f"""(
        SELECT question, count(DISTINCT cohort)::INT AS num_cohorts, count(*) AS num_rows,
               if(num_cohorts > 1 AND min(n) > 1,
                  (num_rows - num_cohorts) / (num_cohorts - 1) * sum(pow(own_mean - overall_mean, 2))
                  / nullif(sum(pow(deviation - own_mean, 2)), 0), NULL) AS levene_w
        FROM (
            SELECT *, count(*) OVER own AS n, avg(deviation) OVER own AS own_mean,
                   avg(deviation) OVER (PARTITION BY question) AS overall_mean
            FROM (SELECT *, abs(v - quantile_cont(v, 0.5) OVER (PARTITION BY question, cohort)) AS deviation
                  FROM {relation})
            WINDOW own AS (PARTITION BY question, cohort)
        )
        GROUP BY question
    )"""
    test_results = with_f_p_value(
        test_stats, "levene_w", "num_cohorts - 1", "num_rows - num_cohorts", "levene_p"
    )
    return f"(SELECT *, levene_p < 0.05 AS variances_differ FROM {test_results})"


# Expressions that assign a home to cohort a or b for each of the three predefined comparisons.
COHORTS = {
    "fips": "CASE fips WHEN 6037 THEN 'a' WHEN 6059 THEN 'b' END",
    "bathroomcnt": "CASE WHEN bathroomcnt <= 2 THEN 'a' WHEN bathroomcnt > 2 THEN 'b' END",
    "bedroomcnt": "CASE WHEN bedroomcnt <= 3 THEN 'a' WHEN bedroomcnt > 3 THEN 'b' END",
}


def _cohort_errors(homes: str) -> str:
    return union(
        f"SELECT '{question}' AS question, {cohort_expr} AS cohort, logerror AS v FROM {homes} "
        "WHERE cohort IS NOT NULL AND v IS NOT NULL"
        for question, cohort_expr in COHORTS.items()
    )


def mean_comparisons(homes: str) -> str:
    """Compute Welch's t-test on ``logerror`` for each comparison in ``COHORTS``."""
    return with_welch_test(f"""(
        SELECT question, {cohort_moments({"a": "cohort = 'a'", "b": "cohort = 'b'"})}
        FROM (SELECT unnest({list(COHORTS)}) AS question) LEFT JOIN {_cohort_errors(homes)} USING (question)
        GROUP BY question
    )""")


def cohort_comparisons(homes: str) -> str:
    """Compute Welch's and Levene's tests on ``logerror`` for each comparison in ``COHORTS``."""
    return f"""
        SELECT means.* EXCLUDE (means_differ), levene_w, levene_p, variances_differ, means_differ
        FROM {mean_comparisons(homes)} means LEFT JOIN {levene_test(_cohort_errors(homes))} USING (question)
    """
