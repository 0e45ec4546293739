"""DuckDB reference queries for the estimation error jobs on the sales table."""

from tablewright.plans import shared_sql as sql
from tablewright.plans.sales.records_sql import LAST_SALES

SALES_WITH_PARCELS = f"(SELECT *, logerror AS v FROM {sql.SALES} JOIN {sql.ROLL} USING (parcelid) WHERE logerror IS NOT NULL)"

ERROR_QUANTILES = " UNION ALL ".join(
    f"SELECT {pct} AS pct, count(logerror) AS num_values, quantile_cont(logerror, {pct / 100}) AS quantile_value "
    f"FROM {sql.SALES}"
    for pct in (1, 5, 25, 50, 75, 95, 99)
)

COUNTY_VARIANCES = f"""
SELECT coalesce(num_cohorts, 0) AS num_cohorts, coalesce(num_rows, 0) AS num_rows, levene_w, levene_p, variances_differ
FROM (SELECT 'county' AS question)
LEFT JOIN {sql.levene_test(f"(SELECT 'county' AS question, fips AS cohort, v FROM {SALES_WITH_PARCELS} WHERE fips IS NOT NULL)")}
USING (question)
"""

_COUNTY_PAIRS = """(
    SELECT a.fips AS fips_a, b.fips AS fips_b, a.n AS n_a, b.n AS n_b,
           a.mean AS mean_a, b.mean AS mean_b, a.var AS var_a, b.var AS var_b
    FROM counties a JOIN counties b ON a.fips < b.fips
)"""

COUNTY_MEANS = f"""
WITH counties AS (SELECT fips, count(*) AS n, avg(v) AS mean, var_samp(v) AS var FROM {SALES_WITH_PARCELS} GROUP BY fips)
SELECT * FROM {sql.with_welch_test(_COUNTY_PAIRS)}
"""

COHORT_COMPARISONS = (
    f"WITH sold AS {SALES_WITH_PARCELS} {sql.cohort_comparisons('sold')}"
)

_CITY_VS_REST_MOMENTS = f"""(
    SELECT city AS regionidcity, {sql.cohort_moments({"a": "regionidcity = city", "b": "regionidcity <> city"})}
    FROM (SELECT *, unnest((SELECT list(DISTINCT regionidcity) FROM sold)) AS city FROM sold)
    GROUP BY city
)"""

CITY_VS_REST_COMPARISONS = f"""
WITH sold AS (
    SELECT regionidcity, logerror AS v FROM ({LAST_SALES}) JOIN properties_2017 USING (parcelid)
    WHERE logerror IS NOT NULL AND regionidcity IS NOT NULL
)
SELECT * FROM {sql.with_welch_test(_CITY_VS_REST_MOMENTS)}
"""

CITY_BOXPLOTS = sql.boxplots(SALES_WITH_PARCELS, "regionidcity")

ERROR_BY_ROOMS = f"""
WITH points AS (
    UNPIVOT (SELECT bathroomcnt, bedroomcnt, logerror FROM {SALES_WITH_PARCELS}) ON bathroomcnt, bedroomcnt
    INTO NAME column_name VALUE v
)
SELECT points.column_name AS x_column, x.bin AS x_bin, y.bin AS y_bin,
       x.lower_edge AS x_lower, y.lower_edge AS y_lower, count(*) AS num_rows
FROM points
JOIN {sql.left_closed_bins("points")} x ON x.column_name = points.column_name AND {sql.in_bin("v", "x")}
JOIN {sql.left_closed_bins("(SELECT column_name, logerror AS v FROM points)")} y
  ON y.column_name = points.column_name AND {sql.in_bin("logerror", "y")}
GROUP BY ALL
"""
