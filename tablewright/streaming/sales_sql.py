"""DuckDB reference SQL for the sales streams' outputs after all input has been processed."""

from tablewright.plans import shared_sql as sql
from tablewright.plans.properties.acquire_sql import PARCELS_WITH_LAST_SALE
from tablewright.plans.sales.errors_sql import SALES_WITH_PARCELS

SOLD_PARCELS = f"""
SELECT parcelid, logerror, transactiondate, fips, latitude, longitude, propertylandusedesc
FROM ({PARCELS_WITH_LAST_SALE})
"""

MONTHLY_ERROR = f"""
SELECT date_trunc('month', transactiondate)::DATE AS sale_month, fips,
       count(*) AS num_rows, count(*) - count(logerror) AS num_missing, avg(logerror) AS mean_value,
       stddev_samp(logerror) AS std_value, min(logerror) AS min_value, max(logerror) AS max_value
FROM {sql.SALES} LEFT JOIN properties_2017 USING (parcelid)
WHERE transactiondate IS NOT NULL GROUP BY ALL
"""

MEAN_COMPARISONS = (
    f"WITH sold AS {SALES_WITH_PARCELS} SELECT * FROM {sql.mean_comparisons('sold')}"
)

FLAGGED_SALES = f"""
SELECT sales.*, if(logerror > upper_bound, 'upper', 'lower') AS side,
       if(logerror > upper_bound, logerror - upper_bound, lower_bound - logerror) AS distance
FROM {sql.SALES} sales
JOIN {sql.column_iqr_bounds(f"{sql.SALES} WHERE year(transactiondate) < 2017", "logerror")}
  ON logerror > upper_bound OR logerror < lower_bound
WHERE year(transactiondate) >= 2017
"""
