"""DuckDB reference queries for the jobs on sales records."""

from tablewright.plans.shared_sql import ROLL, SALES


def last_sales_where(condition: str) -> str:
    """Build a query for each parcel's latest sale among the rows matching ``condition``."""
    return f"""
        SELECT * FROM {SALES} WHERE parcelid IS NOT NULL AND {condition}
        QUALIFY row_number() OVER (
            PARTITION BY parcelid ORDER BY transactiondate DESC NULLS LAST, logerror DESC NULLS LAST
        ) = 1
    """


SALES_OF_YEAR = f"SELECT * FROM {SALES} WHERE transactiondate::VARCHAR LIKE '2017%'"

LAST_SALES = last_sales_where("true")

COLUMN_MAXIMA = f"""
SELECT parcelid, max(logerror) AS logerror, max(transactiondate) AS transactiondate
FROM {SALES} WHERE parcelid IS NOT NULL GROUP BY parcelid
"""

LATEST_DATE_PER_ERROR = f"""
SELECT parcelid, logerror, max(transactiondate) AS transactiondate
FROM {SALES} WHERE parcelid IS NOT NULL GROUP BY parcelid, logerror
"""

EVER_SOLD_PARCELS = f"SELECT * FROM {ROLL} JOIN ({COLUMN_MAXIMA}) USING (parcelid)"

ROWS_PER_PARCEL = """
SELECT parcelid, count(*) AS num_rows, count(*) > 1 AS is_repeated
FROM predictions_2017 JOIN properties_2017 USING (parcelid) GROUP BY parcelid
"""

FREQUENT_PARCELS = """
SELECT parcelid, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM predictions_2017 WHERE parcelid IS NOT NULL GROUP BY parcelid
QUALIFY estimated_rows * 1000 >= total_rows
"""

MERGED_LAST_SALES = f"""
SELECT merged.*,
       CASE WHEN loaded.parcelid IS NULL THEN 'inserted'
            WHEN loaded.logerror IS NOT DISTINCT FROM merged.logerror
                 AND loaded.transactiondate = merged.transactiondate THEN 'loaded'
            ELSE 'updated' END AS last_change
FROM ({LAST_SALES}) merged
LEFT JOIN ({last_sales_where("transactiondate BETWEEN '2017-01-01' AND '2017-09-30'")}) loaded
       ON loaded.parcelid = merged.parcelid
"""
