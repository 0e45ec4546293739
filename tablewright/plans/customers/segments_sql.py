"""DuckDB reference queries for the jobs that use the baseline customer segments."""

_CLUSTER_ASSIGNMENTS = """(
    SELECT *, list_min(distances) AS squared_distance,
           if(squared_distance IS NULL, NULL, list_position(distances, squared_distance) - 1) AS cluster
    FROM (
        SELECT *, [pow(annual_income - c[1], 2) + pow(spending_score - c[2], 2)
                   FOR c IN [[30, 25], [35, 75], [60, 45], [110, 80], [115, 20]]] AS distances
        FROM mall_customers
    )
)"""

NEAREST_SEGMENTS = f"""
SELECT customer_id, cluster, 'cluster_' || cluster AS cluster_label, squared_distance FROM {_CLUSTER_ASSIGNMENTS}
"""

SEGMENT_SAMPLES = f"""
WITH members AS (SELECT * FROM {_CLUSTER_ASSIGNMENTS} WHERE cluster IS NOT NULL)
SELECT cluster, 'point' AS kind, customer_id, annual_income::DOUBLE AS annual_income,
       spending_score::DOUBLE AS spending_score, count(*) OVER (PARTITION BY cluster) AS cluster_size
FROM members QUALIFY row_number() OVER (PARTITION BY cluster ORDER BY md5('123:' || customer_id)) <= 100
UNION ALL
SELECT cluster, 'centroid', NULL, avg(annual_income), avg(spending_score), count(*) FROM members GROUP BY cluster
"""
