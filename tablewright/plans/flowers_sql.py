"""DuckDB reference queries for the deterministic results of the flower jobs."""

from tablewright.plans.shared_sql import FLOWERS, z_score

FLOWER_SAMPLE = (
    f"SELECT * FROM {FLOWERS} ORDER BY md5('123:' || row_id), row_id LIMIT 15"
)

PROPOSED_CLUSTERS = f"""
WITH scaled AS (SELECT *, {z_score("sepal_width")} AS x, {z_score("petal_width")} AS y FROM {FLOWERS}),
measured AS (
    SELECT *, [pow(x - c[1], 2) + pow(y - c[2], 2) FOR c IN [[0.9, -0.9], [-1.1, 0.05], [0.1, 1.6]]] AS distances
    FROM scaled WHERE x IS NOT NULL AND y IS NOT NULL
),
members AS (SELECT *, list_min(distances) AS distance, list_position(distances, distance) - 1 AS cluster FROM measured)
SELECT cluster, count(distance) AS num_rows, avg(sepal_width) AS mean_sepal_width, avg(petal_width) AS mean_petal_width,
       coalesce(sum(distance), 0) AS inertia, sum(inertia) OVER () AS total_inertia
FROM (SELECT unnest([0, 1, 2]) AS cluster) LEFT JOIN members USING (cluster)
GROUP BY cluster
"""
