"""DuckDB reference SQL for the customer stream's output after all input has been processed."""

LABELLED_CUSTOMERS = """
WITH scaled AS (
    SELECT customer_id, (annual_income - 72) / 37 AS income_z, (spending_score - 49) / 23 AS score_z
    FROM mall_customers
),
measured AS (
    SELECT *, [pow(income_z - c[1], 2) + pow(score_z - c[2], 2)
               FOR c IN [[-0.61, 0.02], [1.07, 1.28], [1.23, -1.16]]] AS distances
    FROM scaled
)
SELECT customer_id, income_z, score_z,
       if(distances[1] IS NULL, NULL, 'cluster_' || list_position(distances, list_min(distances)) - 1) AS cluster
FROM measured
"""
