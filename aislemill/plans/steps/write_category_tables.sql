WITH newest AS (
    SELECT record_id, slug, {{table_name:slug}} AS name
    FROM results_products
    QUALIFY run_at = max(run_at) OVER (PARTITION BY store_id, slug)
)
SELECT min(name) AS table_name, count(DISTINCT record_id) AS row_count
FROM newest
GROUP BY lower(name)
HAVING count(DISTINCT slug) = 1
