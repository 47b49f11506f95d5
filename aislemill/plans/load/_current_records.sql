-- Each store's newest snapshot of every slug that has a table of its own.
WITH routes AS (
    SELECT * FROM (SELECT DISTINCT slug, {{table_name:slug}} AS table_name FROM bundled_products)
    QUALIFY count(*) OVER (PARTITION BY lower(table_name)) = 1
)
SELECT DISTINCT * FROM bundled_products JOIN routes USING (slug)
QUALIFY run_at = max(run_at) OVER (PARTITION BY store_id, slug)
