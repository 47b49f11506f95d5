SELECT DISTINCT record_id, store_id, slug, run_at, stockcode,
    if(isnan(instore_price), NULL, instore_price) AS instore_price
FROM bundled_products
QUALIFY run_at = max(run_at) OVER (PARTITION BY store_id, slug)
