-- The distinct bundled records with a stockcode and a usable price.
SELECT DISTINCT record_id, store_id, stockcode, slug, run_at, loaded_at, package_size,
    instore_price AS price, instore_was_price AS was_price,
    coalesce(isfinite(instore_was_price) AND instore_was_price > instore_price, false) AS on_offer
FROM bundled_products
WHERE stockcode IS NOT NULL AND isfinite(instore_price) AND instore_price > 0
