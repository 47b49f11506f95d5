-- Both feeds' records under common column names.
SELECT 'bundled' AS feed, record_id, run_id, store_id, run_at, slug, page, name, brand, package_size,
    stockcode AS product_key, barcode AS code, instore_price AS price, instore_was_price AS was_price
FROM bundled_products
UNION ALL
SELECT 'results', record_id, run_id, store_id, run_at, slug, page, name, brand, package_size,
    product_id, gtin, pricing.now, pricing.was
FROM results_products
