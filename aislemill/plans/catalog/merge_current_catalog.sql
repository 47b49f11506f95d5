SELECT store_id, stockcode, record_id, run_at,
    min(run_at) OVER (PARTITION BY store_id, stockcode) AS first_seen,
    slug, name, if(isnan(instore_price), NULL, instore_price) AS instore_price
FROM bundled_products
WHERE stockcode IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY store_id, stockcode ORDER BY run_at DESC, record_id DESC) = 1
