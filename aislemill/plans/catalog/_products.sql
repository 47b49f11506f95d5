-- Each product's newest listing, and the number of its stores.
SELECT *, count(DISTINCT store_id) OVER (PARTITION BY feed, product_key) AS stores
FROM {{listings}}
WHERE product_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY feed, product_key ORDER BY run_at DESC, record_id DESC) = 1
