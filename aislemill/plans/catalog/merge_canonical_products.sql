WITH listed AS (
    SELECT *, replace('w' || stockcode || '-' || coalesce(barcode, 'None'), ' ', '') AS id
    FROM bundled_products
    WHERE stockcode IS NOT NULL
), reach AS (
    SELECT id, list_sort(list(DISTINCT if(slug = 'lunch-box', 'household', slug))) AS category_ids,
        count(DISTINCT store_id) AS stores
    FROM listed
    GROUP BY id
)
SELECT id, category_ids, stores, name, {{capitalized:brand}} AS brand,
    if(isnan(instore_price), NULL, instore_price) AS price, lower(package_size) AS package_size,
    details_image_paths[1] AS image_path
FROM listed JOIN reach USING (id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_at DESC, record_id DESC) = 1
