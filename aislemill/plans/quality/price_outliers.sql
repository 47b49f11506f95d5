WITH medians AS (
    SELECT stockcode, list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price
    FROM {{shelf_prices}}
    GROUP BY stockcode
)
SELECT DISTINCT record_id, store_id, stockcode, instore_price, median_price,
    CASE WHEN instore_price <= 0 OR isinf(instore_price) THEN 'impossible'
        WHEN instore_price > 4 * median_price THEN 'high'
        WHEN instore_price < median_price / 4 THEN 'low' END AS reason
FROM bundled_products LEFT JOIN medians USING (stockcode)
WHERE stockcode IS NOT NULL AND NOT isnan(instore_price) AND reason IS NOT NULL
