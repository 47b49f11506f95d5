WITH store_prices AS (
    SELECT product_id, date_trunc('week', run_at - INTERVAL 2 DAY)::DATE + 2 AS offer_week, store_id,
        min(pricing.now) AS price
    FROM results_products
    WHERE product_id IS NOT NULL AND isfinite(pricing.now) AND pricing.now > 0
    GROUP BY ALL
)
SELECT product_id, offer_week, count(*) AS stores, min(price) AS lowest, median(price) AS median,
    max(price) AS highest, first(store_id ORDER BY price, store_id) AS cheapest_store
FROM store_prices
GROUP BY product_id, offer_week
HAVING count(*) >= 2
