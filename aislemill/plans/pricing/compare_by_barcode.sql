WITH store_prices AS (
    SELECT feed, gtin14, date_trunc('week', run_at - INTERVAL 2 DAY)::DATE + 2 AS offer_week, store_id,
        min(price) AS price
    FROM {{coded_prices}}
    GROUP BY ALL
), medians AS (
    SELECT feed, gtin14, offer_week, count(*) AS stores,
        list(price ORDER BY price)[(count(*) + 1) // 2] AS price
    FROM store_prices
    GROUP BY feed, gtin14, offer_week
)
SELECT gtin14, offer_week, a.price AS bundled_price, b.price AS results_price,
    a.stores AS bundled_stores, b.stores AS results_stores,
    CASE WHEN a.price < b.price THEN a.feed WHEN b.price < a.price THEN b.feed ELSE 'same' END AS cheaper
FROM medians a JOIN medians b USING (gtin14, offer_week)
WHERE a.feed = 'bundled' AND b.feed = 'results'
