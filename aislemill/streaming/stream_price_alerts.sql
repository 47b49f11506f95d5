SELECT *, min(price) OVER earlier AS previous_low
FROM (SELECT store_id, stockcode, loaded_at, min(price) AS price FROM {{shelf_prices}} GROUP BY ALL)
WINDOW earlier AS (
    PARTITION BY store_id, stockcode ORDER BY loaded_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY price < previous_low
