WITH observed AS (
    SELECT store_id, stockcode, run_at, min(price) AS price FROM {{shelf_prices}} GROUP BY ALL
), weeks AS (
    SELECT store_id, stockcode,
        unnest(generate_series(date_trunc('week', min(run_at)), max(run_at), INTERVAL 7 DAY)) AS monday
    FROM observed
    GROUP BY store_id, stockcode
)
SELECT w.store_id, w.stockcode, monday::DATE AS week, price, run_at AS observed_at,
    run_at < monday AS carried
FROM weeks w ASOF JOIN observed o
    ON w.store_id = o.store_id AND w.stockcode = o.stockcode AND monday + INTERVAL 7 DAY > run_at
