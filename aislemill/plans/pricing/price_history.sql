WITH observed AS (
    SELECT store_id, stockcode, run_at, min(price) AS price FROM {{shelf_prices}} GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY store_id, stockcode ORDER BY run_at)
        - row_number() OVER (PARTITION BY store_id, stockcode, price ORDER BY run_at) AS stretch
    FROM observed
)
SELECT store_id, stockcode, min(run_at) AS valid_from,
    lead(min(run_at)) OVER (PARTITION BY store_id, stockcode ORDER BY min(run_at)) AS valid_to,
    max(run_at) AS last_seen, price, count(*) AS observations
FROM numbered
GROUP BY store_id, stockcode, price, stretch
