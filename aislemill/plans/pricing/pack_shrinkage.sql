WITH kept AS (
    SELECT store_id, stockcode, run_at, price, pack.amount AS amount, pack.measure AS measure
    FROM (SELECT *, {{pack:package_size}} AS pack FROM {{shelf_prices}})
    WHERE pack.amount > 0
    QUALIFY record_id = max(record_id) OVER (PARTITION BY store_id, stockcode, run_at)
)
SELECT store_id, stockcode, run_at, measure, lag(amount) OVER shelf AS old_amount, amount AS new_amount,
    lag(price) OVER shelf AS old_price, price AS new_price,
    (price / amount) / (old_price / old_amount) AS unit_price_ratio
FROM kept
WINDOW shelf AS (PARTITION BY store_id, stockcode ORDER BY run_at)
QUALIFY measure = lag(measure) OVER shelf AND amount < old_amount AND price >= old_price
