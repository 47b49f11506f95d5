WITH numbered AS (
    SELECT *, max(run_at) OVER (PARTITION BY store_id, stockcode) AS final_at,
        row_number() OVER (PARTITION BY store_id, stockcode ORDER BY run_at)
        - row_number() OVER (PARTITION BY store_id, stockcode, on_offer ORDER BY run_at) AS spell
    FROM {{observations}}
), spells AS (
    SELECT store_id, stockcode, min(run_at) AS started_at, max(run_at) AS last_seen,
        count(*) AS observations, min(price) AS lowest_price, bool_or(run_at = final_at) AS ongoing
    FROM numbered
    WHERE on_offer
    GROUP BY store_id, stockcode, spell
)
SELECT *, (started_at::DATE - lag(last_seen::DATE) OVER shelf)::INTEGER AS days_since_previous
FROM spells
WINDOW shelf AS (PARTITION BY store_id, stockcode ORDER BY started_at)
