WITH lowest AS (
    SELECT store_id, slug, base_unit, stockcode,
        min((20000 * dividend + divisor) // (2 * divisor)) / 10000 AS unit_price
    FROM {{unit_prices}}
    JOIN (SELECT store_id, slug, max(run_at) AS run_at FROM bundled_products GROUP BY ALL)
        USING (store_id, slug, run_at)
    WHERE stockcode IS NOT NULL AND dividend > 0 AND divisor > 0
    GROUP BY ALL
)
SELECT store_id, slug, base_unit, row_number() OVER shelf::INTEGER AS place, stockcode, unit_price
FROM lowest
WINDOW shelf AS (PARTITION BY store_id, slug, base_unit ORDER BY unit_price, stockcode)
QUALIFY place <= 3
