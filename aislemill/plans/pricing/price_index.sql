WITH weekly AS (
    SELECT slug, store_id, stockcode, date_trunc('week', run_at)::DATE AS week, min(price) AS price
    FROM {{shelf_prices}}
    GROUP BY ALL
), links AS (
    SELECT a.slug, a.week, count(b.price) AS matched, coalesce(geomean(a.price / b.price), 1) AS link
    FROM weekly a LEFT JOIN weekly b
        ON (a.slug, a.store_id, a.stockcode, a.week) = (b.slug, b.store_id, b.stockcode, b.week + 7)
    GROUP BY a.slug, a.week
)
SELECT *, 100 * product(link) OVER (PARTITION BY slug ORDER BY week) AS price_index FROM links
