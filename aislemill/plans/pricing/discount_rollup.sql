WITH priced AS (
    SELECT DISTINCT feed, record_id, slug, date_trunc('week', run_at)::DATE AS week,
        CASE WHEN isfinite(was_price) AND was_price > price THEN 1 - price / was_price END AS depth
    FROM {{listings}}
    WHERE isfinite(price) AND price > 0
)
SELECT feed, slug, week, count(*) AS records, count(depth) AS offers,
    count(depth) / count(*) AS offer_share, avg(depth) AS mean_depth
FROM priced
GROUP BY ROLLUP (feed, slug, week)
HAVING count(*) > 0
