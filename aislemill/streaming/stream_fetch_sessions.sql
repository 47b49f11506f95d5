WITH gaps AS (
    SELECT *, fetched_at > lag(fetched_at) OVER store + INTERVAL 5 MINUTE AS opens
    FROM (SELECT DISTINCT * FROM bundled_pages)
    WINDOW store AS (PARTITION BY store_id ORDER BY fetched_at)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY store_id ORDER BY fetched_at) AS number
    FROM gaps
)
SELECT store_id, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS responses,
    count(*) FILTER (status IS DISTINCT FROM 200) AS failures, count(DISTINCT crawl_id) AS crawls
FROM numbered
GROUP BY store_id, number
