WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY feed, crawl_id ORDER BY fetched_at, response_id) AS place,
        count(*) OVER (PARTITION BY feed, crawl_id) AS responses
    FROM {{responses}}
), failed AS (
    SELECT *, place - row_number() OVER (PARTITION BY feed, crawl_id ORDER BY place) AS burst
    FROM numbered
    WHERE status IS DISTINCT FROM 200
)
SELECT feed, arg_min(response_id, place) AS first_response_id, crawl_id,
    min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS failures,
    count(*) FILTER (status = 429) AS throttled, max(place) < max(responses) AS recovered
FROM failed
GROUP BY feed, crawl_id, burst
HAVING count(*) >= 3
