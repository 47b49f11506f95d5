WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, fetched_at)
        - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM {{responses}}
)
SELECT feed, window_start, count(*) AS responses,
    count(*) FILTER (status IS DISTINCT FROM 200) AS failures,
    count(*) FILTER (status = 429) AS throttled,
    count(*) FILTER (received_at > fetched_at + INTERVAL 10 MINUTE) AS late,
    coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
FROM windowed
GROUP BY ALL
