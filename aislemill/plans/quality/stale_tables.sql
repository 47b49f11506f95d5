WITH listings AS {{listings}}, last AS (
    SELECT feed, store_id, slug, run_at AS last_run_at, count(DISTINCT record_id) AS stale_rows
    FROM listings
    GROUP BY feed, store_id, slug, run_at
    QUALIFY run_at = max(run_at) OVER (PARTITION BY feed, store_id, slug)
)
SELECT feed, store_id, slug, last_run_at, max(run_at) AS store_run_at, count(*) AS missed_runs,
    stale_rows
FROM last JOIN (SELECT DISTINCT feed, store_id, run_at FROM listings) USING (feed, store_id)
WHERE run_at > last_run_at
GROUP BY ALL
