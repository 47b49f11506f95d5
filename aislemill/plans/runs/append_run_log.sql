SELECT feed, count(run_id) AS stored_rows, count(*) FILTER (run_status = 'Started') AS refused_rows,
    count(DISTINCT run_id) AS run_ids, coalesce(max(run_id), 0) + 1 AS next_run_id
FROM run_logs FULL JOIN (VALUES ('bundled'), ('results')) feeds(feed) USING (feed)
GROUP BY ALL
