SELECT s.feed, s.run_id, s.run_timestamp AS started_at, e.run_timestamp AS ended_at,
    coalesce(e.run_status, 'Overdue') AS outcome
FROM run_logs s
LEFT JOIN (SELECT * FROM run_logs WHERE run_status IN ('Completed', 'Error')) e
    ON e.feed = s.feed AND e.run_id = s.run_id
    AND e.run_timestamp BETWEEN s.run_timestamp AND s.run_timestamp + INTERVAL 15 MINUTE
WHERE s.run_status = 'Started'
QUALIFY row_number() OVER (
    PARTITION BY s.feed, s.run_id, s.run_timestamp ORDER BY e.run_timestamp, e.run_status DESC) = 1
