SELECT feed, max(run_id) + 1 AS next_run_id FROM run_logs GROUP BY feed
