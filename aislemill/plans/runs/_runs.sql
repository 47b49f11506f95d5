-- One row per run.
SELECT feed, run_id,
    min(CASE WHEN json_valid(run_config) THEN run_config ->> '$.extract.store_id' END) AS store,
    count(*) FILTER (run_status = 'Started') AS starts,
    min(run_timestamp) FILTER (run_status = 'Started') AS started_at,
    max(run_timestamp) FILTER (run_status IN ('Completed', 'Error')) AS ended_at,
    CASE WHEN bool_or(run_status = 'Error') THEN 'Error'
        WHEN bool_or(run_status = 'Completed') THEN 'Completed' ELSE 'Unfinished' END AS outcome,
    (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS seconds
FROM run_logs
GROUP BY feed, run_id
