SELECT feed, week, runs, completed, errors, runs - completed - errors AS unfinished,
    completed / runs AS success_rate,
    times[(completed + 1) // 2] AS median_seconds,
    times[(95 * completed + 99) // 100] AS p95_seconds
FROM (
    SELECT feed, date_trunc('week', started_at)::DATE AS week, count(*) AS runs,
        count(*) FILTER (outcome = 'Completed') AS completed,
        count(*) FILTER (outcome = 'Error') AS errors,
        list(seconds ORDER BY seconds) FILTER (outcome = 'Completed') AS times
    FROM {{runs}}
    WHERE starts > 0
    GROUP BY ALL
)
