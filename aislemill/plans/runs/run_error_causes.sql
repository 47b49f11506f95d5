WITH failed AS (
    SELECT *, list_filter(string_split(run_log, chr(10)), lambda line: line != '')[-1] AS last_line
    FROM run_logs
    WHERE run_status = 'Error'
), causes AS (
    SELECT feed,
        coalesce(nullif(regexp_extract(last_line, '^([A-Za-z0-9._]+):', 1), ''), 'unknown') AS error_type,
        count(*) AS errors, count(DISTINCT run_id) AS runs,
        min(run_timestamp) AS first_at, max(run_timestamp) AS last_at
    FROM failed
    GROUP BY ALL
)
SELECT *, errors / sum(errors) OVER (PARTITION BY feed) AS share FROM causes
