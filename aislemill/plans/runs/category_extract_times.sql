WITH timed AS (
    SELECT *, epoch_ms(lead(logged_at) OVER text) - epoch_ms(logged_at) AS ms,
        lead(message) OVER text AS next_message
    FROM {{log_entries}}
    WINDOW text AS (PARTITION BY feed, run_id, run_timestamp, run_status ORDER BY line_no)
)
SELECT feed, message[strpos(message, ':') + 1:-2] AS category_name,
    count(DISTINCT run_id) AS runs, count(*) AS pages,
    count(*) FILTER (starts_with(next_message, '<Response [')) AS failed_pages,
    sum(ms)::BIGINT AS total_ms, max(ms) AS slowest_ms
FROM timed
WHERE regexp_full_match(message, 'Extracting page \[\d+ / \d+\] of category \[\d+:.*\]')
GROUP BY ALL
