-- The lines of the log texts that start an entry.
SELECT feed, run_id, run_timestamp, run_status, line_no,
    try_strptime(regexp_extract(line, '\]\[([^\]]*)', 1), '%Y-%m-%d %H:%M:%S,%g') AS logged_at,
    line[strpos(line, ']: ') + 3:] AS message
FROM (
    SELECT *, unnest(string_split(run_log, chr(10))) AS line,
        generate_subscripts(string_split(run_log, chr(10)), 1) AS line_no
    FROM run_logs
)
WHERE regexp_matches(line, '^\[[A-Z]+\]\[\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}\]: ')
