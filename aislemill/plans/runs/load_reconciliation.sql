WITH said AS (
    SELECT feed, run_id, regexp_extract(
        message, '^Successful write to table: (.*), rows inserted/updated: (\d+)$', ['name', 'n']) AS load
    FROM {{log_entries}}
), logged AS (
    SELECT feed, run_id, load.name AS table_name, sum(try_cast(load.n AS BIGINT))::BIGINT AS logged_rows
    FROM said
    WHERE load.n != ''
    GROUP BY ALL
), kept AS (
    SELECT feed, run_id, table_name, count(DISTINCT record_id) AS kept_rows,
        count(*) - count(DISTINCT record_id) AS repeated_rows
    FROM (SELECT *, {{table_name:slug}} AS table_name FROM {{listings}})
    GROUP BY ALL
)
SELECT *, CASE WHEN logged_rows IS NULL THEN 'not_logged' WHEN kept_rows IS NULL THEN 'not_kept'
    WHEN logged_rows = kept_rows THEN 'match' ELSE 'differs' END AS verdict
FROM logged FULL JOIN kept USING (feed, run_id, table_name)
