SELECT feed, run_id, table_name, count(DISTINCT (slug, page)) AS pages,
    count(DISTINCT record_id) AS row_count
FROM (SELECT *, {{table_name:slug}} AS table_name FROM {{listings}})
GROUP BY ALL
