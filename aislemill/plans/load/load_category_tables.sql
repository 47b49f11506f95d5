SELECT table_name, store_id, run_at, count(*) AS row_count,
    count(*) FILTER (NOT isnan(instore_price)) AS priced_rows, count(name) AS named_rows
FROM {{current_records}}
GROUP BY ALL
