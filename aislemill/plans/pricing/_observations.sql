-- The last priced record per store, product and run.
SELECT * FROM {{shelf_prices}}
QUALIFY record_id = max(record_id) OVER (PARTITION BY store_id, stockcode, run_at)
