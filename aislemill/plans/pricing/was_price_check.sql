WITH observed AS {{observations}}
SELECT a.store_id, a.stockcode, a.run_at, a.price, a.was_price,
    count(b.price) AS prior_count, max(b.price) AS prior_high,
    CASE WHEN prior_count = 0 THEN 'unknown'
        WHEN prior_high >= a.was_price THEN 'supported' ELSE 'unsupported' END AS verdict
FROM observed a
LEFT JOIN observed b ON a.store_id = b.store_id AND a.stockcode = b.stockcode
    AND b.run_at >= a.run_at - INTERVAL 28 DAY AND b.run_at < a.run_at
WHERE a.on_offer
GROUP BY a.store_id, a.stockcode, a.run_at, a.price, a.was_price
