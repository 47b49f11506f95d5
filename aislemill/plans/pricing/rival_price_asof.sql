WITH prices AS {{coded_prices}}
SELECT a.record_id, a.gtin14, a.price, b.run_at AS rival_at, b.price AS rival_price
FROM prices a
LEFT JOIN (SELECT * FROM prices WHERE feed = 'results') b
    ON a.gtin14 = b.gtin14 AND b.run_at BETWEEN a.run_at - INTERVAL 14 DAY AND a.run_at
WHERE a.feed = 'bundled'
QUALIFY row_number() OVER (PARTITION BY a.record_id ORDER BY b.run_at DESC, b.price) = 1
