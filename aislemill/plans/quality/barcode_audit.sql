WITH codes AS (
    SELECT feed, product_key, coalesce(code, '') AS raw_code, count(DISTINCT record_id) AS records
    FROM {{listings}}
    WHERE product_key IS NOT NULL
    GROUP BY ALL
)
SELECT feed, product_key, raw_code,
    CASE WHEN digits = '' THEN 'missing'
        WHEN regexp_matches(digits, '[^0-9]') OR length(digits) NOT IN (8, 12, 13, 14) THEN 'malformed'
        WHEN trim(digits, '0') = '' THEN 'placeholder'
        WHEN gtin14 IS NULL THEN 'bad_check' ELSE 'valid' END AS verdict,
    gtin14, records
FROM (SELECT *, replace(raw_code, ' ', '') AS digits, {{gtin14:raw_code}} AS gtin14 FROM codes)
