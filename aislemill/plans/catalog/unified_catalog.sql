SELECT feed, product_key, name,
    nullif(trim(regexp_replace(lower(brand), '[\p{Z}\t-\r\x{85}]+', ' ', 'g'), ' '), '') AS brand_key,
    pack.amount AS amount, pack.measure AS measure, stores
FROM (SELECT *, {{pack:package_size}} AS pack FROM {{products}})
