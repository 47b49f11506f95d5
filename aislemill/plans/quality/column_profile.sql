WITH texts AS (
    SELECT DISTINCT record_id, slug, stockcode::VARCHAR AS stockcode, barcode, name, brand,
        (if(isnan(instore_price), NULL, instore_price) + 0.0)::VARCHAR AS instore_price,
        (if(isnan(instore_was_price), NULL, instore_was_price) + 0.0)::VARCHAR AS instore_was_price,
        instore_has_cup_price::VARCHAR AS instore_has_cup_price, instore_cup_string, unit, package_size
    FROM bundled_products
), cells AS (
    SELECT * FROM texts UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        stockcode, barcode, name, brand, instore_price, instore_was_price, instore_has_cup_price,
        instore_cup_string, unit, package_size))
)
SELECT slug, column_name, count(*) AS records, count(*) - count(cell) AS missing,
    count(*) FILTER (regexp_full_match(cell, ' *')) AS blank, count(DISTINCT cell) AS distinct_values,
    max(length(cell)::INTEGER) FILTER (column_name NOT IN (
        'stockcode', 'instore_price', 'instore_was_price', 'instore_has_cup_price')) AS max_length
FROM cells
GROUP BY ALL
