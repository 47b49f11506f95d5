-- Both feeds' usable prices that have a valid barcode.
SELECT * FROM (SELECT *, {{gtin14:code}} AS gtin14 FROM {{listings}})
WHERE gtin14 IS NOT NULL AND isfinite(price) AND price > 0
