WITH RECURSIVE codes AS (
    SELECT DISTINCT {'feed': feed, 'key': product_key} AS product, {{gtin14:code}} AS gtin14
    FROM (SELECT DISTINCT feed, product_key, code FROM {{listings}} WHERE product_key IS NOT NULL)
), reach(product, member) AS (
    SELECT DISTINCT product, product FROM codes
    UNION
    SELECT reach.product, other.product
    FROM reach
    JOIN codes own ON own.product = reach.member
    JOIN codes other ON other.gtin14 = own.gtin14
)
SELECT reach.product.feed AS feed, reach.product.key AS product_key,
    min(member).feed AS root_feed, min(member).key AS root_key,
    count(DISTINCT member) AS members, count(DISTINCT gtin14) AS barcodes
FROM reach JOIN codes ON codes.product = reach.member
GROUP BY 1, 2
