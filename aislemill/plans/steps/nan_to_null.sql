SELECT record_id, name, if(isnan(instore_price), NULL, instore_price) AS instore_price,
    if(isnan(instore_was_price), NULL, instore_was_price) AS instore_was_price
FROM bundled_products
