SELECT * EXCLUDE (additional_attributes),
    additional_attributes.maximum_size AS additional_attributes_maximum_size,
    additional_attributes.display_value AS additional_attributes_display_value, 'bundled' AS feed
FROM bundled_products
UNION ALL BY NAME
SELECT * EXCLUDE (pricing), pricing.now AS pricing_now, pricing.was AS pricing_was,
    pricing.unit.quantity AS pricing_unit_quantity, pricing.unit.measure AS pricing_unit_measure,
    pricing.unit.price AS pricing_unit_price, 'results' AS feed
FROM results_products
