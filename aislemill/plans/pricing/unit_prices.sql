SELECT record_id, base_unit, dividend / divisor AS unit_price FROM {{unit_prices}}
