SELECT brand, {{capitalized:brand}} AS capitalized FROM (SELECT DISTINCT brand FROM bundled_products)
