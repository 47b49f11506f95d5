SELECT DISTINCT stockcode, barcode,
    replace('w' || coalesce(stockcode::VARCHAR, 'None') || '-' || coalesce(barcode, 'None'), ' ', '') AS id
FROM bundled_products
