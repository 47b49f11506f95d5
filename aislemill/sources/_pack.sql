-- The amount and measure of a pack size.
list_transform(
    [regexp_extract(
        regexp_replace(replace(lower({{value}}), ' ', ''), '^each$', '1pack'),
        '^(?:([0-9]+)x)?([0-9]+(?:\.[0-9]+)?)(g|kg|ml|l|pack)$', ['packs', 'number', 'unit'])],
    lambda size: {
        'amount': (coalesce(try_cast(size.packs AS INTEGER), 1) * try_cast(size.number AS DECIMAL(24, 6))
            * if(size.unit IN ('kg', 'l'), 1000, 1))::DOUBLE,
        'measure': CASE WHEN size.unit IN ('g', 'kg') THEN 'g' WHEN size.unit IN ('ml', 'l') THEN 'ml'
            WHEN size.unit = 'pack' THEN 'ea' END}
)[1]
