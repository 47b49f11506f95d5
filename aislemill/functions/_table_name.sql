-- The raw table of a slug.
'raw_' || replace(replace(coalesce(array_to_string(list_transform(
    regexp_extract_all({{value}}, '\p{L}+|\P{L}+'), lambda piece: upper(piece[1]) || lower(piece[2:])
), ''), ''), '-', ''), ' ', '') || 'Products'
