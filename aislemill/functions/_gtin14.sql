-- A valid barcode as 14 digits, else null.
CASE WHEN regexp_full_match(replace({{value}}, ' ', ''), '[0-9]{8}|[0-9]{12,14}')
    AND regexp_matches({{value}}, '[1-9]')
    AND list_sum(list_transform(
        string_split(lpad(replace({{value}}, ' ', ''), 14, '0'), ''),
        lambda digit, place: (ascii(digit) - 48) * (1 + 2 * (place % 2))
    )) % 10 = 0
THEN lpad(replace({{value}}, ' ', ''), 14, '0') END
