-- A text with each word capitalised and single spaces.
coalesce(array_to_string(list_transform(
    regexp_extract_all({{value}}, '[^\p{Z}\t-\r\x{85}]+'), lambda word: upper(word[1]) || lower(word[2:])
), ' '), '')
