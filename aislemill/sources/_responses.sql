-- Both feeds' distinct responses.
SELECT DISTINCT 'bundled' AS feed, * FROM bundled_pages
UNION ALL
SELECT DISTINCT 'results', * FROM results_pages
