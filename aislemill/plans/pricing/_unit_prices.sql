-- The distinct records with a shelf label, and the label's parts as whole numbers.
WITH labelled AS (
    SELECT DISTINCT record_id, store_id, slug, run_at, stockcode, regexp_extract(
        translate(lower(instore_cup_string), ' ,', ''),
        '^\$(\d+(?:\.\d+)?)/(\d+(?:\.\d+)?)(g|kg|ml|l|ea)$', ['price', 'quantity', 'unit']) AS label
    FROM bundled_products
    WHERE instore_has_cup_price
)
SELECT *,
    (try_cast(label.price AS DECIMAL(24, 6)) * 1000000)::HUGEINT
        * if(label.unit IN ('g', 'ml'), 1000, 1) AS dividend,
    nullif((try_cast(label.quantity AS DECIMAL(24, 6)) * 1000000)::HUGEINT, 0) AS divisor,
    CASE WHEN divisor IS NULL THEN NULL WHEN label.unit IN ('g', 'kg') THEN 'kg'
        WHEN label.unit IN ('ml', 'l') THEN 'l' ELSE 'ea' END AS base_unit
FROM labelled
