SELECT feed, response_id, crawl_id, slug, page, status, status IS NOT DISTINCT FROM 200 AS accepted
FROM {{responses}}
