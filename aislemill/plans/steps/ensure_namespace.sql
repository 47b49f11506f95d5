SELECT store_id, count(*) AS crawls, feed
FROM category_lists
WHERE feed IN ('bundled', 'results')
GROUP BY ALL
