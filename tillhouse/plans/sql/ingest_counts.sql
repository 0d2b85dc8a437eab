SELECT crawl_id, pages_landed, pages_used, coalesce(items_seen, 0) AS items_seen,
       coalesce(footwear_items, 0) AS footwear_items, coalesce(rows_seen, 0) AS rows_seen,
       coalesce(rows_kept, 0) AS rows_kept
FROM (
    SELECT crawl_id, count(*) AS pages_landed, count(*) FILTER (status = 'used') AS pages_used
    FROM judged_pages GROUP BY crawl_id
)
LEFT JOIN (
    SELECT crawl_id, count(*) AS items_seen,
           count(*) FILTER ((item ->> 'productType') = 'FOOTWEAR') AS footwear_items
    FROM page_items WHERE status = 'used' GROUP BY crawl_id
) USING (crawl_id)
LEFT JOIN (
    SELECT crawl_id, count(uid) AS rows_seen, count(DISTINCT uid) AS rows_kept
    FROM page_colorways WHERE status = 'used' GROUP BY crawl_id
) USING (crawl_id)
