WITH found AS (
    SELECT DISTINCT crawl_id, uid, category AS found_category,
           arg_min(category, priority) OVER (PARTITION BY crawl_id, uid) AS kept_category
    FROM page_colorways WHERE status = 'used' AND uid IS NOT NULL
)
SELECT found_category, kept_category, count(*) AS colorways,
       count(*) / sum(count(*)) OVER (PARTITION BY found_category) AS share
FROM found GROUP BY found_category, kept_category
