SELECT crawl_id, category, page_no, item_pos, 24 * page_no::BIGINT + item_pos AS feed_offset,
       item ->> 'cloudProductId' AS cloud_prod_id, item ->> 'productType' AS product_type,
       item ->> 'title' AS title, item ->> '$.price.currency' AS currency,
       (item ->> '$.price.currentPrice')::DECIMAL(18, 2) AS current_price,
       (item -> 'salesChannel')::VARCHAR[] AS channels,
       coalesce(json_array_length(item, '$.colorways'), 0)::INTEGER AS colorway_count
FROM page_items
