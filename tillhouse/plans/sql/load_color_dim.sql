SELECT color AS id, product_id AS offline_id, short_id, color = product AS is_main,
       translate(coalesce(color_description, ''), '''"', '') AS description, color_num,
       round(color_full_price)::BIGINT AS full_price, color_current_price AS current_price,
       color_in_stock AS in_stock, coming_soon, best_seller, is_excluded AS excluded, launch, member_exclusive,
       translate(coalesce(prebuild_id, ''), '''"', '') AS pre_build_id, color_new AS is_new,
       translate(coalesce(color_image_url, ''), '''"', '') AS image_url, product, hash_key(currency) AS currency
FROM colors
