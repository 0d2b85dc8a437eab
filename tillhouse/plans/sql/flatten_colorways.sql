SELECT crawl_id, category, page_no, item_pos, color_num, uid, right(item ->> 'id', 12) AS short_id,
       replace(item ->> 'url', '{countryLang}', 'https://shop.example') AS prod_url,
       (item ->> '$.price.currentPrice')::DECIMAL(18, 2) AS current_price,
       colorway ->> 'colorDescription' AS color_description,
       (colorway ->> '$.price.fullPrice')::DECIMAL(18, 2) AS color_full_price,
       (colorway ->> '$.price.currentPrice')::DECIMAL(18, 2) AS color_current_price,
       (colorway ->> 'inStock')::BOOLEAN AS color_in_stock, colorway ->> '$.images.portraitURL' AS color_image_url
FROM page_colorways
