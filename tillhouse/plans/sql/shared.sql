WITH
catalog AS (
    SELECT DISTINCT *, right(uid, 36) AS color, cloud_prod_id AS product FROM catalog_rows
),
colors AS (
    SELECT * FROM catalog QUALIFY row_number() OVER (PARTITION BY color ORDER BY source_file, row_num) = 1
),
products AS (
    SELECT *,
           hash_key(category || product_type) AS category_id,
           translate(coalesce(title, ''), '''"', '') AS stored_title,
           translate(coalesce(subtitle, ''), '''"', '') AS stored_subtitle
    FROM catalog QUALIFY row_number() OVER (PARTITION BY product ORDER BY source_file, row_num) = 1
),
color_states AS (
    SELECT * FROM catalog
    QUALIFY row_number() OVER (PARTITION BY color, snapshot_at ORDER BY source_file, row_num) = 1
),
uid_states AS (
    SELECT * FROM catalog
    QUALIFY row_number() OVER (PARTITION BY uid, snapshot_at ORDER BY source_file, row_num) = 1
),
channel_lists AS (
    SELECT *,
           regexp_extract_all(channel, $$'(?:[^'\\\n]|\\.)*'|"(?:[^"\\\n]|\\.)*"$$) AS literals,
           regexp_full_match(
               regexp_replace(channel, $$'(?:[^'\\\n]|\\.)*'|"(?:[^"\\\n]|\\.)*"$$, '""', 'g'),
               '\s*\[\s*(""\s*(,\s*""\s*)*,?\s*)?\]\s*'
           ) AS is_list
    FROM catalog
),
channel_elements AS (
    SELECT source_file, row_num, product, coalesce(array_to_string(list_transform(
               regexp_extract_all(literal[2:-2], '\\x..|\\u....|\\U........|\\.|[^\\]+'),
               lambda piece: CASE
                   WHEN piece[1:2] IN ('\x', '\u', '\U') THEN chr(('0x' || piece[3:])::INTEGER)
                   WHEN piece IN ('\\', '\''', '\"') THEN piece[2]
                   WHEN piece = '\n' THEN chr(10)
                   WHEN piece = '\r' THEN chr(13)
                   WHEN piece = '\t' THEN chr(9)
                   ELSE piece
               END), ''), '') AS channel
    FROM (SELECT source_file, row_num, product, unnest(literals) AS literal FROM channel_lists WHERE is_list)
),
product_channels AS (
    SELECT DISTINCT product, channel FROM channel_elements
),
tickets AS (
    SELECT *,
           right(uid, 36) AS color,
           CASE WHEN regexp_full_match(sale_date, '\d{4}-\d\d-\d\d') AND sale_date NOT LIKE '0000%'
                THEN try_cast(sale_date AS DATE) END AS sale_day,
           CASE WHEN regexp_matches(sale_date, '(^|-)\d{1,4}-\d{1,4}-\d{1,4}$')
                THEN string_split(sale_date, '-')[-3:] END AS pieces,
           pieces[1] || pieces[2] || pieces[3] AS date_digits
    FROM ticket_rows
),
sales AS (
    SELECT * FROM tickets WHERE amount IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticket_id, sale_date ORDER BY source_file, row_num) = 1
),
credited_sales AS (
    SELECT s.*, c.color_description, p.product, p.title, p.subtitle, p.stored_title, p.stored_subtitle,
           p.category, p.product_type, p.category_id, p.label
    FROM sales s LEFT JOIN colors c ON s.color = c.color LEFT JOIN products p ON c.product = p.product
),
product_sales AS (
    SELECT product, stored_title, stored_subtitle, category, product_type, category_id,
           count(*) AS tickets, sum(amount)::DECIMAL(28, 2) AS total_sales
    FROM credited_sales GROUP BY ALL
),
category_sales AS (
    SELECT category_id AS category, sum(amount)::DECIMAL(28, 2) AS sum_category_sales
    FROM credited_sales GROUP BY category_id
),
listed_sales AS (
    SELECT s.*, l.snapshot_at, l.category, l.current_price, l.full_price, l.currency AS listed_currency
    FROM sales s LEFT JOIN catalog l ON s.uid = l.uid AND l.snapshot_at::DATE <= s.sale_day
    WHERE s.sale_day IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY s.ticket_id, s.sale_date ORDER BY l.snapshot_at DESC, l.source_file, l.row_num) = 1
),
-- The values behind the keys of each warehouse table after a full load.
loaded_keys AS (
    SELECT 'currency_dim' AS table_name, currency AS value FROM catalog
    WHERE length(translate(currency, '''"', '')) <= 3
    UNION SELECT 'product_type_dim', product_type FROM catalog WHERE length(translate(product_type, '''"', '')) <= 50
    UNION SELECT 'label_dim', label FROM catalog WHERE length(translate(label, '''"', '')) <= 50
    UNION SELECT 'channel_dim', channel FROM product_channels WHERE length(translate(channel, '''"', '')) <= 50
    UNION SELECT 'category_dim', category || product_type FROM catalog
    WHERE length(translate(category, '''"', '')) <= 50
    UNION SELECT 'product_dim', product FROM catalog
    UNION SELECT 'product_channel_dim', md5(channel) || product FROM product_channels
    UNION SELECT 'color_dim', color FROM catalog
    UNION SELECT 'date_dim', date_digits FROM tickets WHERE date_digits IS NOT NULL
    UNION SELECT 'sales_fact', ticket_id || '/' || sale_date FROM sales
),
loaded_tables AS (
    SELECT table_name, count(value) AS row_count,
           CASE WHEN table_name = 'sales_fact'
                THEN (SELECT coalesce(sum(amount), 0) FROM sales)::DECIMAL(28, 2) END AS total_sales
    FROM unnest(['currency_dim', 'product_type_dim', 'label_dim', 'channel_dim', 'category_dim', 'product_dim',
                 'product_channel_dim', 'color_dim', 'date_dim', 'sales_fact']) AS names(table_name)
    LEFT JOIN loaded_keys USING (table_name) GROUP BY table_name
),
decoded_pages AS (
    SELECT *, CASE WHEN json_type(list) = 'ARRAY' THEN json_extract(list, '$[*]') END AS items
    FROM (
        SELECT DISTINCT crawl_id, category, page_no, coalesce(json_valid(body), false) AS readable,
               CASE WHEN json_valid(body) THEN json_extract(body, '$.data.products.products') END AS list
        FROM feed_pages
    )
),
judged_pages AS (
    SELECT p.*, t.priority,
           CASE WHEN t.priority IS NULL THEN 'unknown_term'
                WHEN page_no >= 200 THEN 'over_limit'
                WHEN EXISTS (
                    SELECT 1 FROM decoded_pages e
                    WHERE (e.crawl_id, e.category) = (p.crawl_id, p.category)
                      AND e.page_no < p.page_no AND e.readable AND e.items IS NULL) THEN 'after_end'
                WHEN readable AND items IS NULL THEN 'end'
                WHEN NOT readable THEN 'unreadable'
                ELSE 'used' END AS status
    FROM decoded_pages p LEFT JOIN search_terms t USING (category)
),
page_items AS (
    SELECT crawl_id, category, page_no, priority, status,
           (generate_subscripts(items, 1) - 1)::INTEGER AS item_pos, unnest(items) AS item
    FROM judged_pages
),
page_colorways AS (
    SELECT *, (item ->> 'cloudProductId') || (colorway ->> 'cloudProductId') AS uid
    FROM (
        SELECT *, generate_subscripts(json_extract(item, '$.colorways[*]'), 1)::INTEGER AS color_num,
               unnest(json_extract(item, '$.colorways[*]')) AS colorway
        FROM page_items WHERE (item ->> 'productType') = 'FOOTWEAR'
    )
)
