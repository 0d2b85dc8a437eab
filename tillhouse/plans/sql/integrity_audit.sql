WITH links AS (
    SELECT 'sales_fact.product' AS subject, 'color_dim' AS table_name, color AS value FROM sales
    UNION ALL SELECT 'sales_fact.date', 'date_dim', date_digits FROM sales
    UNION ALL SELECT 'sales_fact.currency', 'currency_dim', currency FROM sales
    UNION ALL SELECT 'color_dim.product', 'product_dim', product FROM colors
    UNION ALL SELECT 'color_dim.currency', 'currency_dim', currency FROM colors
    UNION ALL SELECT 'product_dim.label', 'label_dim', label FROM products
    UNION ALL SELECT 'product_dim.category', 'category_dim', category || product_type FROM products
    UNION ALL SELECT 'product_channel_dim.product', 'product_dim', product FROM product_channels
    UNION ALL SELECT 'product_channel_dim.channel', 'channel_dim', channel FROM product_channels
    UNION ALL SELECT 'category_dim.product_type', 'product_type_dim', product_type FROM catalog
    WHERE length(translate(category, '''"', '')) <= 50
    QUALIFY row_number() OVER (PARTITION BY category || product_type ORDER BY source_file, row_num) = 1
)
SELECT 'duplicate_key' AS check_type, table_name AS subject, row_count AS rows_checked,
       0::BIGINT AS null_rows, 0::BIGINT AS violations
FROM loaded_tables
UNION ALL
SELECT 'orphan', subject, count(l.table_name), count(l.table_name) - count(l.value),
       count(l.value) - count(k.value)
FROM unnest(['sales_fact.product', 'sales_fact.date', 'sales_fact.currency', 'color_dim.product',
             'color_dim.currency', 'product_dim.label', 'product_dim.category', 'product_channel_dim.product',
             'product_channel_dim.channel', 'category_dim.product_type']) AS subjects(subject)
LEFT JOIN links l USING (subject)
LEFT JOIN loaded_keys k ON l.table_name = k.table_name AND l.value = k.value
GROUP BY subject
