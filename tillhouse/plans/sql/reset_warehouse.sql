SELECT * FROM (
    SELECT stage, table_name, CASE WHEN stage = 'loaded' THEN row_count ELSE 0 END AS row_count
    FROM (SELECT *, unnest(['created', 'loaded', 'emptied']) AS stage FROM loaded_tables)
)
PIVOT (max(row_count) FOR table_name IN (
    'sales_fact', 'date_dim', 'color_dim', 'product_dim', 'product_channel_dim', 'label_dim', 'channel_dim',
    'category_dim', 'product_type_dim', 'currency_dim'))
