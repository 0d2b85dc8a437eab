WITH catalog_values AS (
    SELECT source_file, row_num, is_list, column_name, bad_value
    FROM channel_lists UNPIVOT INCLUDE NULLS (bad_value FOR column_name IN (
        currency, short_id, cloud_prod_id, product_id, prebuild_id, category, product_type, label, channel))
),
judged AS (
    SELECT 'catalog_rows' AS source_table, source_file, row_num, column_name,
           CASE WHEN bad_value IS NULL AND column_name IN ('currency', 'label', 'channel') THEN 'missing'
                WHEN column_name = 'channel' THEN CASE WHEN NOT is_list THEN 'malformed' END
                WHEN length(translate(bad_value, '''"', '')) > CASE
                    WHEN column_name = 'currency' THEN 3
                    WHEN column_name = 'short_id' THEN 12
                    WHEN column_name IN ('cloud_prod_id', 'product_id', 'prebuild_id') THEN 36
                    ELSE 50 END THEN 'too_long'
           END AS problem, bad_value
    FROM catalog_values
    UNION SELECT 'ticket_rows', source_file, row_num, 'amount', 'missing', NULL FROM tickets WHERE amount IS NULL
    UNION SELECT 'ticket_rows', source_file, row_num, 'currency', 'missing', NULL FROM tickets
    WHERE currency IS NULL
    UNION SELECT 'ticket_rows', source_file, row_num, 'sale_date', 'malformed', sale_date FROM tickets
    WHERE pieces IS NULL
)
SELECT * FROM judged WHERE problem IS NOT NULL
