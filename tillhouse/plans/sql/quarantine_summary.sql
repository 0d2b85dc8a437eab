WITH rejected AS (
    SELECT name || '_dim' AS table_name, name || if(value IS NULL, ' is missing', ' is too long') AS reason,
           source_file, row_num
    FROM catalog UNPIVOT INCLUDE NULLS (value FOR name IN (currency, product_type, label, category))
    WHERE value IS NULL OR length(translate(value, '''"', '')) > if(name = 'currency', 3, 50)
    UNION
    SELECT unnest(['channel_dim', 'product_channel_dim']), 'channel is malformed', source_file, row_num
    FROM channel_lists WHERE NOT is_list
    UNION
    SELECT 'channel_dim', 'channel is too long', source_file, row_num
    FROM channel_elements WHERE length(translate(channel, '''"', '')) > 50
    UNION
    SELECT 'date_dim', 'sale_date is malformed', source_file, row_num FROM tickets WHERE pieces IS NULL
    UNION
    SELECT 'sales_fact', 'amount is missing', source_file, row_num FROM tickets WHERE amount IS NULL
)
SELECT table_name, reason, count(*) AS row_count, count(DISTINCT source_file) AS files, min(source_file) AS first_file
FROM rejected GROUP BY table_name, reason
