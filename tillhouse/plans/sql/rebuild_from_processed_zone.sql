WITH contributions AS (
    SELECT source_file, 'line' AS what, NULL AS amount FROM catalog
    UNION ALL SELECT source_file, 'line', NULL FROM (SELECT DISTINCT source_file, row_num FROM tickets)
    UNION ALL SELECT source_file, 'product', NULL FROM products
    UNION ALL SELECT source_file, 'color', NULL FROM colors
    UNION ALL SELECT source_file, 'ticket', amount FROM sales
)
SELECT source_file,
       'processed/' || regexp_replace(regexp_replace(source_file, '^data/', ''), '[^/]*$', 'additional_properties/\0')
           AS processed_path,
       count(*) FILTER (what = 'line') AS rows_read, count(*) FILTER (what = 'product') AS products,
       count(*) FILTER (what = 'color') AS colors, count(*) FILTER (what = 'ticket') AS tickets,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_sales
FROM contributions GROUP BY source_file
