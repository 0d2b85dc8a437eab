WITH catalog_files AS (SELECT DISTINCT source_file FROM catalog)
SELECT source_file, 'additional_properties' AS stage, count(*) AS row_count
FROM (SELECT source_file, row_num FROM catalog UNION ALL SELECT DISTINCT source_file, row_num FROM tickets)
GROUP BY source_file
UNION ALL
SELECT source_file, 'channel', count(DISTINCT channel)
FROM catalog_files LEFT JOIN channel_elements USING (source_file) GROUP BY source_file
UNION ALL
SELECT source_file, 'product_channel', count(channel)
FROM catalog_files LEFT JOIN (SELECT DISTINCT * EXCLUDE (row_num) FROM channel_elements) USING (source_file)
GROUP BY source_file
