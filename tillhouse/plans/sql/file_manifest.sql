SELECT file_path, split_part(file_path, '/', 2) AS kind,
       row_number() OVER (PARTITION BY kind ORDER BY file_path) AS list_position,
       regexp_replace(split_part(file_path, '/', -1), '\.csv$', '') AS file_stem,
       ends_with(file_path, '.csv') AS is_csv, strlen(body) AS size_bytes,
       CASE kind
           WHEN 'products'
           THEN try_strptime(regexp_extract(file_stem, '_\d\d[A-Z]{3}\d{4}_\d{4}$'), '_%d%b%Y_%H%M')
           ELSE try_strptime(regexp_extract(file_stem, '_\d{4}_\d\d_\d\d$'), '_%Y_%m_%d')
       END AS named_at
FROM landed_files WHERE starts_with(file_path, 'data/products/') OR starts_with(file_path, 'data/sales/')
