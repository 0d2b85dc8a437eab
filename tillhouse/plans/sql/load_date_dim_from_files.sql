SELECT hash_key(d.y || d.m || d.d) AS id, d.y::INTEGER AS year, d.m::INTEGER AS month, d.d::INTEGER AS day
FROM (
    SELECT file_path, regexp_extract(file_path, '_(\d{1,4})_(\d{1,4})_(\d{1,4})\.csv$', ['y', 'm', 'd']) AS d
    FROM landed_files WHERE starts_with(file_path, 'data/sales/')
)
WHERE d.y <> '' QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_path) = 1
