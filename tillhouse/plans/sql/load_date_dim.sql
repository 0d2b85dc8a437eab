SELECT hash_key(date_digits) AS id,
       pieces[1]::INTEGER AS year, pieces[2]::INTEGER AS month, pieces[3]::INTEGER AS day
FROM tickets WHERE pieces IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY date_digits ORDER BY source_file, row_num) = 1
