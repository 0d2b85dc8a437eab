SELECT hash_key(uid || sale_date) AS id, amount AS sales, hash_key(date_digits) AS date, color AS product
FROM tickets WHERE amount IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY uid || sale_date ORDER BY source_file, row_num) = 1
