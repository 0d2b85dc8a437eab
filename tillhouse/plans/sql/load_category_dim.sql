SELECT hash_key(category || product_type) AS id, translate(category, '''"', '') AS name,
       hash_key(product_type) AS product_type
FROM catalog WHERE length(name) <= 50
QUALIFY row_number() OVER (PARTITION BY id ORDER BY source_file, row_num) = 1
