SELECT source_file, row_num, uid, color AS color_full_uid, hash_key(currency) AS currency_id,
       hash_key(product_type) AS product_type_id, hash_key(label) AS label_id, hash_key(product_type) AS type_id,
       hash_key(category || product_type) AS category_id, product = color AS is_main
FROM catalog
