SELECT DISTINCT source_file, row_num, ticket_id, color AS product_color_id,
       hash_key(ticket_id || sale_date) AS sales_id, hash_key(date_digits) AS date_id,
       pieces[1]::INTEGER AS year, pieces[2]::INTEGER AS month, pieces[3]::INTEGER AS day,
       hash_key(currency) AS currency_id
FROM tickets
