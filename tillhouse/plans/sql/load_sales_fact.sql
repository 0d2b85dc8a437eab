SELECT hash_key(ticket_id || sale_date) AS id, ticket_id, amount AS sales, quantity,
       hash_key(currency) AS currency, hash_key(date_digits) AS date, color AS product
FROM sales
