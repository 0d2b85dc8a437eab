WITH days AS (
    SELECT date_digits, pieces[1]::INTEGER AS year, pieces[2]::INTEGER AS month, pieces[3]::INTEGER AS day
    FROM tickets QUALIFY row_number() OVER (PARTITION BY date_digits ORDER BY source_file, row_num) = 1
),
unquoted AS (
    SELECT * REPLACE (
        if(currency IN (SELECT currency FROM catalog), translate(currency, '''"', ''), NULL) AS currency,
        translate(category, '''"', '') AS category,
        translate(product_type, '''"', '') AS product_type, translate(label, '''"', '') AS label,
        translate(coalesce(color_description, ''), '''"', '') AS color_description)
    FROM credited_sales
)
SELECT hash_key(ticket_id || sale_date) AS id, ticket_id, amount AS sales, quantity, color, year, month, day,
       if(length(currency) <= 3, currency, NULL) AS currency,
       if(product IS NULL, NULL, color_description) AS color_description, product, stored_title AS title,
       if(length(category) <= 50, category, NULL) AS category,
       if(length(category) <= 50 AND length(product_type) <= 50, product_type, NULL) AS product_type,
       if(length(label) <= 50, label, NULL) AS label
FROM unquoted LEFT JOIN days USING (date_digits)
