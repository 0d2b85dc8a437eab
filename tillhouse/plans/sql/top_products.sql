SELECT product, stored_title AS title, total_sales
FROM product_sales ORDER BY total_sales DESC, product NULLS LAST LIMIT 5
