SELECT stored_title AS title, stored_subtitle AS subtitle, total_sales AS sum_product_sales
FROM product_sales ORDER BY total_sales DESC, product NULLS LAST LIMIT 5
