SELECT stored_title AS title, stored_subtitle AS subtitle, sum(amount)::DECIMAL(28, 2) AS sum_product_sales
FROM credited_sales GROUP BY 1, 2 ORDER BY 3 DESC, 1 NULLS LAST, 2 NULLS LAST LIMIT 5
