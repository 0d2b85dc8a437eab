WITH shown AS (
    SELECT unnest(['top_products', 'top_titles']) AS report, total_sales AS amount
    FROM (SELECT total_sales FROM product_sales ORDER BY 1 DESC LIMIT 5)
    UNION ALL (SELECT 'top_categories', sum_category_sales FROM category_sales ORDER BY 2 DESC LIMIT 5)
    UNION ALL (SELECT 'bottom_categories', sum_category_sales FROM category_sales ORDER BY 2 LIMIT 5)
    UNION ALL SELECT 'top_products_per_category', total_sales FROM product_sales
    QUALIFY rank() OVER (PARTITION BY category_id ORDER BY total_sales DESC) <= 3
)
SELECT report, count(amount) AS row_count, sum(amount)::DECIMAL(28, 2) AS sales_shown,
       max(amount) AS largest_sales, min(amount) AS smallest_sales
FROM unnest(['top_products', 'top_titles', 'top_categories', 'bottom_categories', 'top_products_per_category'])
     AS reports(report)
LEFT JOIN shown USING (report) GROUP BY report
