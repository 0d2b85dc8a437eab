SELECT category_id,
       CASE WHEN length(translate(category, '''"', '')) <= 50
            THEN translate(category, '''"', '') END AS category_name,
       product AS product_id, stored_title AS product_name, total_sales,
       rank() OVER (PARTITION BY category_id ORDER BY total_sales DESC)::INTEGER AS category_rank
FROM product_sales QUALIFY category_rank <= 3
ORDER BY category_id::HUGEINT NULLS LAST, category_rank, product_id
