SELECT product, category, product_type, tickets, total_sales,
       rank() OVER (PARTITION BY category, product_type ORDER BY total_sales DESC)::INTEGER AS category_rank,
       total_sales::DOUBLE / nullif(sum(total_sales) OVER (PARTITION BY category, product_type), 0)::DOUBLE
           AS category_share
FROM product_sales
