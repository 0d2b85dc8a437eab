SELECT product, total_sales, sales_position, running::DOUBLE / nullif(overall, 0)::DOUBLE AS cumulative_share,
       CASE WHEN running - total_sales < 0.80 * overall THEN 'A'
            WHEN running - total_sales < 0.95 * overall THEN 'B' ELSE 'C' END AS abc_class
FROM (
    SELECT *, row_number() OVER w AS sales_position, sum(total_sales) OVER w AS running,
           sum(total_sales) OVER () AS overall
    FROM product_sales WHERE product IS NOT NULL WINDOW w AS (ORDER BY total_sales DESC, product)
)
