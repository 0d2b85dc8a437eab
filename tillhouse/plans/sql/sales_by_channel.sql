SELECT channel, count(product) AS products, sum(total_sales)::DECIMAL(28, 2) AS reach_sales,
       sum(total_sales::DOUBLE / ways) AS allocated_sales
FROM (
    SELECT *, count(*) OVER (PARTITION BY product) AS ways
    FROM product_sales LEFT JOIN product_channels USING (product)
)
GROUP BY channel
