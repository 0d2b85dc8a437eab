WITH traits AS (
    SELECT product,
           unnest(['label', 'sale', 'customizable', 'extended_sizing', 'sustainable', 'stars']) AS trait,
           unnest([label, sale::VARCHAR, customizable::VARCHAR, extended_sizing::VARCHAR, sustainable::VARCHAR,
                   floor(rating)::BIGINT::VARCHAR]) AS trait_value
    FROM products
)
SELECT trait, trait_value, count(*) AS products, coalesce(sum(tickets), 0)::BIGINT AS tickets,
       coalesce(sum(total_sales), 0)::DECIMAL(28, 2) AS total_sales,
       coalesce(sum(total_sales), 0)::DOUBLE / count(*) AS sales_per_product
FROM traits LEFT JOIN product_sales USING (product) GROUP BY trait, trait_value
