SELECT c.category, c.product_type, count(s.ticket_id) AS tickets, count(DISTINCT s.product) AS products_sold,
       coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_sales,
       coalesce(sum(amount), 0)::DOUBLE / (SELECT nullif(sum(amount), 0) FROM sales)::DOUBLE AS share
FROM (SELECT DISTINCT category, product_type FROM catalog) c
FULL JOIN credited_sales s ON c.category = s.category AND c.product_type = s.product_type
GROUP BY c.category, c.product_type
