SELECT s.color, count(*) AS tickets, sum(amount)::DECIMAL(28, 2) AS total_sales,
       min(s.source_file) AS first_file, min(p.product) AS likely_product
FROM credited_sales s LEFT JOIN products p ON left(s.uid, 36) = p.product
WHERE s.product IS NULL GROUP BY s.color
