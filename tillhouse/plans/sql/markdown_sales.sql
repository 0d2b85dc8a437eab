SELECT category,
       (greatest((full_price - current_price) * 100, 0)::BIGINT * 20 // (full_price * 100)::BIGINT * 5)::INTEGER
           AS markdown_band,
       count(*) AS tickets, sum(quantity)::BIGINT AS units, sum(amount)::DECIMAL(28, 2) AS total_sales,
       sum(full_price * quantity)::DECIMAL(28, 2) AS full_price_sales,
       sum(full_price * quantity - amount)::DECIMAL(28, 2) AS forgone_sales
FROM listed_sales WHERE quantity IS NOT NULL AND current_price IS NOT NULL AND full_price > 0 GROUP BY ALL
