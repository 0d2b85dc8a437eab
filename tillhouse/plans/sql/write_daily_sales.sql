SELECT sale_day, strftime(sale_day, '%Y/%m/%d') AS day_path, count(*) AS row_count,
       sum(quantity)::BIGINT AS units, sum(amount)::DECIMAL(28, 2) AS total_sales
FROM (SELECT DISTINCT * FROM tickets) WHERE sale_day IS NOT NULL GROUP BY sale_day
