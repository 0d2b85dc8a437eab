SELECT currency, CASE grouping(year, month, day) WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'year'
                      ELSE 'all' END AS grain,
       year, month, day, count(*) AS tickets, count(DISTINCT color) AS colors,
       coalesce(sum(quantity), 0)::BIGINT AS units, sum(amount)::DECIMAL(28, 2) AS total_sales
FROM (
    SELECT *, year(sale_day)::INTEGER AS year, month(sale_day)::INTEGER AS month, day(sale_day)::INTEGER AS day
    FROM sales WHERE sale_day IS NOT NULL
)
GROUP BY currency, ROLLUP (year, month, day)
