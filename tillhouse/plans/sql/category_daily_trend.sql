WITH daily AS (
    SELECT category, sale_day, sum(amount)::DECIMAL(28, 2) AS total_sales
    FROM credited_sales WHERE sale_day IS NOT NULL GROUP BY ALL
)
SELECT d.category, d.sale_day, d.total_sales,
       (sum(e.total_sales) FILTER (d.sale_day - e.sale_day <= 6))::DECIMAL(28, 2) AS sales_7d,
       sum(e.total_sales)::DECIMAL(28, 2) AS running_sales,
       coalesce(sum(e.total_sales) FILTER (d.sale_day - e.sale_day BETWEEN 1 AND 28), 0)
           BETWEEN 0.01 AND 14 * d.total_sales - 0.01 AS is_spike
FROM daily d JOIN daily e ON d.category IS NOT DISTINCT FROM e.category AND e.sale_day <= d.sale_day
GROUP BY d.category, d.sale_day, d.total_sales
