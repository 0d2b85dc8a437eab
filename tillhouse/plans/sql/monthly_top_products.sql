WITH monthly AS (
    SELECT date_trunc('month', sale_day)::DATE AS month_start, product, category, product_type,
           sum(amount)::DECIMAL(28, 2) AS total_sales
    FROM credited_sales WHERE sale_day IS NOT NULL AND product IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY month_start, category, product_type ORDER BY total_sales DESC)::INTEGER
                  AS category_rank
    FROM monthly
)
SELECT now.*, before.category_rank AS previous_rank
FROM ranked now
LEFT JOIN ranked before ON now.product = before.product AND before.month_start + INTERVAL 1 MONTH = now.month_start
WHERE now.category_rank <= 3
