WITH observations AS (
    SELECT product, category, ln(sum(quantity)) AS y, ln(sum(amount)::DOUBLE / sum(quantity)) AS x
    FROM credited_sales WHERE sale_day IS NOT NULL AND product IS NOT NULL AND amount > 0 AND quantity > 0
    GROUP BY product, category, date_trunc('month', sale_day)
),
centred AS (
    SELECT product, category, x - avg(x) OVER w AS x, y - avg(y) OVER w AS y
    FROM observations WINDOW w AS (PARTITION BY product)
)
SELECT category, count(DISTINCT product) AS products, count(*) AS observations,
       CASE WHEN sum(x * x) >= 0.001 THEN sum(x * y) / sum(x * x) END AS elasticity
FROM centred GROUP BY category
