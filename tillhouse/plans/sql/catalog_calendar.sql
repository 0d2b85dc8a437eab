WITH grid AS (
    SELECT uid, (SELECT max(sale_day) FROM sales) - unnest(range(91))::INTEGER AS sale_day
    FROM (SELECT DISTINCT uid FROM catalog)
)
SELECT uid, sale_day, count(ticket_id) AS tickets, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_sales
FROM grid LEFT JOIN sales USING (uid, sale_day) WHERE sale_day IS NOT NULL GROUP BY uid, sale_day
