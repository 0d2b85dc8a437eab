WITH candidates AS (
    SELECT * FROM tickets WHERE amount IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticket_id, sale_date, uid ORDER BY source_file, row_num) = 1
)
SELECT ticket_id, sale_date, kept.uid AS kept_uid, kept.amount AS kept_amount, count(*) AS lost_sales,
       sum(lost.amount)::DECIMAL(28, 2) AS lost_amount
FROM sales kept JOIN candidates lost USING (ticket_id, sale_date) WHERE lost.uid <> kept.uid GROUP BY ALL
