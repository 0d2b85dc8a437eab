WITH days AS (
    SELECT unnest(generate_series(min(sale_day), max(sale_day), INTERVAL 1 DAY))::DATE AS sale_day FROM tickets
)
SELECT sale_day, count(row_num) AS rows_delivered,
       count(row_num) - count(DISTINCT source_file || '#' || row_num) AS repeated_rows,
       count(DISTINCT source_file) AS files, count(DISTINCT ticket_id) AS tickets,
       count(DISTINCT source_file || '#' || row_num) FILTER (landed_at::DATE - sale_day > 1) AS late_rows,
       max(landed_at) AS last_landed_at
FROM days LEFT JOIN tickets USING (sale_day) GROUP BY sale_day
