SELECT snapshot_at, category, count(*) AS colorways, count(DISTINCT product) AS products,
       sum(current_price)::DECIMAL(28, 2) AS total_price
FROM uid_states GROUP BY snapshot_at, category
