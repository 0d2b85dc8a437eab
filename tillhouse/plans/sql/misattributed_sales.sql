SELECT left(uid, 36) AS ticket_product, product AS credited_product, count(DISTINCT color) AS colors,
       count(*) AS tickets, sum(amount)::DECIMAL(28, 2) AS total_sales
FROM credited_sales WHERE length(uid) = 72 AND left(uid, 36) <> product GROUP BY ALL
