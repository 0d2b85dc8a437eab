SELECT sale_date, ticket_id, uid,
       printf('%s%07d', replace(sale_date, '-', ''),
              row_number() OVER (PARTITION BY sale_date ORDER BY ticket_id, uid))::BIGINT AS new_ticket_id,
       count(*) OVER (PARTITION BY sale_date, ticket_id) > 1 AS collided
FROM (SELECT DISTINCT sale_date, ticket_id, uid FROM tickets WHERE sale_day IS NOT NULL)
