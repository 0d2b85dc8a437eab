SELECT ticket_id, sale_date, uid, amount, snapshot_at,
       (current_price::DECIMAL(28, 2) * quantity)::DECIMAL(28, 2) AS expected_amount,
       CASE WHEN snapshot_at IS NULL THEN 'not_listed'
            WHEN expected_amount IS NULL THEN 'not_priced'
            WHEN currency IS DISTINCT FROM listed_currency THEN 'other_currency'
            WHEN amount <> expected_amount THEN 'other_amount' END AS finding
FROM listed_sales WHERE finding IS NOT NULL
