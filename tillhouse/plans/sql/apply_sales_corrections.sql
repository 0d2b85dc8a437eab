WITH originals AS (
    SELECT * FROM tickets WHERE amount IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticket_id, sale_date ORDER BY landed_at, source_file, row_num) = 1
),
latest AS (
    SELECT o.*, r.source_file AS resend_file, r.amount AS new_amount, r.quantity AS new_quantity,
           r.currency AS new_currency,
           r.amount IS NOT NULL AND (r.amount != o.amount OR r.quantity IS DISTINCT FROM o.quantity
                                     OR r.currency IS DISTINCT FROM o.currency) AS corrected
    FROM originals o LEFT JOIN (SELECT * FROM tickets WHERE amount IS NOT NULL) r
      ON r.ticket_id = o.ticket_id AND r.sale_date = o.sale_date AND r.uid = o.uid AND r.landed_at > o.landed_at
    QUALIFY row_number() OVER (
        PARTITION BY o.ticket_id, o.sale_date ORDER BY r.landed_at DESC, r.source_file, r.row_num) = 1
),
restated AS (SELECT *, if(corrected, new_currency, currency) AS final_currency FROM latest)
SELECT ticket_id, sale_date, color AS product, if(corrected, new_amount, amount) AS sales,
       if(corrected, new_quantity, quantity) AS quantity, hash_key(final_currency) AS currency,
       amount AS original_sales, if(corrected, resend_file, NULL) AS corrected_by
FROM restated
